"""N-gram Jaccard join by a token-group matrix: link all documents that share at least 75 % of their distinct word shingles.

A document's set holds its runs of five words (without ASCII white space, A-Z as a-z), or its whole word sequence if that is shorter.
Documents of one set count as one.  The join runs in four steps:

1.  Linked sets have most shingles in common, so some of the first ones by hash, too.  Sets whose first shingles hardly occur in any
    other set drop out after one shuffle of those; then those with too few shared shingles in all.
2.  What is left is partitioned into groups of similar sets: those connected by several equal minimum hashes, in blocks of bounded size.
3.  The token-group matrix says which shingles each group holds.  A set looks up only so many of its rarest ones that one of them must
    lie in every larger group with a partner; so a large group is not taken apart for each small one that resembles it.
4.  Only the groups found are opened, and its own.  There the overlap of a set with the union of a block bounds its overlap with every
    member, and sets within the bound are compared with all members at once.  A block travels once for many sets that ask for it.

No link is lost.  Hashes have 63 bits.  Links inside a block leave it as a spanning forest, never as all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import lists, map_batches, mix, release_memory, shingle_sets
from strata.llm.tables import order_of, saved
from strata.operators.components import connected_components

#: Sets are linked if 100 * intersection >= PERCENT * union.
PERCENT = 75
#: The share of a set that it shows beyond the least, so that a partner must meet several of its first shingles.
EXTRA = 0.1
#: Sets are put in one group if so many of their minimum hashes are equal.  One alone could be that of a passage that many texts quote,
#: and would join these to ever larger groups as a table grows.
MIN_HASHES = 6
EQUAL_HASHES = 3
BLOCK_SETS = 1000
#: Distinct shingles of a block that are compared at once.
COMPARED = 2000
#: Keys of eight bytes that may be sent to every task.
SENT_KEYS = 1_000_000
#: First shingles held by a task at once.
HELD = 500_000
_MANY = -1


def _least_overlap(n):
    """Shingles that a partner must share with a set of ``n``."""
    return -(-n * PERCENT // 100)


def _shown(n: int) -> int:
    """How many first shingles a set of ``n`` shows."""
    return n - _least_overlap(n) + 1 + int(EXTRA * n)


def _set_id(tokens: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(tokens.tobytes(), digest_size=8).digest()) >> 1


def shingle_marks(docs: DataFrame, key: str, text: str) -> DataFrame:
    """For each document: ``key``, ``n_shingles`` and ``set_id``, null for a text without words."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [(len(s), _set_id(s) if len(s) else None) for s in shingle_sets(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([n for n, _ in marks], pa.int64()), pa.array([i for _, i in marks], pa.int64())], names=["key", "n_shingles", "set_id"])

    return map_batches(docs.select(F.col(f"`{key}`").cast("bigint").alias("key"), F.col(f"`{text}`")), mark, "key bigint, n_shingles bigint, set_id bigint")


def _owners(tokens: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct tokens with their one owner or ``_MANY``; and the owners of tokens that have many, with how many of these."""
    order = np.argsort(tokens, kind="stable")
    tokens, owners = tokens[order], owners[order]
    begins = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]])) if len(tokens) else np.empty(0, np.int64)
    if not len(begins):
        return tokens, owners, owners, owners
    low, high = np.minimum.reduceat(owners, begins), np.maximum.reduceat(owners, begins)
    shared = low != high
    met = owners[np.repeat(shared, np.diff(np.append(begins, len(tokens))))]
    known, times = np.unique(met[met != _MANY], return_counts=True)
    return tokens[begins], np.where(shared, _MANY, low), known, times


def _dealt(parts: int, *groups: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    """One row for each part, with lists: the arrays of every group, dealt out by the first one's values."""
    columns = []
    for arrays in groups:
        part = arrays[0] % parts
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(1, parts))
        columns += [lists(np.split(a[order], cuts)) for a in arrays]
    return pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), *columns], names=["part", *(f"c{i}" for i in range(len(columns)))])


def _gathered(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    """The lists of all of a part's rows, joined column by column."""
    rows = [[c.flatten().to_numpy() for c in batch.columns[1:]] for batch in batches]
    return [np.concatenate(c) for c in zip(*rows, strict=True)]


def count_shared(rows: DataFrame, sets: Callable[[pa.RecordBatch], Iterator[np.ndarray]], whole: bool) -> DataFrame:
    """How many shingles each set has in common with any other set: ``set_id``, ``n_shared`` (or more if a set comes twice, never less).

    ``sets`` takes the shingles from a batch of rows.  All of them count if ``whole``, or else the first ones by hash.  Shingles
    travel as lists, and a shingle that many sets of a task have goes out once.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, int]] = []
        size = 0

        def flush() -> pa.RecordBatch:
            tokens, owners, known, times = _owners(np.concatenate([t for t, _ in held]), np.repeat([i for _, i in held], [len(t) for t, _ in held]))
            return _dealt(parts, (tokens, owners), (known, times))

        for batch in batches:
            for tokens in sets(batch):
                if len(tokens):
                    first = tokens if whole else tokens[: _shown(len(tokens))]
                    held.append((first, _set_id(tokens)))
                    size += len(first)
                    if size >= HELD:
                        yield flush()
                        held, size = [], 0
        if held:
            yield flush()

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if columns := _gathered(batches):
            _, _, met, more = _owners(*columns[:2])
            yield _dealt(parts, (np.concatenate([columns[2], met]), np.concatenate([columns[3], more])))

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if columns := _gathered(batches):
            owners, where = np.unique(columns[0], return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(owners), pa.array(np.bincount(where, columns[1], len(owners)).astype(np.int64))], names=["set_id", "n_shared"])

    shown = map_batches(rows, show, "part int, " + ", ".join(f"c{i} array<bigint>" for i in range(4)))
    met = map_batches(shown.repartitionById(parts, "part"), meet, "part int, c0 array<bigint>, c1 array<bigint>")
    return map_batches(met.repartitionById(parts, "part"), total, "set_id bigint, n_shared bigint")


def _sent_if_few(keys: DataFrame) -> DataFrame:
    """Few keys go to every task, so that the rows they are joined with stay where they are."""
    return F.broadcast(keys) if keys.limit(SENT_KEYS + 1).count() <= SENT_KEYS else keys


def _picked(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """The rows whose whole number ``on`` is among the keys."""
    return rows.join(_sent_if_few(keys), on, "left_semi")


def _sets_of(docs: DataFrame, key: str, text: str, wanted: DataFrame) -> DataFrame:
    """The sets of some documents, given by ``key``: ``set_id``, ``n``, ``tokens`` and some minimum hashes."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s if len(s) else np.zeros(1, np.int64) for s in shingle_sets(batch.column(0))]
            lows = [np.array([(mix(s.astype(np.uint64) + np.uint64(j)) >> np.uint64(1)).min() for j in range(MIN_HASHES)]).astype(np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays([pa.array([_set_id(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()), lists(sets), lists(lows)], names=["set_id", "n", "tokens", "lows"])

    places = wanted.select(order_of("key").alias("key")).distinct()
    texts = _picked(docs.select(order_of(key).alias("key"), F.col(f"`{text}`")), places, "key").select(f"`{text}`")
    return map_batches(texts, shingle, "set_id bigint, n bigint, tokens array<bigint>, lows array<bigint>")


def _open_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Compare the sets that ask for a block with its members: a spanning forest of their links, as ``a`` and ``b``."""
    links = _compare(rows)
    release_memory()
    return links


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    ids, sizes = rows["set_id"].to_numpy(), rows["n"].to_numpy()
    guest = rows["guest"].to_numpy()
    asks = np.flatnonzero(guest) if guest.any() else np.arange(len(rows))
    hosts = np.flatnonzero(~guest)
    lengths = rows["tokens"].map(len).to_numpy()
    tokens, where = np.unique(np.concatenate(rows["tokens"].to_list()), return_inverse=True)
    owner = np.repeat(np.arange(len(rows)), lengths)
    union = np.zeros(len(tokens), bool)
    union[where[~guest[owner]]] = True
    bound = np.bincount(owner[union[where]], minlength=len(rows))
    asks = asks[bound[asks] >= _least_overlap(sizes[asks])]
    if not len(asks) or not len(hosts):
        return pd.DataFrame({"a": ids[:0], "b": ids[:0]})
    common = np.zeros((len(asks), len(hosts)), np.float32)
    order = np.argsort(where, kind="stable")
    cuts = np.append(np.arange(0, len(tokens), COMPARED), len(tokens))
    edges = np.searchsorted(where[order], cuts)
    for low, begin, end in zip(cuts[:-1], edges[:-1], edges[1:], strict=True):
        own = order[begin:end]
        part = np.zeros((len(rows), min(COMPARED, len(tokens) - low)), np.float32)
        part[owner[own], where[own] - low] = 1
        common += part[asks] @ part[hosts].T
    linked = 100 * common >= PERCENT * (sizes[asks][:, None] + sizes[hosts][None, :] - common)
    linked &= ids[asks][:, None] != ids[hosts][None, :]
    labels = ids.copy()
    a, b = np.nonzero(linked)
    a, b = asks[a], hosts[b]
    while len(a):
        low = np.minimum(labels[a], labels[b])
        before = labels.copy()
        np.minimum.at(labels, a, low)
        np.minimum.at(labels, b, low)
        if (before == labels).all():
            break
    moved = labels != ids
    return pd.DataFrame({"a": ids[moved], "b": labels[moved]})


def _groups(sets: DataFrame) -> DataFrame:
    """Partition sets into groups of similar ones: ``set_id``, ``n``, ``tokens``, its ``group`` (how many sets it has, and its number) and a block, ``place``."""
    marks = F.array(*(F.xxhash64(F.lit(str(some)), *(F.col("lows")[i] for i in some)) for some in combinations(range(MIN_HASHES), EQUAL_HASHES)))
    marks = sets.select("set_id", F.explode(marks).alias("mark"))
    heads = marks.groupBy("mark").agg(F.min("set_id").alias("head"))
    groups = connected_components(marks.join(heads, "mark").select(F.col("set_id").alias("a"), F.col("head").alias("b")))
    grouped = sets.join(groups.select(F.col("node").alias("set_id"), "component"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    sizes = grouped.groupBy("component").agg(F.count("*").alias("sets"))
    place = F.pmod(F.xxhash64("set_id"), F.ceil(F.col("sets") / BLOCK_SETS))
    return grouped.join(sizes, "component").select("set_id", "n", "tokens", F.struct("sets", "component").alias("group"), place.alias("place"))


def _asked(members: DataFrame) -> DataFrame:
    """The larger groups (``host``) in which each set of a smaller one could have a partner, found by its rarest shingles."""
    cells = members.select("set_id", "n", "group", F.explode("tokens").alias("token"))
    matrix = saved(cells.select("group", "token").distinct(), "matrix")
    shared = matrix.groupBy("token").agg(F.count("*").alias("spread"), F.max("group").alias("largest")).filter("spread > 1")
    shared = saved(shared, "shared-shingles")
    rare = F.sort_array(F.collect_list(F.struct("spread", "token")))
    strays = cells.join(shared, (cells["token"] == shared["token"]) & (cells["group"] < shared["largest"])).select("set_id", "n", "group", "spread", shared["token"])
    probes = strays.groupBy("set_id", "n", "group").agg(rare.alias("rare"))
    spare = F.size("rare") - F.ceil(F.col("n") * PERCENT / 100) + 1
    probes = probes.filter(spare > 0).select("set_id", F.col("group").alias("own"), F.explode(F.slice("rare", F.lit(1), spare.cast("int"))["token"]).alias("token"))
    probes = saved(probes, "probes")
    return probes.join(matrix, (probes["token"] == matrix["token"]) & (probes["own"] < matrix["group"])).select("set_id", F.col("group").alias("host")).distinct()


def _meetings(sets: DataFrame) -> DataFrame:
    """Which sets meet: the members of a block, ``component`` and ``place``, and in turns the guests that could have a partner there."""
    members = saved(_groups(sets), "groups")

    def last(group: str) -> Column:
        return F.ceil(F.col(f"{group}.sets") / BLOCK_SETS) - 1

    across = _asked(members).select("set_id", "host.component", F.explode(F.sequence(F.lit(0).cast("bigint"), last("host"))).alias("place"))
    later = F.explode(F.sequence(F.col("place") + 1, last("group"))).alias("place")
    within = members.filter(F.col("place") < last("group")).select("set_id", "group.component", later)
    asked = saved(across.unionAll(within), "asked")

    turns = asked.groupBy("component", "place").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("turns"))
    turn = F.pmod(F.xxhash64("set_id", "place"), F.col("turns")).alias("turn")
    guests = asked.join(turns, ["component", "place"]).select("set_id", "component", "place", turn).join(members.select("set_id", "n", "tokens"), "set_id")
    blocks = members.select("set_id", "n", "tokens", "group.component", "place", "group.sets")
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("turns") - 1)).alias("turn")
    columns = ["set_id", "n", "tokens", "component", "place"]
    hosts = blocks.join(turns, ["component", "place"]).select(*columns, every)
    own = blocks.filter("sets > 1").select(*columns, F.lit(-1).cast("bigint").alias("turn"))
    return guests.select(*columns, "turn", F.lit(True).alias("guest")).unionAll(hosts.unionAll(own).withColumn("guest", F.lit(False)))


def _links(sets: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all sets with a partner among some candidates."""
    return _meetings(sets).groupBy("component", "place", "turn").applyInPandas(_open_block, "a bigint, b bigint")


def _classes(docs: DataFrame, key: str, text: str) -> DataFrame:
    """For each row: ``key``, ``n_shingles``, ``set_id``, the ``class`` of sets that its own is linked to, and the smallest key there, ``low``.

    The last three are null for a text without words.
    """
    marks = saved(shingle_marks(docs, key, text), "marks")
    sets = marks.filter("set_id is not null").groupBy("set_id").agg(F.min("key").alias("key"), F.first("n_shingles").alias("n"))
    least = F.ceil(F.col("n") * PERCENT / 100)
    first = count_shared(docs.select(F.col(f"`{text}`")), lambda batch: shingle_sets(batch.column(0)), whole=False)
    wanted = saved(sets.join(first, "set_id").filter(F.col("n_shared") >= 1 + F.floor(least * EXTRA)).select("key"), "candidates")
    likely = saved(_sets_of(docs, key, text, wanted), "candidate-sets")
    shared = count_shared(likely.select("tokens"), lambda batch: (row.values.to_numpy() for row in batch.column(0)), whole=True)
    likely = _picked(likely, saved(likely.select("set_id", "n").join(shared, "set_id").filter(F.col("n_shared") >= least).select("set_id"), "likely"), "set_id")
    links = connected_components(_links(likely))
    joined = sets.join(links.select(F.col("node").alias("set_id"), "component"), "set_id")
    lowest = joined.groupBy("component").agg(F.min("key").alias("low"))
    moved = joined.join(lowest, "component").select("set_id", "component", "low")
    classes = sets.join(moved, "set_id", "left").select("set_id", F.coalesce("component", "set_id").alias("class"), F.coalesce("low", "key").alias("low"))
    return marks.join(classes, "set_id", "left")


def link_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Join a table with itself on similar texts and return each document's class, not the pairs.

    Returns for each row ``key`` (an integer or null), ``n_shingles`` and ``component_id``, the smallest key that can be reached by
    links (null if all reached have none).  Null, empty and blank texts have no shingles and are linked with nothing; rows of equal text are linked.
    """
    return _classes(docs, key, text).select(F.col("key").alias(key), "n_shingles", F.coalesce("low", "key").alias("component_id"))


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one document of every class of similar documents, one with the smallest key; those without words all stay.

    A key that only one row has tells whether that row goes.  Rows that share a key or have none are told apart by their texts.
    """
    rows = _classes(docs, key, text).groupBy("key", "set_id").agg(F.count("*").alias("n"), F.first("class").alias("class"))
    rows = saved(rows, "keyed-sets")
    rank = F.struct(F.col("key").isNull().alias("none"), "key", "set_id")
    first = rows.filter("set_id is not null").groupBy("class").agg(F.min(rank).alias("first"))
    first = saved(first.select("first.key", "first.set_id"), "first-of-each")
    stays = first.select("set_id", F.col("key").alias("own"), F.lit(True).alias("stays"))
    rows = rows.join(stays, ["set_id"], "left").withColumn("stays", F.col("set_id").isNull() | (F.col("stays").isNotNull() & F.col("key").eqNullSafe(F.col("own"))))
    keys = rows.groupBy("key").agg(F.sum("n").alias("n"), F.bool_or("stays").alias("stays"))
    keys = saved(keys.filter("key is null or n > 1 or not stays"), "keys-to-check")
    own = F.col(f"`{key}`").cast("bigint")
    clear = docs.join(_sent_if_few(keys.select(F.col("key").alias("__key"))), own.eqNullSafe(F.col("__key")), "left_anti")
    mixed = keys.filter("stays").select(F.col("key").alias("__key"))
    if mixed.isEmpty():
        return clear

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [_set_id(s) if len(s) else None for s in shingle_sets(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *batch.columns[1:]], names=["set_id", "key", "row"])

    unclear = docs.join(_sent_if_few(mixed), own.eqNullSafe(F.col("__key")), "left_semi")
    unclear = unclear.select(F.col(f"`{text}`").alias("text"), own.alias("key"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    schema = unclear.select(F.lit(None).cast("bigint").alias("set_id"), "key", "row").schema
    marked = saved(map_batches(unclear, mark, schema), "rows-to-check")
    chosen = marked.join(first.withColumnRenamed("key", "own"), "set_id").filter(F.col("key").eqNullSafe(F.col("own")))
    chosen = chosen.groupBy("set_id").agg(F.min_by("row", F.xxhash64("row")).alias("row"))
    return clear.unionAll(marked.filter("set_id is null").select("row.*")).unionAll(chosen.select("row.*"))
