r"""Secret scans with Spark's own functions: three known forms, and random-looking strings found by character Markov models.

Known forms: ``assign``, a password, token or key followed by a value of 12 characters or more; ``access``, an access-key id of 18
characters or more; and ``hex``, 16 hexadecimal digits or more.  Besides, a run of 20 or more letters, digits and ``+/_-`` is
``random`` if its characters follow each other rather as in known secrets than as in ordinary identifiers.  Two tables of character
pairs, one learned from each kind of sample, give the log-likelihood ratio.

Spans are in characters, from 0, without the end.  A null or empty text has none.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
#: In the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "random")
LEAST_VALUE = 12
#: A candidate is random-looking if it is so many times likelier, for each of its characters, under the model of secrets.
LEAST_RATIO = 0.35
#: Pairs' worth of trust in single characters.
UNSEEN = 5
#: Spans handled together.
BLOCK = 128
_SPAN = "array<struct<start:int,rank:int,end:int,match:string>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Use a value that is worked out once, however often a function inside ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """An array cut into blocks, so that a step which copies what it has so far copies one block at most."""
    starts = lambda own: F.filter(F.sequence(F.lit(1), F.size(own) + 1, F.lit(BLOCK)), lambda at: at <= F.size(own))
    return _once(items, lambda own: F.transform(starts(own), lambda at: F.slice(own, at, F.lit(BLOCK))))


def _spans(text: Column, pattern: str, rank: int) -> Column:
    """Every match with its place: the text between matches and the matches themselves take turns."""
    gaps, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast(_SPAN)

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        one = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), pair["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(one)).alias("found"))

    def add_block(done: Column, block: Column) -> Column:
        at = F.coalesce(F.try_element_at(done, F.lit(-1))["at"], F.lit(0))
        return F.concat(done, F.array(F.aggregate(block, F.struct(at.alias("at"), none.alias("found")), add)))

    # The text after the last match has no match beside it.
    pairs = F.filter(F.zip_with(gaps, matches, lambda a, b: F.struct(a.alias("gap"), b.alias("match"))), lambda pair: pair["match"].isNotNull())
    start = F.array().cast(f"array<struct<at:int,found:{_SPAN}>>")
    found = F.aggregate(_blocks(pairs), start, add_block, lambda done: F.flatten(F.transform(done, lambda block: block["found"])))
    return F.when(text.rlike(pattern), found).otherwise(none)


def _apart(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others, which are sorted by start."""
    last = lambda block: F.array_max(F.transform(block, lambda s: s["end"]))
    blocks = F.transform(_blocks(others), lambda block: F.struct(block[0]["start"].alias("start"), last(block).alias("end"), block.alias("spans")))
    meet = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    kept = lambda near: F.filter(spans, lambda s: ~F.exists(near, lambda block: meet(block, s) & F.exists(block["spans"], lambda other: meet(other, s))))
    return _once(blocks, kept)


def known_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``known``: the spans of the three known forms, by start and form."""
    own = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    long_enough = lambda s: F.length(F.regexp_extract(s["match"], ASSIGN, 2)) >= LEAST_VALUE
    return docs.withColumn("known", F.array_sort(F.concat(F.filter(_spans(own, ASSIGN, 0), long_enough), _spans(own, ACCESS, 1), _spans(own, HEX, 2))))


def labelled_samples(docs: DataFrame, text: str = "text") -> DataFrame:
    """Samples for the models from documents themselves: values of known secrets (label 1), and other long words (label 0)."""
    scanned = known_spans(docs.select(F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text")))
    value = lambda s: F.when(s["rank"] == 0, F.regexp_extract(s["match"], ASSIGN, 2)).otherwise(s["match"])
    secrets = scanned.select(F.explode(F.transform("known", value)).alias("value"), F.lit(1).alias("label"))
    words = F.regexp_extract_all("text", F.lit(r"[A-Za-z0-9+/_-]{8,}"), F.lit(0))
    others = scanned.filter(F.size("known") == 0).select(F.explode(words).alias("value"), F.lit(0).alias("label"))
    return secrets.unionAll(others)


def fit_models(samples: DataFrame) -> list[float]:
    """Learn both models from samples (``value``, ``label``): the log-likelihood ratio of each pair of ASCII characters.

    The two tables of pair counts are all that reaches the driver.  Without samples of both labels every ratio is 0, and nothing
    will look random.
    """
    at = F.explode(F.sequence(F.lit(1), F.length("value") - 1))
    pairs = samples.filter(F.length("value") > 1).select("label", "value", at.alias("at")).select("label", F.substring("value", F.col("at"), F.lit(2)).alias("pair"))
    counts = {0: {}, 1: {}}
    for row in pairs.groupBy("label", "pair").count().collect():
        if row["label"] in counts and row["pair"].isascii():
            counts[row["label"]][row["pair"]] = row["count"]
    if not (counts[0] and counts[1]):
        return [0.0] * (128 * 128)

    def logs(pairs: dict[str, int]) -> list[float]:
        """Each pair's log-likelihood; pairs rarely or never seen go by how frequent the second character is."""
        first, second = [0] * 128, [0] * 128
        for pair, n in pairs.items():
            first[ord(pair[0])] += n
            second[ord(pair[1])] += n
        single = [(n + 0.5) / (sum(second) + 64) for n in second]
        return [math.log((pairs.get(chr(a) + chr(b), 0) + UNSEEN * single[b]) / (first[a] + UNSEEN)) for a in range(128) for b in range(128)]

    return [a - b for a, b in zip(logs(counts[1]), logs(counts[0]), strict=True)]


def find_secrets(docs: DataFrame, ratios: list[float], text: str = "text") -> DataFrame:
    """Add ``known`` and ``secrets``: the spans of known forms, and these with the random-looking strings outside them.

    Each span has ``start``, ``end``, ``rank`` (its place in ``KINDS``) and ``match``.
    """
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")

    def ratio(span: Column) -> Column:
        codes = F.transform(F.split(span["match"], ""), F.ascii)
        steps = F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1), lambda a, b: F.element_at(table, a * 128 + b + 1))
        return F.aggregate(steps, F.lit(0.0), lambda a, b: a + b) / F.size(codes)

    own = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    found = known_spans(docs, text).withColumn("__long", _spans(own, CANDIDATE, 3))
    extra = F.filter(_apart(F.col("__long"), F.col("known")), lambda s: ratio(s) >= LEAST_RATIO)
    return found.withColumn("secrets", F.array_sort(F.concat("known", extra))).drop("__long")


def span_list(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    kinds = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["rank"] + 1), s["start"], s["end"])), ",")


def redact(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace every span in ``secrets`` by a mark; spans that overlap become one mark."""
    own = F.col(f"`{text}`")

    def add(state: Column, span: Column) -> Column:
        gap = F.substring(state["part"], state["at"] - state["from"] + 1, span["start"] - state["at"])
        out = F.when(span["start"] >= state["at"], F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"])
        return F.struct(state["from"].alias("from"), state["part"].alias("part"), F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    def add_block(done: Column, block: Column) -> Column:
        """Take the part of the text that a block of spans lies in, and mark them there."""
        at = F.coalesce(F.try_element_at(done, F.lit(-1))["at"], F.lit(0))
        part = F.substring(own, at + 1, F.array_max(F.transform(block, lambda s: s["end"])) - at)
        marked = F.aggregate(block, F.struct(at.alias("from"), part.alias("part"), at.alias("at"), F.lit("").alias("out")), add)
        return F.concat(done, F.array(marked))

    def joined(done: Column) -> Column:
        rest = F.substring(own, F.element_at(done, -1)["at"] + 1, F.length(own))
        return F.concat(F.array_join(F.transform(done, lambda block: block["out"]), ""), rest)

    start = F.array().cast("array<struct<from:int,part:string,at:int,out:string>>")
    clean = F.aggregate(_blocks(F.col("secrets")), start, add_block, joined)
    return docs.withColumn(text, F.when(F.size("secrets") > 0, clean).otherwise(own))
