"""Token ids of a corpus as compact binary files: canonical Huffman codes of limited length, in blocks that decode on their own.

A dataset is a folder of Parquet files.  Each row is a block of consecutive documents by ascending key: their keys and numbers of
ids, the packed bits, and the bit offset of every segment of at most 256 ids.  Code lengths come from the counts of all ids in the
corpus and lie in a small table beside the blocks.  A decoder looks up 16 bits at a time in a table and reads all segments side by
side.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.batches import lists, map_batches
from strata.llm.tables import order_of, saved, with_ranges
from strata.llm.tokens import default_tokenizer, encoder
from strata.workspace import new_dir

LONGEST_CODE = 16
SEGMENT_IDS = 256
BLOCK_BYTES = 1 << 20


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """The best prefix code's length for each of some positive counts, none above ``longest`` (the package-merge method)."""
    n = len(counts)
    if n > 1 << longest:
        raise ValueError(f"{n} ids don't fit in codes of {longest} bits")
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    own = counts[order].astype(np.float64)
    levels, packages = [], np.empty(0)
    for _ in range(longest):
        merged = np.concatenate([own, packages])
        place = np.argsort(merged, kind="stable")
        levels.append(place < n)
        merged = merged[place]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, taken = np.zeros(n, np.int64), 2 * n - 2
    for level in reversed(levels):
        singles = int(level[:taken].sum())
        lengths[:singles] += 1
        taken = 2 * (taken - singles)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class Codebook:
    """Canonical codes for ids with given code lengths: shorter codes first, then smaller ids."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, longest: int = LONGEST_CODE):
        order = np.lexsort((ids, lengths))
        self.ids, self.lengths, self.longest = ids[order].astype(np.int64), lengths[order].astype(np.int64), longest
        spans = np.int64(1) << (longest - self.lengths)
        codes = (np.cumsum(spans) - spans) >> (longest - self.lengths)
        size = int(self.ids.max(initial=0)) + 1
        self.code_of, self.length_of = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.code_of[self.ids], self.length_of[self.ids] = codes, self.lengths
        self.table = np.zeros(1 << longest, np.uint32)
        self.steps = np.ones(1 << longest, np.int64)
        filled = int(spans.sum())
        self.table[:filled], self.steps[:filled] = np.repeat(self.ids, spans), np.repeat(self.lengths, spans)

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Pack the ids of several documents, each from a byte's start.

        Returns the bytes, each document's first byte (one more than documents), and the bit offset of each id in its document.
        """
        steps = self.length_of[ids]
        ends = np.cumsum(np.append(0, steps))
        first = np.cumsum(np.append(0, sizes))
        bits = ends[first[1:]] - ends[first[:-1]]
        begins = np.cumsum(np.append(0, (bits + 7) // 8))
        within = ends[:-1] - np.repeat(ends[first[:-1]], sizes)
        at = within + np.repeat(begins[:-1] * 8, sizes)
        shifted = self.code_of[ids] << (64 - steps - (at & 31)).astype(np.uint64)
        words = np.zeros(int(begins[-1]) // 4 + 2)
        high = np.bincount(at >> 5, shifted >> np.uint64(32), len(words))
        low = np.bincount((at >> 5) + 1, shifted & np.uint64(0xFFFFFFFF), len(words))
        return (high + low).astype(">u4").tobytes()[: begins[-1]], begins, within

    def decode(self, data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Read segments of ids that start at given bits, all side by side, and return their ids one segment after the other."""
        raw = np.frombuffer(data + bytes(8), np.uint8).astype(np.uint32)
        four = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
        order = np.argsort(-sizes, kind="stable")
        places, at = (np.cumsum(sizes) - sizes)[order], starts[order].astype(np.int64)
        active = np.searchsorted(-sizes[order], -np.arange(int(sizes.max(initial=0))), "left")
        out = np.empty(int(sizes.sum()), np.uint32)
        keep = np.int64(32 - self.longest)
        for i, n in enumerate(active.tolist()):
            now = at[:n]
            window = ((four[now >> 3] << (now & 7).astype(np.uint32)) >> np.uint32(keep)).astype(np.int64)
            out[places[:n] + i] = self.table[window]
            now += self.steps[window]
        return out


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1, np.int64)
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            ids = b"".join(batch.column(0).slice(at, 1000).to_pylist())
            own = np.bincount(np.frombuffer(ids, "<u2"), minlength=len(counts))
            own[: len(counts)] += counts
            counts = own
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["id", "n"])


def write_token_files(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text", end_id: int = 0, tokenizer: str | None = None) -> None:
    """Tokenize every text, add an end token, and write all ids under a new folder by ascending key.

    Null and empty texts are the end token alone; null keys come first.  The tokenizer may have up to 65,536 ids.
    """
    tokenizer = tokenizer or default_tokenizer()
    spark = docs.sparkSession

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                ids = [np.append(x, np.uint32(end_id)).astype("<u2").tobytes() for x in encoder(tokenizer).encode(batch.column(1))]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["order", "ids"])

    keyed = docs.select(order_of(key).alias("order"), F.col(f"`{text}`"))
    tokens = saved(map_batches(keyed, tokenize, "`order` bigint, ids binary"), "tokens")
    counts = map_batches(tokens.select("ids"), _count_ids, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    lengths = code_lengths(counts["n"].to_numpy())
    codes = spark.createDataFrame([(int(i), int(n)) for i, n in zip(counts["id"], lengths, strict=True)], "id int, length int")
    codes.coalesce(1).write.parquet(f"{path}/codes")
    book = spark.sparkContext.broadcast(Codebook(counts["id"].to_numpy(), lengths))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column(1).to_pylist()
            for at in range(0, len(parts), 1000):
                some = parts[at : at + 1000]
                sizes = np.fromiter(map(len, some), np.int64, len(some)) // 2
                data, begins, within = book.value.encode(np.frombuffer(b"".join(some), "<u2"), sizes)
                firsts = np.cumsum(sizes) - sizes
                segments = [within[a : a + n : SEGMENT_IDS] for a, n in zip(firsts.tolist(), sizes.tolist(), strict=True)]
                bits = [data[a:b] for a, b in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, 1000), pa.array(sizes), lists(segments), pa.array(bits, pa.binary())], names=["order", "n_ids", "segments", "bits"])

    encoded = map_batches(tokens, encode, "`order` bigint, n_ids bigint, segments array<bigint>, bits binary")
    ranged, parts = with_ranges(encoded, docs, key)
    ranged = ranged.repartitionById(parts, "part").sortWithinPartitions("order", "bits")

    def fill_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, before = [], 0, 0

        def block() -> pa.RecordBatch:
            begins = np.cumsum([0, *(len(r[3]) for r in rows)]) * 8
            segments = np.concatenate([np.array(r[2], np.int64) + b for r, b in zip(rows, begins, strict=False)])
            one = [[rows[0][4]], [before], [[r[0] for r in rows]], [[r[1] for r in rows]], [segments], [b"".join(r[3] for r in rows)]]
            kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(one, kinds, strict=True)], names=["part", "ids_before", "keys", "n_ids", "segments", "bits"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows.append(row)
                size += len(row[3])
                if size >= BLOCK_BYTES:
                    yield block()
                    before += sum(r[1] for r in rows)
                    rows, size = [], 0
        if rows:
            yield block()

    blocks = map_batches(ranged, fill_blocks, "part int, ids_before bigint, keys array<bigint>, n_ids array<bigint>, segments array<bigint>, bits binary")
    blocks.write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a folder of token files: for each document ``order`` (its key), ``start`` (all ids before it), ``n_tokens`` and
    ``ids_crc32`` (CRC-32 of its ids as little-endian 32-bit numbers)."""
    return _decode(spark, path, with_ids=False)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_token_files``, with the ids themselves."""
    return _decode(spark, path, with_ids=True)


def _decode(spark: SparkSession, path: str, with_ids: bool) -> DataFrame:
    codes = spark.read.parquet(f"{path}/codes").toPandas()
    book = spark.sparkContext.broadcast(Codebook(codes["id"].to_numpy(), codes["length"].to_numpy()))
    blocks = spark.read.parquet(f"{path}/blocks")
    own = blocks.groupBy("part").agg(F.sum(F.aggregate("n_ids", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("n"))
    earlier = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = own.select("part", earlier.alias("earlier"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, n_ids, segments, bits, before in zip(*(batch.column(c).to_pylist() for c in ("keys", "n_ids", "segments", "bits", "before")), strict=True):
                sizes = np.array(n_ids, np.int64)
                per = -(-sizes // SEGMENT_IDS)
                own = np.full(int(per.sum()), SEGMENT_IDS)
                own[np.cumsum(per) - 1] = sizes - (per - 1) * SEGMENT_IDS
                ids = book.value.decode(bits, np.array(segments), own).astype("<u4")
                ends = np.cumsum(sizes)
                docs = [ids[a:b] for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
                columns = [pa.array(keys, pa.int64()), pa.array(before + ends - sizes), pa.array(sizes), pa.array([zlib.crc32(d.tobytes()) for d in docs], pa.int64())]
                names = ["order", "start", "n_tokens", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([*columns, lists(docs, pa.int32())] if with_ids else columns, names=[*names, "ids"] if with_ids else names)

    placed = blocks.join(F.broadcast(starts), "part").select("keys", "n_ids", "segments", "bits", (F.col("ids_before") + F.col("earlier")).alias("before"))
    return map_batches(placed, decode, "`order` bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids)


def token_file_folder(spark: SparkSession) -> str:
    """A new folder for token files in the session's shared folder."""
    return new_dir(spark, "token-files")
