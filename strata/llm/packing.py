"""Packing of documents into training sequences of a fixed number of tokens, by large-item matching.

Pieces over a third of a sequence go at most two to a sequence: from the longest down, each takes the longest partner that fits.
Then the shorter ones, from the longest down, go where they leave the least room.  Only the number of pieces of each length matters
for this, so the plan is made from one small table of lengths, and every piece finds its place from its length and its number among
the pieces of that length.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.batches import lists, map_batches
from strata.llm.tables import saved
from strata.llm.tokens import default_tokenizer, encoder

SEQUENCE_TOKENS = 1024
#: Rows of three numbers that may be sent to every task.
SENT_ROWS = 500_000
#: Texts encoded together.
ENCODED_ROWS = 250
#: More pieces of one length than there can be; it joins a length and a number to one sortable number.
_STRIDE = 1 << 48


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, list[int]]]:
    """Fill sequences with pieces given as a number for each length; returns how many sequences hold which lengths."""
    left = {length: n for length, n in counts.items() if n}
    if any(not 0 < length <= size for length in left):
        raise ValueError(f"pieces must have 1 to {size} tokens")
    full: list[tuple[int, list[int]]] = []
    open_: dict[int, list[tuple[int, list[int]]]] = {}
    rooms: list[int] = []

    def put(n: int, lengths: list[int]) -> None:
        room = size - sum(lengths)
        if room not in open_:
            open_[room] = []
        open_[room].append((n, lengths))

    for length in sorted((x for x in left if 3 * x > size), reverse=True):
        while n := left[length]:
            partner = next((x for x in range(min(length, size - length), size // 3, -1) if left.get(x, 0) > (x == length)), None)
            if partner is None:
                put(n, [length])
                left[length] = 0
            else:
                pairs = n // 2 if partner == length else min(n, left[partner])
                put(pairs, [length, partner])
                left[length] -= pairs
                left[partner] -= pairs
    for length in sorted((x for x in left if 3 * x <= size), reverse=True):
        rooms = [r for r in open_ if r >= length and open_[r]]
        heapq.heapify(rooms)
        while n := left[length]:
            if not rooms:
                each = size // length
                whole, rest = divmod(n, each)
                if whole:
                    put(whole, [length] * each)
                if rest:
                    put(1, [length] * rest)
                break
            room = rooms[0]
            if not open_[room]:
                heapq.heappop(rooms)
                continue
            there, lengths = open_[room].pop()
            each = min(room // length, n)
            used = min(there, n // each)
            if used < there:
                open_[room].append((there - used, lengths))
            put(used, lengths + [length] * each)
            left[length] -= used * each
        left[length] = 0
    for groups in open_.values():
        full.extend(groups)
    return full


class Places:
    """Where the pieces of a plan go, as sorted arrays over (length, number among the pieces of that length)."""

    def __init__(self, plan: list[tuple[int, list[int]]]):
        rows, taken, sequence = [], {}, 0
        for n, lengths in plan:
            offset = 0
            for length in lengths:
                rows.append((length * _STRIDE + taken.get(length, 0), sequence, offset))
                taken[length] = taken.get(length, 0) + n
                offset += length
            sequence += n
        self.starts, self.sequences, self.offsets = np.array(sorted(rows), np.int64).reshape(-1, 3).T.copy()

    def find(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence and the offset there of each piece."""
        keys = lengths.astype(np.int64) * _STRIDE + numbers
        at = np.searchsorted(self.starts, keys, "right") - 1
        return self.sequences[at] + keys - self.starts[at], self.offsets[at]


def cut_pieces(tokens: int, size: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: whole sequences, after a shorter first piece if they don't come out even."""
    first = tokens % size
    starts = [0] * (first > 0) + list(range(first, tokens, size))
    return [(a, b - a) for a, b in zip(starts, [*starts[1:], tokens], strict=True)]


def pack_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", end_id: int = 2, size: int = SEQUENCE_TOKENS, tokenizer: str | None = None, with_ids: bool = False) -> DataFrame:
    """Tokenize documents, each with an end token, and pack them into sequences of at most ``size`` tokens.

    Returns a row for each piece: the document's key, ``piece`` (from 0), ``start`` (its document's tokens before it), ``length``,
    ``ids_crc32`` (CRC-32 of its ids as little-endian 32-bit numbers), ``sequence_id`` and ``offset`` (its place there), and on
    request ``ids``.  Only documents longer than a sequence are cut.  A null or empty text is the end token alone.
    """
    tokenizer = tokenizer or default_tokenizer()
    kind = docs.select(F.col(f"`{key}`")).schema[0].dataType.simpleString()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for whole in batches:
            for begin in range(0, whole.num_rows, ENCODED_ROWS):
                batch = whole.slice(begin, ENCODED_ROWS)
                rows, cut = [], []
                for row, ids in enumerate(encoder(tokenizer).encode(batch.column(1))):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for piece, (start, length) in enumerate(cut_pieces(len(ids), size)):
                        own = ids[start : start + length]
                        rows.append((row, piece, start, length, zlib.crc32(own.tobytes()), task, seen[length]))
                        seen[length] += 1
                        if with_ids:
                            cut.append(own)
                row, piece, start, length, crc, task_, number = np.array(rows, np.int64).reshape(-1, 7).T
                columns = [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc), pa.array(task_, pa.int32()), pa.array(number)]
                names = [key, "piece", "start", "length", "ids_crc32", "task", "number"]
                yield pa.RecordBatch.from_arrays([*columns, lists(cut, pa.int32())] if with_ids else columns, names=[*names, "ids"] if with_ids else names)
        # Workers stay on for later stages, which need the memory more than the pieces.
        encoder(tokenizer).forget()

    schema = f"`{key}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, task int, number bigint" + ", ids array<int>" * with_ids
    pieces = saved(map_batches(docs.select(F.col(f"`{key}`"), F.col(f"`{text}`")), tokenize, schema), "pieces")
    counts = pieces.groupBy("task", "length").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    earlier = counts.select("task", "length", F.coalesce(before, F.lit(0)).alias("earlier"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = docs.sparkSession.sparkContext.broadcast(Places(plan_sequences(totals, size)))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.value.find(*(batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "number")))
            names = [c for c in batch.schema.names if c != "number"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(sequence), pa.array(offset)], names=[*names, "sequence_id", "offset"])

    few = counts.limit(SENT_ROWS + 1).count() <= SENT_ROWS
    numbered = pieces.join(F.broadcast(earlier) if few else earlier, ["task", "length"]).withColumn("number", F.col("number") + F.col("earlier"))
    numbered = numbered.select(f"`{key}`", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids, "number")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.schema if f.name != "number")
    return map_batches(numbered, settle, f"{schema}, sequence_id bigint, offset bigint")
