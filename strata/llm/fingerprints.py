"""Document fingerprints: the ``k`` smallest shingle hashes of a text (a bottom-k sketch).

Two sketches give an estimate of how much two texts resemble or contain each other, one sketch gives the number of distinct
shingles, and the sketches of parts merge into that of the whole.  Shingles are runs of five words, words being runs without
white space, with A-Z as a-z.  A text of fewer words has one shingle, its whole word sequence; a null or blank text has an empty
sketch.  Equal texts have equal sketches.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.batches import lists, map_batches, shingle_sets
from strata.llm.tables import order_of, with_ranges

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
_HASHES = float(2**63)


def sketch_texts(docs: DataFrame, text: str = "text", size: int = SKETCH_SIZE, words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the column ``sketch``: each text's smallest shingle hashes, ascending."""
    rest = [c for c in docs.columns if c != "sketch"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = lists([s[:size] for s in shingle_sets(batch.column(rest.index(text)), words)])
            yield pa.RecordBatch.from_arrays([*batch.columns, sketches], names=[*rest, "sketch"])

    kept = docs.select(*(F.col(f"`{c}`") for c in rest))
    return map_batches(kept, add, kept.withColumn("sketch", F.lit(None).cast("array<bigint>")).schema)


def merge_sketches(sketches: DataFrame, by: list[str], size: int = SKETCH_SIZE) -> DataFrame:
    """One sketch for each group, that of all its texts together.

    Every task first keeps its own smallest ``size`` hashes of a group, so that a group of any size reaches the next task small.
    """
    hashes = sketches.select(*by, F.explode("sketch").alias("hash")).distinct()
    place = F.row_number().over(Window.partitionBy(*by).orderBy("hash"))
    return hashes.withColumn("place", place).filter(F.col("place") <= size).groupBy(*by).agg(F.array_sort(F.collect_list("hash")).alias("sketch"))


def resemblance(a: Column | str, b: Column | str, size: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets; exact for small sets, and 1 for two empty ones."""
    a, b = F.col(a) if isinstance(a, str) else a, F.col(b) if isinstance(b, str) else b
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, size)
    shared = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return F.when(F.size(union) == 0, 1.0).otherwise(shared / F.size(union))


def distinct_shingles(sketch: Column | str, size: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles behind a sketch; exact below ``size``."""
    sketch = F.col(sketch) if isinstance(sketch, str) else sketch
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise((size - 1) * _HASHES / F.element_at(sketch, -1))


def containment(a: Column | str, b: Column | str, size: int = SKETCH_SIZE) -> Column:
    """Estimate the share of ``a``'s shingles that ``b`` has too (0 to 1); 1 if ``a`` has none."""
    a, b = F.col(a) if isinstance(a, str) else a, F.col(b) if isinstance(b, str) else b
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, size)
    shared = resemblance(a, b, size) * distinct_shingles(union, size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def _alike(a: np.ndarray, b: np.ndarray, size: int) -> float:
    """As ``resemblance``, for two sketches in numpy."""
    union = np.union1d(a, b)[:size]
    if not len(union):
        return 1.0
    return float(np.isin(union, np.intersect1d(a, b, assume_unique=True), assume_unique=True).mean())


def _text_of(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype(">i8").tobytes()).decode()


def with_following(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Put each document beside the next one by descending ``key`` (after the last, the first) with one shuffle of the texts.

    Returns ``part``, ``copy``, ``key`` and ``text``, sorted within tasks: the rows of a part follow each other there, and at its
    end stands a copy of the row that follows in the part after it.  Nulls come last; equal keys go by text.
    """
    rows = docs.select(order_of(key).alias("order"), F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    rows, parts = with_ranges(rows, docs, key)
    heads = sorted((r.part, r.head) for r in rows.groupBy("part").agg(F.max("order").alias("head")).collect())
    targets = [p for p, _ in heads[1:] + heads[:1]]
    extra = docs.sparkSession.createDataFrame([(head, part) for (_, head), part in zip(heads, targets, strict=True)], "`order` bigint, also int")
    places = F.array_compact(F.array(F.struct("part", F.lit(False).alias("copy")), F.when(F.col("also").isNotNull(), F.struct(F.col("also").alias("part"), F.lit(True).alias("copy")))))
    rows = rows.join(F.broadcast(extra), "order", "left").select("order", "key", "text", F.explode(places).alias("at"))
    rows = rows.select("at.part", "at.copy", "order", "key", "text")
    return rows.repartitionById(parts, "part").sortWithinPartitions("part", "copy", F.desc("order"), "text").drop("order")


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SKETCH_SIZE) -> DataFrame:
    """Fingerprint every text and an edited form of it, to see how the likeness of fingerprints follows an edit.

    The edited text has its last third replaced by as much of the beginning of the following document (see ``with_following``).
    Returns for each row its key, its length, the edited text's SHA-256, both fingerprints (base64 of the big-endian hashes), and
    the likeness of its fingerprint to the edited text's and to the following document's.  Null texts count as empty.
    """
    kinds = docs.select(F.col(f"`{key}`").alias(key)).schema[0].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                parts, copies, keys = (batch.column(i).to_pylist() for i in range(3))
                column = batch.column(3).fill_null("")
                rows = list(zip(parts, copies, keys, column.to_pylist(), (s[:size] for s in shingle_sets(column, SHINGLE_WORDS)), strict=True))
                pairs = [(a, b) for a, b in zip([last, *rows[:-1]] if last else rows[:-1], rows if last else rows[1:], strict=True) if a[0] == b[0] and not a[1]]
                last = rows[-1]
                edited = [a[3][: len(a[3]) - len(a[3]) // 3] + b[3][: len(a[3]) // 3] for a, b in pairs]
                sketches = [s[:size] for s in shingle_sets(pa.array(edited, pa.string()), SHINGLE_WORDS)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([a[2] for a, _ in pairs], batch.column(2).type),
                        pa.array([len(a[3]) for a, _ in pairs], pa.int64()),
                        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                        pa.array([_text_of(a[4]) for a, _ in pairs], pa.string()),
                        pa.array([_text_of(s) for s in sketches], pa.string()),
                        pa.array([_alike(a[4], s, size) for (a, _), s in zip(pairs, sketches, strict=True)], pa.float64()),
                        pa.array([_alike(a[4], b[4], size) for a, b in pairs], pa.float64()),
                    ],
                    names=[key, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
                )

    schema = f"`{key}` {kinds}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return map_batches(with_following(docs, key, text), compare, schema)
