"""Shared helpers for jobs that work on Arrow batches inside tasks: shipping the package, and hashing words with numpy."""

from __future__ import annotations

import ctypes
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Bytes of text that the numpy steps take at once; a longer single text is taken whole.
CHUNK_BYTES = 1 << 20

_RADIX = 0x9E3779B97F4A7C15
_RADIX_INVERSE = pow(_RADIX, -1, 1 << 64)
_SHINGLE_RADIX = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1


@cache
def _ship_package(application: str) -> str:
    """Zip this library, and have Spark hand the archive to every Python worker of one application."""
    root = Path(__file__).resolve().parents[1]
    archive = Path(tempfile.mkdtemp(prefix="strata-")) / "strata_workers.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for path in sorted(root.rglob("*.py")):
            out.write(path, path.relative_to(root.parent))
    SparkSession.active().sparkContext.addPyFile(str(archive))
    return str(archive)


def release_memory() -> None:
    """Give memory that a step has freed back to the system, as Python workers stay on for later stages."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow`` whose workers can import this library wherever they run."""
    if Path(__file__).exists():
        _ship_package(df.sparkSession.sparkContext.applicationId)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        release_memory()

    return df.mapInArrow(run, schema)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the splitmix64 finaliser), so that their order is as good as random."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of(radix: int, n: int) -> np.ndarray:
    steps = np.full(n, radix, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers_of(_RADIX, n), _powers_of(_RADIX_INVERSE, n)


#: A random-looking value for each byte, to hash words exactly as they are; and the same with A-Z as a-z.
EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_RADIX))
FOLDED = EXACT.copy()
FOLDED[65:91] = EXACT[97:123]


def byte_class(separators: Callable[[int], bool]) -> np.ndarray:
    """A table that is true for every byte value belonging to a word."""
    return np.array([not separators(b) for b in range(256)])


#: Words are runs without ASCII white space.
SPACED_WORDS = byte_class(lambda b: b == 32 or 9 <= b <= 13)
#: Words are runs of ASCII letters, digits and any non-ASCII characters.
PLAIN_WORDS = byte_class(lambda b: b < 48 or 58 <= b <= 64 or 91 <= b <= 96 or 123 <= b <= 127)


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string array into runs of rows: first row, end row, their UTF-8 bytes, and each row's offset in them (one more than rows).

    Null texts count as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, end, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


def hash_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = SPACED_WORDS, values: np.ndarray = FOLDED) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Find the words of several texts at once.

    Returns a 64-bit hash of each word (A-Z as a-z by default), its first byte and end byte, and each text's first word (one more than texts).
    A word's hash is a polynomial over its bytes, taken from one running sum over all of them.
    """
    n = len(data)
    if not n:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = letters[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < n)]
    begins[cuts], ends[cuts - 1] = inside[cuts], inside[cuts - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    up, down = _powers(1 << max(20, int(n).bit_length()))
    terms = values[data]
    terms *= up[:n]
    sums = np.cumsum(terms, dtype=np.uint64)
    hashes = mix((sums[ends] - sums[begins] + terms[begins]) * down[begins])
    return hashes, begins, ends + 1, np.searchsorted(begins, offsets)


def hash_runs(words: np.ndarray, first: np.ndarray, k: int, whole_if_short: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every run of ``k`` consecutive words inside each text.

    Returns the hashes, the index of each run's first word, and each text's first run (one more than texts).  A text of fewer
    words gives one run of all its words, or none if ``whole_if_short`` is off; a text without words gives none.
    """
    counts, at = np.diff(first), np.arange(len(words))
    left = np.repeat(first[1:], counts) - at
    total = np.zeros(len(words), np.uint64)
    for j in range(min(k, len(words))):
        factor = np.uint64(pow(_SHINGLE_RADIX, j + 1, 1 << 64))
        total[: len(words) - j] += np.where(left[: len(words) - j] > j, words[j:] * factor, np.uint64(0))
    keep = left >= k
    if whole_if_short:
        short = (counts > 0) & (counts < k)
        keep[first[:-1][short]] = True
    at = at[keep]
    return mix(total[keep]), at, np.searchsorted(at, first)


def hash_runs_at(words: np.ndarray, starts: np.ndarray, k: int) -> np.ndarray:
    """The hashes that ``hash_runs`` gives for runs of ``k`` words at some starts; all must fit in their texts."""
    total = np.zeros(len(starts), np.uint64)
    for j in range(k):
        total += words[starts + j] * np.uint64(pow(_SHINGLE_RADIX, j + 1, 1 << 64))
    return mix(total)


def shingle_sets(texts: pa.Array, width: int = 5, letters: np.ndarray = SPACED_WORDS) -> Iterator[np.ndarray]:
    """Each text's distinct word shingles as sorted 63-bit hashes; empty for a text without words."""
    for _, _, data, offsets in text_chunks(texts):
        words, _, _, first = hash_words(data, offsets, letters)
        runs, _, first = hash_runs(words, first, width)
        runs = (runs >> np.uint64(1)).astype(np.int64)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            yield np.unique(runs[a:b])


def lists(rows: list[np.ndarray], kind: pa.DataType = pa.int64()) -> pa.ListArray:
    """An Arrow list array from one numpy array per row."""
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows) if rows else [], kind))
