"""Computing an input once for several consumers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame


@contextmanager
def reused(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Persist ``df`` for the consumers inside the block and release it afterwards.

    Results that must outlive the block should be materialised inside it
    (for example with ``checkpoint()``), since the cache is dropped on exit.
    Spilling to disk keeps large inputs safe when they do not fit in memory.
    """
    kept = df.persist(level)
    try:
        yield kept
    finally:
        kept.unpersist()
