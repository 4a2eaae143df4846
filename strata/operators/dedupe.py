"""Removing repeated rows and picking one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of each distinct row; NULL equals NULL, text compares exactly.

    Planned as a hash aggregate on all columns with a map-side partial step,
    so repeated copies collapse before the shuffle.
    """
    return df.dropDuplicates()


def first_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the smallest non-NULL ``order_col`` (ties by all columns).

    The smallest value per key comes from a hash aggregate (partial on the
    map side, so a hot key is reduced before the shuffle); rows holding it
    are joined back (the per-key table is small enough for adaptive
    execution to broadcast, or the join's skew handling splits a hot key);
    only the few tied candidates per key are then compared whole.
    """
    others = [c for c in df.columns if c not in keys and c != order_col]
    best = df.groupBy(*keys).agg(F.min(order_col).alias("_best"))
    best = best.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], "_best")
    cond = F.col(order_col).eqNullSafe(F.col("_best"))
    for i, k in enumerate(keys):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_key{i}"))
    candidates = df.join(best, cond, "inner").select(*df.columns)
    packed = F.struct(F.col(order_col), *[F.col(c) for c in others])
    chosen = candidates.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return chosen.select(*[F.col(c) for c in keys], "_best.*").select(*df.columns)


def latest_per_key(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """One row per key: the greatest by ``order_cols``, then by the remaining columns.

    Identical rows collapse; the result is deterministic.  Computed as a
    ``max`` of a struct, a map-side combinable aggregate safe under key skew.
    """
    others = [c for c in df.columns if c not in keys and c not in order_cols]
    packed = F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in others])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(c) for c in keys], "_best.*").select(*df.columns)


def row_counts_by(df: DataFrame, key: str) -> DataFrame:
    """Per ``key`` value: ``row_count``, ``distinct_rows`` and ``duplicate_rows``.

    Rows are first collapsed to (row, copies) with a partial aggregate, so the
    second aggregation sees each distinct row once, whatever the duplication.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    out = copies.groupBy(key).agg(
        F.sum("_copies").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    )
    return out.withColumn("duplicate_rows", (F.col("row_count") - F.col("distinct_rows")).cast("bigint"))
