"""Joins of a large table to a lookup table, and joins of bucketed tables.

No join here forces a broadcast: Spark sends a side to all tasks if its size
in bytes is below ``spark.sql.autoBroadcastJoinThreshold``, by estimate or as
measured at runtime, and shuffles otherwise.

Right and full outer joins keep the large side from being shuffled when the
lookup is small: the matched pairs come from an inner (or left) join, and
lookup rows with no partner are found by an anti join against the large
side's distinct matched keys, which a map-side partial aggregate reduces
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.workspace import stored


def lookup_join(big: DataFrame, small: DataFrame, big_key: Column, small_key: str, how: str) -> DataFrame:
    """Join ``big`` to ``small`` on ``big_key == small[small_key]``; NULL keys never match.

    ``how`` is one of inner, left, right, full, semi, anti.  For inner, left,
    right and full the result has all columns of both sides (``_k`` is used
    internally); semi and anti return ``big``'s columns.
    """
    keyed = big.withColumn("_k", big_key)
    cond = keyed["_k"] == small[small_key]
    if how in ("semi", "anti"):
        return keyed.join(small, cond, f"left_{how}").drop("_k")
    if how in ("inner", "left"):
        return keyed.join(small, cond, how).drop("_k")
    if how not in ("right", "full"):
        raise ValueError(f"unknown join type {how!r}")
    pairs = keyed.join(small, cond, "inner" if how == "right" else "left").drop("_k")
    lookup_keys = small.select(F.col(small_key).alias("_k"))
    matched = keyed.select("_k").join(lookup_keys, "_k", "left_semi").distinct()
    lonely = small.join(matched, small[small_key] == matched["_k"], "left_anti")
    big_nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in big.schema.fields]
    lonely = lonely.select(*big_nulls, *[lonely[c] for c in small.columns])
    return pairs.unionByName(lonely)


def with_unique_names(left: DataFrame, right: DataFrame, keep: list[str], suffix: str = "_right") -> DataFrame:
    """Rename ``right``'s columns that clash with ``left``'s by adding ``suffix``.

    Without this a joined result cannot be saved, as table columns must be
    unique.  Columns listed in ``keep`` are not renamed.
    """
    clashes = {c: f"{c}{suffix}" for c in right.columns if c in left.columns and c not in keep}
    return right.withColumnsRenamed(clashes) if clashes else right


def save_bucketed(
    df: DataFrame,
    table: str,
    key: str,
    buckets: int,
    path: str,
    sort_by: list[str] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Save ``df`` as an external catalog table hash-bucketed on ``key`` and sorted within its files.

    Rows are grouped by bucket id (the same hash that bucketing uses) before
    the write, so each task writes one or a few buckets.  By default this is
    a rebalance: adaptive execution merges small tasks and splits a bucket
    holding a large share of the rows over several tasks, which then write
    it as several sorted files.  With ``tasks``, rows are range-partitioned
    on (bucket id, hash of the row) into exactly that many tasks.
    """
    sort_by = sort_by or [key]
    bucket_id = F.pmod(F.hash(F.col(key)), F.lit(buckets))
    if tasks is None:
        grouped = df.withColumn("_bucket", bucket_id).hint("rebalance", "_bucket").drop("_bucket")
    else:
        spread = F.xxhash64(*[F.col(c) for c in df.columns])
        grouped = df.repartitionByRange(tasks, bucket_id, spread)
    (
        grouped
        .write.mode("errorifexists")
        .bucketBy(buckets, key)
        .sortBy(*sort_by)
        .option("path", path)
        .saveAsTable(table)
    )
    return df.sparkSession.table(table)


def bucketed_join(
    left_table: DataFrame, right_table: DataFrame, key: str, how: str = "inner", hot_share: float = 0.01, ways: int = 64
) -> DataFrame:
    """Join two tables bucketed on ``key`` with equal bucket counts, inner or left, without reshuffling them.

    The merge hint keeps the planner from broadcasting; the bucketed scans
    already satisfy the join's distribution.  Only rows of hot keys, those with more than
    ``hot_share`` of the left rows, are shuffled: they are dealt ``ways`` ways, and each way gets a copy of the key's right rows.
    So no task has to join a whole hot key.  A table with hot keys belongs on the left.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unknown join type {how!r}")
    counts = left_table.groupBy(F.col(key).alias("_hot")).agg(F.count(F.lit(1)).alias("_n")).where("_hot IS NOT NULL")
    hot = stored(counts.where(F.col("_n") > hot_share * left_table.count()).select("_hot"), "hot_keys")
    if hot.isEmpty():
        return left_table.join(right_table.hint("merge"), on=key, how=how)
    # There are fewer than 1 / hot_share hot keys.
    hot = F.broadcast(hot)
    calm = left_table.join(hot, F.col(key) == F.col("_hot"), "left_anti").join(right_table.hint("merge"), on=key, how=how)
    dealt = left_table.join(hot, F.col(key) == F.col("_hot"), "left_semi").withColumn("_way", F.monotonically_increasing_id() % ways)
    copies = right_table.join(hot, F.col(key) == F.col("_hot"), "left_semi").withColumn("_way", F.explode(F.sequence(F.lit(0), F.lit(ways - 1)).cast("array<bigint>")))
    return calm.unionByName(dealt.join(copies.hint("merge"), on=[key, "_way"], how=how).drop("_way"))
