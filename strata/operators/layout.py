"""File-layout jobs: how rows are spread over the files of a dataset.

All rewrites go to a new path; inputs are never modified.  Reports read only
the file metadata columns (``_metadata.file_path`` / ``file_size``) and the
columns they summarise, so they prune everything else at the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Bits per column of a Z-order value (two columns give a 32-bit key).
ZORDER_BITS = 16


def write_repartitioned(df: DataFrame, path: str, n: int) -> None:
    """Shuffle rows evenly (round robin) into ``n`` files."""
    df.repartition(n).write.mode("errorifexists").parquet(path)


def write_coalesced(df: DataFrame, path: str, n: int) -> None:
    """Merge existing partitions into at most ``n`` files without a shuffle."""
    df.coalesce(n).write.mode("errorifexists").parquet(path)


def write_sorted_within_files(df: DataFrame, path: str, cols: list[str]) -> None:
    """Sort rows inside each file by ``cols`` (ascending, NULLs first); no order across files."""
    df.sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in cols]).write.mode("errorifexists").parquet(path)


def _row_hash(df: DataFrame) -> Column:
    return F.xxhash64(*[F.col(c) for c in df.columns])


def write_range_clustered(df: DataFrame, path: str, col: str, n: int) -> None:
    """Range-partition on ``col`` into ``n`` files, each sorted, so file key ranges do not overlap.

    A hash of the whole row breaks ties, so a key value holding many rows
    may be split over neighbouring files (sharing only that boundary value)
    instead of landing in one oversized file.
    """
    key = F.col(col).asc_nulls_first()
    clustered = df.repartitionByRange(n, key, _row_hash(df)).sortWithinPartitions(key)
    clustered.write.mode("errorifexists").parquet(path)


def _scaled(c: Column, lo: Column, hi: Column, bits: int) -> Column:
    top = (1 << bits) - 1
    span = F.when(hi > lo, hi - lo).otherwise(F.lit(1.0))
    return F.least(F.lit(top), F.greatest(F.lit(0), F.floor((c - lo) / span * top))).cast("long")


def zorder_value(cols: list[Column], bounds: list[tuple[Column, Column]], bits: int = ZORDER_BITS) -> Column:
    """Interleave the bits of each column scaled to ``[0, 2**bits)``; NULL when any input is NULL."""
    scaled = [_scaled(c, lo, hi, bits) for c, (lo, hi) in zip(cols, bounds)]
    k = len(scaled)
    z = F.lit(0).cast("long")
    for bit in range(bits):
        for i, s in enumerate(scaled):
            piece = F.shiftleft(F.shiftright(s, bit).bitwiseAND(F.lit(1)), bit * k + i)
            z = z.bitwiseOR(piece)
    return z


def write_zordered(df: DataFrame, path: str, cols: list[str], n: int) -> None:
    """Cluster rows that are close on all ``cols`` into the same files (Z-order curve).

    Each column is scaled between its approximate 1st and 99th percentiles
    (one global aggregate), so a few far-off values do not squeeze the bulk of
    the data into a sliver of the curve; values outside are clamped.  Rows
    are then range partitioned on the Z value into ``n`` files and sorted
    inside each.
    """
    quantiles = df.agg(
        *[F.percentile_approx(F.col(c).cast("double"), [0.01, 0.99], 10000).alias(f"q_{i}") for i, c in enumerate(cols)]
    ).collect()[0]
    bounds = []
    for i in range(len(cols)):
        lo, hi = quantiles[f"q_{i}"] or (0.0, 0.0)
        bounds.append((F.lit(float(lo)), F.lit(float(hi))))
    z = zorder_value([F.col(c).cast("double") for c in cols], bounds)
    keyed = df.withColumn("_z", z)
    ordered = keyed.repartitionByRange(n, F.col("_z").asc_nulls_first(), _row_hash(df)).sortWithinPartitions("_z")
    ordered.drop("_z").write.mode("errorifexists").parquet(path)


def file_stats(spark: SparkSession, path: str, cols: list[str] = ()) -> DataFrame:
    """Per data file: ``file``, ``rows_in_file``, ``bytes`` and min/max of ``cols``."""
    df = spark.read.parquet(path)
    aggs = [F.count(F.lit(1)).cast("bigint").alias("rows_in_file"), F.max("_metadata.file_size").cast("bigint").alias("bytes")]
    for c in cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.groupBy(F.col("_metadata.file_path").alias("file")).agg(*aggs)


def files_to_scan(stats: DataFrame, box: dict[str, tuple[float, float]]) -> DataFrame:
    """Per-file stats with ``overlaps``: true when the file's min/max ranges meet the box on every column.

    ``stats`` comes from :func:`file_stats` with the box columns; a file whose
    range misses the box on any column can be skipped by a scan filtering on it.
    """
    cond = F.lit(True)
    for col, (lo, hi) in box.items():
        cond = cond & (F.col(f"max_{col}") >= F.lit(lo)) & (F.col(f"min_{col}") <= F.lit(hi))
    return stats.withColumn("overlaps", F.coalesce(cond, F.lit(False)))


def layout_report(spark: SparkSession, path: str, by: list[str], schema=None) -> DataFrame:
    """Per value of the partition columns ``by``: ``row_count``, ``files`` and ``bytes`` of a partitioned dataset.

    With ``schema`` the partition values keep their declared type instead of
    the type inferred from folder names.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    per_file = reader.parquet(path).groupBy(*by, F.col("_metadata.file_path").alias("_file")).agg(
        F.count(F.lit(1)).alias("_rows"), F.max("_metadata.file_size").alias("_bytes")
    )
    return per_file.groupBy(*by).agg(
        F.sum("_rows").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.sum("_bytes").cast("bigint").alias("bytes"),
    )
