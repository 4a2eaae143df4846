"""Jobs over the sequential number table and its change batch.

The number table is the classic playground for row changes and layout: it is
created as a versioned table partitioned by ``part``, a row is deleted, one
is updated, an earlier version is restored, and a change batch is merged in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.caching import reused
from strata.operators.joins import bucketed_join, save_bucketed
from strata.sources import snapshots as snap
from strata.sources.files import read_named, read_partitioned, sql_over_views, write_partitioned
from strata.workspace import new_dir, work_root

# Parameters of the classic change sequence on the number table.
DELETED_NUMBER = 1600
UPDATED_NUMBER = 1599
UPDATED_TO = -1
LOOKUP_NUMBER = 13759
BUCKETS = 32

NUMBER_PART_SUMMARY_SQL = """
SELECT part, CAST(count(*) AS BIGINT) AS numbers, CAST(sum(number) AS DECIMAL(38,0)) AS number_sum,
       max(timestamp) AS max_timestamp
FROM number_log GROUP BY part
"""

NUMBER_SNAPSHOT_SQL = "SELECT number, part, timestamp FROM number_log"

NUMBER_AFTER_DELETE_SQL = f"""
SELECT number, part, timestamp FROM number_log WHERE NOT coalesce(number = {DELETED_NUMBER}, false)
"""

NUMBER_AFTER_UPDATE_SQL = f"""
SELECT CASE WHEN number = {UPDATED_NUMBER} THEN {UPDATED_TO} ELSE number END AS number, part, timestamp
FROM number_log WHERE NOT coalesce(number = {DELETED_NUMBER}, false)
"""

NUMBER_POINT_LOOKUP_SQL = f"SELECT number, part, timestamp FROM number_log WHERE number = {LOOKUP_NUMBER}"

NUMBER_UPSERT_SQL = """
WITH winners AS (
  SELECT number, part, timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY number ORDER BY timestamp DESC, part DESC) AS rn
    FROM number_patch) WHERE rn = 1)
SELECT number, part, timestamp FROM number_log
WHERE number NOT IN (SELECT number FROM winners)
UNION ALL
SELECT number, part, timestamp FROM winners
"""

BUCKET_AUDIT_SQL = """
SELECT CAST(number % 10 AS INT) AS bucket, count(*) AS numbers,
       count(CASE WHEN part IS DISTINCT FROM number % 10 THEN 1 END) AS misplaced,
       sum(power(number, 2)) AS square_sum
FROM changed_numbers GROUP BY 1
"""
NUMBER_BUCKET_AUDIT_SQL = f"""
WITH changed_numbers AS (
  SELECT CASE WHEN number = 1599 THEN -1 ELSE number END AS number, part FROM number_log WHERE number IS DISTINCT FROM 1600)
{BUCKET_AUDIT_SQL}
"""

NUMBER_VERSION_CHANGES_SQL = """
WITH old AS (SELECT number, part, timestamp FROM number_log),
     patch AS (SELECT number, part, timestamp FROM number_patch
               QUALIFY row_number() OVER (PARTITION BY number ORDER BY timestamp DESC NULLS LAST, part DESC NULLS LAST) = 1),
     new AS (SELECT * FROM patch UNION ALL
             SELECT * FROM old WHERE number <> 1600 AND number NOT IN (SELECT number FROM patch))
SELECT coalesce(o.number, n.number) AS number,
       CASE WHEN n.number IS NULL THEN 'deleted' WHEN o.number IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       o.timestamp AS old_timestamp, n.timestamp AS new_timestamp
FROM old o FULL JOIN new n ON o.number = n.number
WHERE o.number IS NULL OR n.number IS NULL OR o.part IS DISTINCT FROM n.part OR o.timestamp IS DISTINCT FROM n.timestamp
"""

NUMBER_BUCKETED_JOIN_SQL = """
SELECT l.number, l.part, l.timestamp AS log_timestamp, p.timestamp AS patch_timestamp
FROM number_log l JOIN number_patch p ON l.number = p.number
"""


def _numbers(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "number_log").select("number", "part", "timestamp")


def create_number_table(spark: SparkSession, folder: str) -> str:
    """Version 0 of a versioned number table partitioned by ``part``; returns its root."""
    root = new_dir(spark, "number_table")
    snap.write_version(_numbers(spark, folder), root, partition_by=["part"])
    return root


def run_change_sequence(spark: SparkSession, folder: str, restore: bool = True) -> str:
    """Create (0), delete 1600 (1), update 1599 to -1 (2) and optionally restore version 0 (3)."""
    root = create_number_table(spark, folder)
    snap.delete_rows(spark, root, F.col("number") == DELETED_NUMBER)
    snap.update_rows(spark, root, F.col("number") == UPDATED_NUMBER, {"number": UPDATED_TO})
    if restore:
        snap.restore_version(spark, root, 0)
    return root


def number_snapshot_create(spark: SparkSession, folder: str) -> DataFrame:
    """Write the number table as version 0 (partitioned by part) and read that version back."""
    root = create_number_table(spark, folder)
    return snap.read_version(spark, root, 0)


def number_delete_row(spark: SparkSession, folder: str) -> DataFrame:
    """Delete number 1600, committing version 1; returns the new current version."""
    root = create_number_table(spark, folder)
    snap.delete_rows(spark, root, F.col("number") == DELETED_NUMBER)
    return snap.read_version(spark, root)


def number_update_row(spark: SparkSession, folder: str) -> DataFrame:
    """After the delete, set number 1599 to -1 (its part stays 9); returns version 2."""
    root = run_change_sequence(spark, folder, restore=False)
    return snap.read_version(spark, root)


def number_read_version(spark: SparkSession, folder: str, version: int | None = 1) -> DataFrame:
    """Rows of an earlier version (default 1) after the whole change sequence has run."""
    root = run_change_sequence(spark, folder, restore=True)
    return snap.read_version(spark, root, version)


def number_restore_version(spark: SparkSession, folder: str) -> DataFrame:
    """Restore version 0 as version 3 after the delete and update; returns the current rows."""
    root = run_change_sequence(spark, folder, restore=True)
    return snap.read_version(spark, root)


def number_history(spark: SparkSession, folder: str) -> DataFrame:
    """The version list after create, delete, update and restore."""
    root = run_change_sequence(spark, folder, restore=True)
    return snap.history(spark, root).select("version", "operation", "row_count", "affected_rows", "committed_at")


def number_expired_versions(spark: SparkSession, folder: str, retain_hours: float = 0.0) -> DataFrame:
    """Files of versions past retention (0 hours by default) that no live version uses."""
    root = run_change_sequence(spark, folder, restore=True)
    return snap.expired_files(spark, root, retain_hours)


def number_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change batch into version 0 on ``number``; latest timestamp wins per number."""
    root = create_number_table(spark, folder)
    patch = read_named(spark, folder, "number_patch").select("number", "part", "timestamp")
    snap.merge_rows(spark, root, patch, ["number"], ["timestamp"])
    return snap.read_version(spark, root)


def number_compaction(spark: SparkSession, folder: str, target_bytes: int = 64 << 20, least_files: int = 4) -> DataFrame:
    """Merge each part's small files as version 1: rows, and files before and after, for each part.

    Version 0 has at least ``least_files`` files a part, each with every fourth of its rows or so.
    """
    root = new_dir(spark, "number_table")
    numbers = _numbers(spark, folder)
    smallest = numbers.groupBy("part").count().agg(F.min("count")).first()[0] or 0
    snap.write_version(numbers, root, partition_by=["part"], rows_per_file=max(1, smallest // least_files))
    snap.compact(spark, root, target_bytes)
    before, after = (snap.version_layout(spark, root, version) for version in (0, 1))
    before = before.select("part", "row_count", F.col("files").alias("files_before"))
    return before.join(after.select("part", F.col("files").alias("files_after")), "part")


def number_bucket_audit(spark: SparkSession, folder: str) -> DataFrame:
    """After the delete and the update: rows, misplaced rows and a sum of squares per number modulo 10."""
    root = run_change_sequence(spark, folder, restore=False)
    return sql_over_views(spark, BUCKET_AUDIT_SQL, changed_numbers=snap.read_version(spark, root))


def number_version_changes(spark: SparkSession, folder: str, older: int = 0, newer: int = 2) -> DataFrame:
    """Numbers whose rows differ between two versions, after a delete (version 1) and a merge of the change batch (2)."""
    root = create_number_table(spark, folder)
    snap.delete_rows(spark, root, F.col("number") == DELETED_NUMBER)
    patch = read_named(spark, folder, "number_patch").select("number", "part", "timestamp")
    snap.merge_rows(spark, root, patch, ["number"], ["timestamp", "part"])
    return changed_rows(snap.read_version(spark, root, older), snap.read_version(spark, root, newer))


def changed_rows(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Compare two states of the number table: each number inserted, updated or deleted, with both timestamps."""
    old = older.select("number", F.struct("part", "timestamp").alias("old"))
    new = newer.select("number", F.struct("part", "timestamp").alias("new"))
    differ = old.join(new, "number", "full").filter(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("new").isNull(), "deleted").when(F.col("old").isNull(), "inserted").otherwise("updated")
    return differ.select("number", change.alias("change"), F.col("old.timestamp").alias("old_timestamp"), F.col("new.timestamp").alias("new_timestamp"))


def number_part_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per part: row count, exact sum and latest timestamp, both aggregates from one cached input."""
    work_root(spark)
    with reused(_numbers(spark, folder)) as base:
        sizes = base.groupBy("part").agg(
            F.count(F.lit(1)).cast("bigint").alias("numbers"),
            F.sum(F.col("number").cast("decimal(38,0)")).cast("decimal(38,0)").alias("number_sum"),
        )
        latest = base.groupBy("part").agg(F.max("timestamp").alias("max_timestamp"))
        # One row per part: materialise the small result before the cache is released.
        return sizes.join(latest, "part").checkpoint(eager=True)


def number_point_lookup(spark: SparkSession, folder: str, k: int = LOOKUP_NUMBER) -> DataFrame:
    """Look up ``k`` in the part-partitioned dataset; the part predicate prunes to one folder."""
    path = new_dir(spark, "number_by_part")
    numbers = _numbers(spark, folder)
    write_partitioned(numbers, path, ["part"])
    data = read_partitioned(spark, path, numbers.schema)
    return data.where((F.col("number") == k) & (F.col("part") == k % 10))


def number_point_lookup_unpruned(spark: SparkSession, path: str, k: int = LOOKUP_NUMBER) -> DataFrame:
    """The same lookup without the partition key: every part folder is scanned."""
    return spark.read.parquet(path).where(F.col("number") == k)


def number_point_lookup_full_scan(spark: SparkSession, folder: str, k: int = LOOKUP_NUMBER) -> DataFrame:
    """Look up ``k`` in the part-partitioned dataset by number alone (no folder is pruned)."""
    path = new_dir(spark, "number_by_part")
    numbers = _numbers(spark, folder)
    write_partitioned(numbers, path, ["part"])
    return read_partitioned(spark, path, numbers.schema).where(F.col("number") == k)


def number_bucketed_join(spark: SparkSession, folder: str, buckets: int = BUCKETS) -> DataFrame:
    """Save both tables bucketed on number, then join them without a shuffle."""
    tag = new_dir(spark, "bucketed")
    suffix = tag.rsplit("-", 1)[-1]
    log = save_bucketed(_numbers(spark, folder), f"number_log_b{suffix}", "number", buckets, f"{tag}/log")
    patch = save_bucketed(
        read_named(spark, folder, "number_patch").select("number", "part", "timestamp"),
        f"number_patch_b{suffix}", "number", buckets, f"{tag}/patch",
    )
    joined = bucketed_join(
        log.select("number", "part", F.col("timestamp").alias("log_timestamp")),
        patch.select("number", F.col("timestamp").alias("patch_timestamp")),
        "number",
    )
    return joined.select("number", "part", "log_timestamp", "patch_timestamp")
