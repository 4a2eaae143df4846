"""Versioned Parquet tables: every version is a plain Parquet dataset, and one history row says what it is.

A change reads the current version, applies a filter, an expression or a join,
and writes the result as the next version's folder; Spark plans it like any
other job.  A version can be read by its number for as long as its folder
exists.  Its history row is written last, so a write that fails before is never
seen, and only if no row of that version exists, so two writers can't both
commit it.  Restoring a version writes no data: the new history row names the
old folder.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timedelta, timezone
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators.changes import delete_where, matches, update_where
from strata.operators.dedupe import latest_per_key
from strata.operators.layout import layout_report
from strata.sources.files import read_partitioned, with_folder_keys, write_partitioned
from strata.workspace import create_text_file, path_exists, stored

HISTORY_SCHEMA = (
    "version bigint, operation string, parameters string, row_count bigint, affected_rows bigint, metrics string, "
    "committed_at timestamp, folder string, table_schema string, partition_by array<string>"
)
TIME_FORMAT = "%Y-%m-%dT%H:%M:%S.%fZ"


class VersionError(ValueError):
    """Raised for an unknown version or a table that does not exist."""


class ConcurrentCommitError(RuntimeError):
    """Another writer committed the same version first."""


def history(spark: SparkSession, root: str) -> DataFrame:
    """One row per committed version: what made it, its rows, and the folder that holds them."""
    if not path_exists(spark, f"{root}/history"):
        raise VersionError(f"no versioned table at {root}")
    return spark.read.schema(HISTORY_SCHEMA).json(f"{root}/history")


def _version(spark: SparkSession, root: str, version: int | None = None) -> Row:
    """The history row of ``version`` (default: the latest)."""
    rows = history(spark, root)
    row = rows.orderBy(F.desc("version")).first() if version is None else rows.where(F.col("version") == version).first()
    if row is None:
        raise VersionError(f"version {version} does not exist in {root}")
    return row


def latest_version(spark: SparkSession, root: str) -> int | None:
    return _version(spark, root)["version"] if path_exists(spark, f"{root}/history") else None


def _schema(row: Row) -> StructType:
    return StructType.fromJson(json.loads(row["table_schema"]))


def _rows(spark: SparkSession, row: Row) -> DataFrame:
    return read_partitioned(spark, row["folder"], _schema(row))


def read_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """Rows of ``version`` (default: the latest).  An unknown version raises :class:`VersionError`."""
    return _rows(spark, _version(spark, root, version))


def version_layout(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """Rows, files and bytes of a version for each value of its partition columns."""
    row = _version(spark, root, version)
    return layout_report(spark, row["folder"], row["partition_by"], _schema(row))


def _new_folder(root: str, version: int) -> str:
    """A folder named by the version that writes it; of two writers of one version, each has its own."""
    return f"{root}/versions/{version}-{uuid.uuid4().hex[:12]}"


def _committed_at(row: Row) -> datetime:
    return row["committed_at"].astimezone(timezone.utc).replace(tzinfo=None)


def _write(df: DataFrame, root: str, version: int, partition_by: list[str], rows_per_file: int = 0) -> tuple[str, int]:
    """Write the rows of a version to a folder of its own; returns the folder and how many there are."""
    folder = _new_folder(root, version)
    if partition_by:
        write_partitioned(df, folder, partition_by, rows_per_file=rows_per_file)
    else:
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    return folder, df.sparkSession.read.schema(df.schema).parquet(folder).count()


def _commit(spark: SparkSession, root: str, previous: Row | None, **row) -> int:
    """Write the history row that makes a version visible."""
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    if previous is not None:
        # Commit times never decrease, even if the clock does.
        now = max(now, _committed_at(previous))
    version = 0 if previous is None else previous["version"] + 1
    texts = {name: json.dumps(row[name], sort_keys=True, default=str) for name in ("parameters", "metrics")}
    text = json.dumps({**row, **texts, "version": version, "committed_at": now.strftime(TIME_FORMAT)})
    if not create_text_file(spark, f"{root}/history/{version}.json", text):
        raise ConcurrentCommitError(f"version {version} of {root} was committed by another writer")
    return version


def write_version(df: DataFrame, root: str, partition_by: list[str] | tuple = (), rows_per_file: int = 0) -> int:
    """Commit ``df`` as the next version, which replaces all rows; the first write creates the table."""
    spark = df.sparkSession
    previous = _version(spark, root) if path_exists(spark, f"{root}/history") else None
    folder, count = _write(df, root, 0 if previous is None else previous["version"] + 1, list(partition_by), rows_per_file)
    return _commit(
        spark, root, previous, operation="WRITE", parameters={"partition_by": list(partition_by)}, metrics={}, row_count=count,
        affected_rows=count, folder=folder, table_schema=df.schema.json(), partition_by=list(partition_by),
    )


def _change(spark: SparkSession, root: str, previous: Row, rows: DataFrame, operation: str, parameters: dict, count_changes) -> int:
    """Commit ``rows`` as the version after ``previous``; ``count_changes`` turns its row count into the metrics of the change."""
    folder, count = _write(rows, root, previous["version"] + 1, previous["partition_by"])
    metrics = count_changes(count)
    return _commit(
        spark, root, previous, operation=operation, parameters=parameters, metrics=metrics, row_count=count,
        affected_rows=sum(metrics.values()), folder=folder, table_schema=previous["table_schema"], partition_by=previous["partition_by"],
    )


def delete_rows(spark: SparkSession, root: str, predicate: str | Column) -> int:
    """Commit a version without the rows where ``predicate`` is true (NULL keeps the row)."""
    old = _version(spark, root)
    rows = delete_where(_rows(spark, old), predicate)
    return _change(spark, root, old, rows, "DELETE", {"predicate": predicate}, lambda count: {"rows_removed": old["row_count"] - count})


def update_rows(spark: SparkSession, root: str, predicate: str | Column, assignments: dict) -> int:
    """Commit a version where ``assignments`` are applied to rows matching ``predicate``.

    Right-hand sides see the old row; derived columns (such as a partition
    column computed from the updated one) are not recomputed.
    """
    old = _version(spark, root)
    current = _rows(spark, old)
    parameters = {"predicate": predicate, "set": assignments}
    rows = update_where(current, predicate, assignments)
    return _change(spark, root, old, rows, "UPDATE", parameters, lambda _: {"rows_changed": current.where(matches(predicate)).count()})


def merge_rows(spark: SparkSession, root: str, source: DataFrame, keys: list[str], order_cols: list[str]) -> int:
    """Upsert ``source`` on ``keys``: matching rows are replaced, new keys inserted.

    Per key, the source row greatest by ``order_cols`` wins.
    """
    old = _version(spark, root)
    schema = _schema(old)
    winners = latest_per_key(source.select(*[F.col(f.name).cast(f.dataType) for f in schema]), keys, order_cols)
    winners = stored(winners, "merge_source")
    current = _rows(spark, old)
    kept = current.join(winners.select(*keys), keys, "left_anti").select(*schema.fieldNames())

    def count_changes(count: int) -> dict:
        merged = winners.count()
        inserted = winners.join(current.select(*keys), keys, "left_anti").count()
        return {"rows_updated": old["row_count"] - (count - merged), "rows_inserted": inserted}

    return _change(spark, root, old, kept.unionByName(winners), "MERGE", {"keys": keys, "order_by": order_cols}, count_changes)


def restore_version(spark: SparkSession, root: str, version: int) -> int:
    """Commit a new version whose rows are those of ``version``; no data is written."""
    source = _version(spark, root, version)
    same = {name: source[name] for name in ("row_count", "folder", "table_schema", "partition_by")}
    return _commit(spark, root, _version(spark, root), operation="RESTORE", parameters={"version": version}, metrics={}, affected_rows=source["row_count"], **same)


def compact(spark: SparkSession, root: str, target_bytes: int) -> int:
    """Commit a version with the same rows in fewer files, each near ``target_bytes``.

    A partition of b bytes is written as b / target_bytes files, rounded up, but never as more than it has.  Its rows
    are dealt to them by a hash, so that a large partition is written by as many tasks.
    """
    old = _version(spark, root)
    rows, by = _rows(spark, old), old["partition_by"]
    files = F.least("files", F.ceil(F.col("bytes") / target_bytes)).cast("int").alias("_files")
    sizes = stored(version_layout(spark, root).select(*(F.col(c).alias(f"_{c}") for c in by), files), "partition_sizes")
    same_partition = reduce(and_, (rows[c].eqNullSafe(sizes[f"_{c}"]) for c in by), F.lit(True))
    dealt = F.pmod(F.xxhash64(*(rows[c] for c in rows.columns)), sizes["_files"])
    planned, keys = with_folder_keys(rows.join(sizes, same_partition).select(*(rows[c] for c in rows.columns), dealt.alias("_file")), by)
    folder = _new_folder(root, old["version"] + 1)
    tasks = sizes.agg(F.sum("_files")).first()[0] or 1
    planned.repartition(tasks, *keys, "_file").drop("_file").write.partitionBy(*keys).parquet(folder)
    same = {name: old[name] for name in ("row_count", "table_schema", "partition_by")}
    return _commit(
        spark, root, old, operation="OPTIMIZE", parameters={"target_bytes": target_bytes}, metrics={},
        affected_rows=old["row_count"], folder=folder, **same,
    )


def expired_files(spark: SparkSession, root: str, retain_hours: float, now: datetime | None = None) -> DataFrame:
    """Per expired version, the files that it wrote and no unexpired version uses: version, files, bytes.

    A version is expired when a newer version was committed more than
    ``retain_hours`` before ``now`` (UTC); the latest version never is.  Nothing is
    deleted.
    """
    limit = (now or datetime.now(timezone.utc).replace(tzinfo=None)) - timedelta(hours=retain_hours)
    rows = history(spark, root).select("version", "folder", "committed_at").orderBy("version").collect()
    used = {row["folder"] for row, newer in zip(rows, [*rows[1:], None]) if newer is None or _committed_at(newer) >= limit}
    gone = sorted({row["folder"] for row in rows} - used)
    if not gone:
        return spark.createDataFrame([], "version bigint, files bigint, bytes bigint")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(gone)
    version = F.regexp_extract("path", r"/versions/(\d+)-[0-9a-f]{12}/", 1).cast("bigint").alias("version")
    return files.groupBy(version).agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
