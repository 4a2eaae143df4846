"""Versioned tables: the change sequence, merge, restore, history, retention and compaction."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from strata.sources import snapshots as snap


def _numbers(spark, n=200):
    return spark.range(n).select(
        F.col("id").alias("number"),
        (F.col("id") % 10).cast("int").alias("part"),
        F.lit(datetime(2026, 12, 1)).alias("timestamp"),
    )


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_change_sequence(spark, scratch):
    root = f"{scratch}/numbers"
    base = _numbers(spark)
    assert snap.write_version(base, root, partition_by=["part"]) == 0
    assert snap.delete_rows(spark, root, F.col("number") == 160) == 1
    assert snap.update_rows(spark, root, F.col("number") == 159, {"number": -1}) == 2
    v0 = _sorted(base)
    assert _sorted(snap.read_version(spark, root, 0)) == v0
    v1 = _sorted(snap.read_version(spark, root, 1))
    assert len(v1) == 199 and all(r[0] != 160 for r in v1)
    v2 = _sorted(snap.read_version(spark, root))
    assert (-1, 9, datetime(2026, 12, 1)) in v2 and all(r[0] != 159 for r in v2)
    assert snap.restore_version(spark, root, 0) == 3
    assert _sorted(snap.read_version(spark, root)) == v0
    h = {r.version: (r.operation, r.row_count, r.affected_rows) for r in snap.history(spark, root).collect()}
    assert h == {0: ("WRITE", 200, 200), 1: ("DELETE", 199, 1), 2: ("UPDATE", 199, 1), 3: ("RESTORE", 200, 200)}
    with pytest.raises(snap.VersionError):
        snap.read_version(spark, root, 9)


def test_null_predicate_keeps_rows_and_absent_delete(spark, scratch):
    root = f"{scratch}/nulls"
    df = spark.createDataFrame([(1, 0.0), (2, None), (3, 2.0)], "id long, c double")
    snap.write_version(df, root)
    snap.delete_rows(spark, root, "c = 0")
    assert _sorted(snap.read_version(spark, root)) == [(2, None), (3, 2.0)]
    snap.delete_rows(spark, root, "c = 99")
    assert _sorted(snap.read_version(spark, root)) == [(2, None), (3, 2.0)]
    snap.update_rows(spark, root, "c IS NULL OR c = 2", {"c": F.col("id") * 10})
    assert _sorted(snap.read_version(spark, root)) == [(2, 20.0), (3, 30.0)]
    snap.delete_rows(spark, root, "true")
    assert snap.read_version(spark, root).count() == 0
    assert snap.history(spark, root).count() == 5


def test_merge_latest_source_row_wins(spark, scratch):
    root = f"{scratch}/merge"
    snap.write_version(_numbers(spark, 50), root, partition_by=["part"])
    t1, t2 = datetime(2026, 12, 5), datetime(2026, 12, 6)
    source = spark.createDataFrame(
        [(3, 3, t1), (3, 3, t2), (3, 3, t2), (1000, 0, t1), (1000, 0, t2), (7, 7, t1)],
        "number long, part int, timestamp timestamp",
    )
    snap.merge_rows(spark, root, source, ["number"], ["timestamp"])
    rows = {r.number: r.timestamp for r in snap.read_version(spark, root).collect()}
    assert len(rows) == 51 and rows[3] == t2 and rows[1000] == t2 and rows[7] == t1 and rows[8] == datetime(2026, 12, 1)
    last = snap.history(spark, root).orderBy(F.desc("version")).first()
    assert last.operation == "MERGE" and last.row_count == 51 and '"rows_inserted": 1' in last.metrics


def test_expired_files(spark, scratch):
    root = f"{scratch}/expiry"
    snap.write_version(_numbers(spark), root, partition_by=["part"])
    snap.delete_rows(spark, root, "number = 5")
    snap.restore_version(spark, root, 0)
    now = datetime.now(timezone.utc).replace(tzinfo=None) + timedelta(seconds=5)
    report = {r.version: (r.files, r.bytes) for r in snap.expired_files(spark, root, 0, now).collect()}
    assert set(report) == {1} and report[1][0] >= 1 and report[1][1] > 0
    assert snap.expired_files(spark, root, 1000, now).count() == 0


def test_compaction_reduces_files(spark, scratch):
    root = f"{scratch}/compact"
    df = spark.range(3000).select(
        F.col("id"), F.when(F.col("id") % 4 == 0, None).when(F.col("id") % 4 == 1, "").otherwise((F.col("id") % 2).cast("string")).alias("g"),
        F.concat(F.lit("x"), F.col("id").cast("string")).alias("s"),
    )
    snap.write_version(df, root, partition_by=["g"], rows_per_file=100)
    snap.compact(spark, root, target_bytes=1 << 30)
    before, after = ({r.g: (r.row_count, r.files) for r in snap.version_layout(spark, root, v).collect()} for v in (0, 1))
    assert set(before) == {None, "", "0", "1"} and all(before[g][1] >= 7 and after[g] == (750, 1) for g in before)
    assert _sorted(snap.read_version(spark, root)) == _sorted(snap.read_version(spark, root, 0)) == _sorted(df)


def test_compaction_keeps_to_the_target_size(spark, scratch):
    root = f"{scratch}/target"
    df = spark.range(20_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("s"))
    snap.write_version(df, root, rows_per_file=500)
    snap.compact(spark, root, target_bytes=300_000)
    before, after = (snap.version_layout(spark, root, v).first() for v in (0, 1))
    assert 1 < after.files <= -(-before.bytes // 300_000) < before.files


def test_uncommitted_write_is_invisible_and_versions_are_not_overwritten(spark, scratch):
    root = f"{scratch}/commits"
    base = _numbers(spark, 20)
    snap.write_version(base, root, partition_by=["part"])
    # A folder written without a history row, by a write that failed before committing, changes nothing that readers see.
    folder, count = snap._write(base.limit(3), root, 1, ["part"])
    assert count == 3 and snap.latest_version(spark, root) == 0
    assert _sorted(snap.read_version(spark, root)) == _sorted(base)
    first = snap._version(spark, root)
    assert snap.write_version(base.limit(5), root) == 1
    with pytest.raises(snap.ConcurrentCommitError):
        snap._change(spark, root, first, base, "WRITE", {}, lambda _: {})
    assert snap.read_version(spark, root).count() == 5
    assert snap.history(spark, root).count() == 2
