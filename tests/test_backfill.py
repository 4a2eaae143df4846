"""Silver rebuilt from mended events."""

from datetime import datetime

from strata.plans.customers import customer_silver_backfill


def test_operations_and_event_times_are_mended(spark, tmp_path):
    # Made-up events with misspelt operations and unreadable times.
    loaded = datetime(2026, 12, 11, 10, 0, 0, 500000)
    rows = [
        ("a", " append ", "12-01-2026 08:00:00", None),
        ("b", "Update", "2026-12-01", None),
        ("c", "DELETE", None, None),
        ("d", "merge", "12-01-2026 08:00:00", None),
        ("e", "APPEND", "12-01-2026 08:00:00", "{}"),
        (None, "APPEND", "12-01-2026 08:00:00", None),
    ]
    columns = "id string, operation string, operation_date string, _rescued_data string, load_ts timestamp, firstname string, lastname string, email string, address string"
    spark.createDataFrame([(*r, loaded, "f", "l", "", None) for r in rows], columns).write.parquet(f"{tmp_path}/customer_feed.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        out = customer_silver_backfill(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted((r.id, r.operation, r.operation_date) for r in out) == [
        ("a", "APPEND", "12-01-2026 08:00:00"), ("b", "UPDATE", "12-11-2026 10:00:00"), ("c", "DELETE", "12-11-2026 10:00:00"),
    ]
    assert len({r.replayed_at for r in out}) == 1 and out[0].replayed_at
