"""Synthetic change events are reproducible and follow their weights."""

from datetime import datetime

from pyspark.sql import functions as F

from strata.functions.timeparse import parse_month_first_text
from strata.sources.synthetic import generate_changes


def test_same_rows_at_any_partition_count(spark):
    at = datetime(2026, 12, 1, 6)
    a = generate_changes(spark, 3000, 42, datetime(2026, 12, 1), at=at, partitions=1)
    b = generate_changes(spark, 3000, 42, datetime(2026, 12, 1), at=at, partitions=7).repartition(5)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = generate_changes(spark, 3000, 43, datetime(2026, 12, 1), at=at)
    assert a.exceptAll(c).count() > 2900


def test_values_follow_the_rules(spark):
    df = generate_changes(spark, 20000, 7, datetime(2026, 12, 1), at=datetime(2026, 12, 2)).cache()
    ops = {r.operation: r["count"] for r in df.groupBy("operation").count().collect()}
    total = 20000 / 0.91
    assert abs(ops["APPEND"] - 0.5 * total) < 400 and abs(ops["DELETE"] - 0.1 * total) < 250
    assert abs(ops["UPDATE"] - 0.3 * total) < 350 and 100 < ops[None] < 350
    nulls = df.where(F.col("id").isNull()).count()
    assert 250 < nulls < 560
    assert df.where(F.col("id").isNotNull()).select("id").distinct().count() == 20000 - nulls
    parsed = df.select(parse_month_first_text("operation_date").alias("t"))
    bounds = parsed.agg(F.min("t"), F.max("t"), F.count("t")).collect()[0]
    assert bounds[0] >= datetime(2026, 12, 1) and bounds[1] < datetime(2026, 12, 29) and bounds[2] == 20000
    assert df.where(~F.col("email").rlike(r"^[a-z]+\.[a-z]+@[a-z.]+$")).count() == 0
    assert df.where(~F.col("address").contains("\n")).count() == 0
    df.unpersist()
