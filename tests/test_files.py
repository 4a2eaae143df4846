"""File and catalog helpers."""

from pathlib import Path

from pyspark.sql import functions as F

from strata.operators.layout import layout_report
from strata.sources.files import number_range, read_partitioned, replace_partitions, sql_over_views, write_partitioned


def test_number_range_and_sql_over_views(spark):
    numbers = number_range(spark, 1000, parts=10)
    out = sql_over_views(
        spark, "SELECT part, count(*) AS n, sum(number) AS s FROM nums GROUP BY part ORDER BY part", nums=numbers
    ).collect()
    assert [r.part for r in out] == list(range(10)) and all(r.n == 100 for r in out)
    assert sum(r.s for r in out) == sum(range(1000))
    assert sql_over_views(spark, "SELECT 1 + 1 AS two").collect()[0].two == 2


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_partitioned_write_keeps_null_and_empty_text_apart(spark, scratch):
    df = spark.createDataFrame([("a", 1), (None, 2), ("a", 3), ("007", 4), ("", 5), ("_", 6), ("x/y=z %", 7)], "v string, n long")
    write_partitioned(df, f"{scratch}/p", ["v"])
    assert rows_of(read_partitioned(spark, f"{scratch}/p", df.schema)) == rows_of(df)
    assert rows_of(read_partitioned(spark, f"{scratch}/p")) == rows_of(df.select("v", "n"))
    for value in ("a", "", None, "x/y=z %", "no such"):
        found = read_partitioned(spark, f"{scratch}/p", df.schema, only={"v": value})
        assert rows_of(found) == rows_of(df.where(F.col("v").eqNullSafe(F.lit(value))))
        assert "v__folder" in plan(found).split("PartitionFilters: [")[1].split("]")[0]
    report = {r.v: r.row_count for r in layout_report(spark, f"{scratch}/p", ["v"], df.schema).collect()}
    assert report == {"a": 2, None: 1, "007": 1, "": 1, "_": 1, "x/y=z %": 1}


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_replacing_partitions_leaves_others_untouched(spark, scratch):
    path = f"{scratch}/months"
    first = spark.createDataFrame([("jan", 1), ("jan", 1), ("feb", 2), (None, 3), ("", 4)], "m string, n long")
    replace_partitions(first, path, ["m"])
    files = {f: f.stat().st_mtime_ns for f in Path(path).rglob("*.parquet")}
    again = spark.createDataFrame([("jan", 1), (None, 30)], "m string, n long")
    for _ in range(2):
        replace_partitions(again, path, ["m"])
        assert rows_of(read_partitioned(spark, path, first.schema)) == [("", 4), ("feb", 2), ("jan", 1), (None, 30)]
    kept = {f: f.stat().st_mtime_ns for f in Path(path).rglob("*.parquet")}
    assert {f for f in files if kept.get(f) == files[f]} == {f for f in files if f.parent.name in ("m__folder=_", "m__folder=_feb")}
