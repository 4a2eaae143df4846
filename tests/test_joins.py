"""Lookup joins with a text key, name clashes and bucketed joins."""

from pyspark.sql import functions as F

from strata.functions.text import text_to_whole_number
from strata.operators.joins import bucketed_join, lookup_join, save_bucketed, with_unique_names

# Made-up employees and departments, with keys that must not match.
STAFF = [(1, "a", " 20"), (2, "b", "20"), (3, "c", "n/a"), (4, "d", ""), (5, "e", None), (6, "f", "990"), (7, "g", "10")]
DEPTS = [("ten", 10), ("twenty", 20), ("thirty", 30)]


def _sides(spark):
    staff = spark.createDataFrame(STAFF, "emp_id long, name string, dept_id string")
    depts = spark.createDataFrame(DEPTS, "dept_name string, dept_key long")
    return staff, depts


def _pairs(df):
    return sorted((r.emp_id, r.dept_key) for r in df.select("emp_id", "dept_key").collect())


def test_join_types(spark):
    staff, depts = _sides(spark)
    key = text_to_whole_number(F.col("dept_id"))
    run = lambda how: lookup_join(staff, depts, key, "dept_key", how)
    nan = None
    assert _pairs(run("inner")) == [(1, 20), (2, 20), (7, 10)]
    assert len(run("left").collect()) == 7
    right = sorted(((r.emp_id if r.emp_id is not None else -1), r.dept_key) for r in run("right").collect())
    assert right == [(-1, 30), (1, 20), (2, 20), (7, 10)]
    full = run("full").collect()
    assert len(full) == 8 and sum(1 for r in full if r.emp_id is nan) == 1
    assert sorted(r.emp_id for r in run("semi").collect()) == [1, 2, 7]
    assert sorted(r.emp_id for r in run("anti").collect()) == [3, 4, 5, 6]
    # a shuffle join, as for a lookup side that is not small, gives the same rows
    broadcast = {how: sorted(map(str, run(how).collect())) for how in ("inner", "left", "right", "full", "semi", "anti")}
    limits = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {c: spark.conf.get(c, None) for c in limits}
    try:
        for c in limits:
            spark.conf.set(c, "-1")
        for how, rows in broadcast.items():
            assert sorted(map(str, run(how).collect())) == rows
    finally:
        for c, value in before.items():
            spark.conf.unset(c) if value is None else spark.conf.set(c, value)


def test_lookup_side_is_broadcast(spark):
    staff, depts = _sides(spark)
    joined = lookup_join(staff, depts, text_to_whole_number(F.col("dept_id")), "dept_key", "left")
    joined.collect()
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()


def test_unique_names(spark):
    left = spark.createDataFrame([(1, "x")], "id long, dept_id string")
    right = spark.createDataFrame([(1, 2)], "dept_id long, other long")
    assert with_unique_names(left, right, keep=[]).columns == ["dept_id_right", "other"]


def test_bucketed_join_has_no_exchange(spark, scratch):
    a = spark.range(1000).select(F.col("id").alias("k"), (F.col("id") * 2).alias("a"))
    b = spark.range(0, 2000, 3).select(F.col("id").alias("k"), (F.col("id") * 3).alias("b"))
    ta = save_bucketed(a, "bucket_test_a", "k", 8, f"{scratch}/a")
    tb = save_bucketed(b, "bucket_test_b", "k", 8, f"{scratch}/b")
    joined = bucketed_join(ta, tb, "k")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "Exchange" not in plan and "SortMergeJoin" in plan
    assert joined.count() == len([k for k in range(0, 1000) if k % 3 == 0])


def test_hot_bucket_is_written_by_several_tasks(spark, scratch):
    rows = spark.range(4000).select(
        F.when(F.col("id") % 2 == 0, F.lit(7)).otherwise(F.col("id")).alias("k"), F.col("id").alias("v")
    )
    table = save_bucketed(rows, "bucket_test_hot", "k", 4, f"{scratch}/hot", tasks=8)
    files = table.select(
        F.col("_metadata.file_path").alias("f"), F.pmod(F.hash("k"), F.lit(4)).alias("b"), "k"
    ).groupBy("f").agg(F.countDistinct("b").alias("buckets"), F.count("k").alias("n"))
    stats = files.collect()
    assert all(r.buckets == 1 for r in stats)
    hot = spark.read.parquet(f"{scratch}/hot").where("k = 7").select(F.col("_metadata.file_path")).distinct().count()
    assert hot > 1 and table.count() == 4000


def test_hot_keys_of_a_bucketed_join_span_many_tasks(spark, scratch):
    tag = scratch.rsplit("-", 1)[1].lower()
    left = spark.range(3000).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("k"), F.lit("same").alias("a"))
    right = spark.createDataFrame([(7, "x"), (7, "y"), (8, "z"), (None, "n")], "k bigint, b string")
    left, right = (save_bucketed(df, f"hot_{side}_{tag}", "k", 4, f"{scratch}/{side}") for side, df in (("left", left), ("right", right)))
    with_ids = left.join(right, "k", "left")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = bucketed_join(left, right, "k", "left", ways=16)
        assert joined.exceptAll(with_ids).count() == with_ids.exceptAll(joined).count() == 0
        tasks = joined.where("k = 7").groupBy(F.spark_partition_id()).count().collect()
        assert len(tasks) >= 4 and max(r["count"] for r in tasks) < 1000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
