"""Layout rewrites keep every row and give the promised file shapes."""

from pyspark.sql import functions as F

from strata.operators import layout


def _df(spark, n=5000):
    return spark.range(n).select(
        F.col("id"),
        F.when(F.col("id") % 97 == 0, None).otherwise(F.format_string("k%05d", (F.col("id") * 7919) % 4000)).alias("key"),
        ((F.col("id") * 31) % 1000 / 10.0).alias("x"),
        ((F.col("id") * 17) % 1000 / 10.0).alias("y"),
    )


def _same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_repartitioned_and_coalesced(spark, scratch):
    df = _df(spark)
    layout.write_repartitioned(df, f"{scratch}/r", 8)
    stats = [r.rows_in_file for r in layout.file_stats(spark, f"{scratch}/r").collect()]
    assert len(stats) == 8 and sum(stats) == 5000 and max(stats) <= 2 * min(stats)
    layout.write_coalesced(df, f"{scratch}/c", 2)
    assert len(layout.file_stats(spark, f"{scratch}/c").collect()) <= 2
    assert _same_rows(spark.read.parquet(f"{scratch}/r"), df) and _same_rows(spark.read.parquet(f"{scratch}/c"), df)


def test_range_clustered_files_do_not_overlap(spark, scratch):
    df = _df(spark)
    layout.write_range_clustered(df, f"{scratch}/k", "key", 6)
    stats = sorted(
        layout.file_stats(spark, f"{scratch}/k", ["key"]).collect(),
        key=lambda r: (r.min_key is not None, r.min_key or ""),
    )
    for a, b in zip(stats, stats[1:]):
        assert a.max_key is None or b.min_key is None or a.max_key <= b.min_key
    assert _same_rows(spark.read.parquet(f"{scratch}/k"), df)


def test_sorted_within_files(spark, scratch):
    df = _df(spark)
    layout.write_sorted_within_files(df, f"{scratch}/s", ["key"])
    back = spark.read.parquet(f"{scratch}/s").select("key", F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("i"))
    for f in {r.f for r in back.select("f").distinct().collect()}:
        keys = [r.key for r in back.where(F.col("f") == f).orderBy("i").collect()]
        assert keys == sorted(keys, key=lambda k: (k is not None, k or ""))


def test_zorder_keeps_rows_and_clusters(spark, scratch):
    df = _df(spark)
    layout.write_zordered(df, f"{scratch}/z", ["x", "y"], 8)
    back = spark.read.parquet(f"{scratch}/z")
    assert _same_rows(back, df)
    stats = layout.file_stats(spark, f"{scratch}/z", ["x", "y"]).collect()
    spans = [(r.max_x - r.min_x) * (r.max_y - r.min_y) for r in stats]
    assert len(stats) == 8 and sum(spans) / len(spans) < 100.0 * 100.0 * 0.75


def test_layout_report(spark, scratch):
    df = _df(spark).withColumn("v", F.when(F.col("id") % 5 == 0, None).otherwise((F.col("id") % 3).cast("string")))
    df.write.partitionBy("v").parquet(f"{scratch}/p")
    rep = {r.v: (r.row_count, r.files, r.bytes) for r in layout.layout_report(spark, f"{scratch}/p", "v", df.schema).collect()}
    assert set(rep) == {None, "0", "1", "2"} and sum(v[0] for v in rep.values()) == 5000
    assert all(v[1] >= 1 and v[2] > 0 for v in rep.values())
