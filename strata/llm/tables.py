"""Shared helpers for jobs in several steps: saved intermediate tables, and key ranges as partitions."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.workspace import new_dir

#: Where null keys stand in an ascending order: before all others.
LEAST = -(2**63)


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back, so that a lost executor costs no earlier step."""
    path = new_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def order_of(key: str) -> Column:
    """An integer key as a number to sort by, nulls first."""
    return F.coalesce(F.col(f"`{key}`").cast("bigint"), F.lit(LEAST))


def with_ranges(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Number even ranges of the integer column ``order`` as ``part``, from 0, so that sorted parts make a sorted table.

    ``keys`` is the table that ``rows`` come from; only its ``key`` column is read to find the ranges, so what computes ``rows``
    doesn't run for it.  Returns the rows and how many parts there can be.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = keys.select(order_of(key).cast("double").alias("order"))
    cuts = values.approxQuantile("order", [i / parts for i in range(1, parts)], max(1e-4, 0.1 / parts)) if parts > 1 else []
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    if len(splits) == 2:
        return rows.withColumn("part", F.lit(0)), 1
    cut = Bucketizer(splits=splits, inputCol="order_value", outputCol="part")
    rows = cut.transform(rows.withColumn("order_value", F.col("order").cast("double"))).drop("order_value")
    return rows.withColumn("part", F.col("part").cast("int")), len(splits) - 1
