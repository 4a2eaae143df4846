"""How many spans of time run at once, such as the taxis of a vendor on the road."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.timeparse import day_of
from strata.workspace import stored


def daily_peaks(spans: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Per ``key`` and UTC day on which a span starts: ``day``, ``starts``, ``peak`` and ``peak_at``.

    ``peak`` is the largest number of spans that run at any start of that day, and ``peak_at`` the earliest such start.  A span runs
    from its start to just before its end, over any number of days; it must end after it starts.

    Spans are not compared with each other.  Every start adds one and every end takes one away.  Changes at the same time are added
    up first, and then counted on within each hour, from what was running as the hour began.  So no task needs a key's whole history.
    """
    begins = F.struct(F.col(start).alias("at"), F.lit(1).alias("change"), F.lit(1).alias("begun"))
    ends = F.struct(F.col(end).alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("begun"))
    changes = spans.select(key, F.inline(F.array(begins, ends))).groupBy(key, "at").agg(F.sum("change").alias("change"), F.sum("begun").alias("begun"))
    changes = stored(changes.withColumn("hour", F.floor(F.unix_seconds("at") / 3600)), "changes")
    earlier = Window.partitionBy(key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = changes.groupBy(key, "hour").agg(F.sum("change").alias("change"))
    hours = hours.select(key, "hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    so_far = F.sum("change").over(Window.partitionBy(key, "hour").orderBy("at"))
    running = changes.withColumn("running", so_far).join(hours, [key, "hour"]).where("begun > 0").withColumn("running", F.col("running") + F.col("before"))
    best = F.min(F.struct((-F.col("running")).alias("less"), "at"))
    daily = running.groupBy(key, day_of("at").alias("day")).agg(F.sum("begun").alias("starts"), best.alias("best"))
    return daily.select(key, "day", "starts", (-F.col("best.less")).alias("peak"), F.col("best.at").alias("peak_at"))
