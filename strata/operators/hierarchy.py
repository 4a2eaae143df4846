"""Totals along a hierarchy of any depth, such as all reports of every manager.

Each node has at most one parent.  A row for every node and ancestor would grow
with the depth, so totals are added up by doubling instead: a node first knows
the total of itself, then of everything less than two steps below, four steps,
and so on.  A hierarchy of depth d takes about log2(d) steps, each with one row
a node at most, and none gathers a node's children in one place.

Parents may form circles.  Everyone in a circle is below everyone else in it,
so each circle is first contracted to one node, which has no parent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.workspace import stored


def _jumped(steps: DataFrame) -> DataFrame:
    """Links twice as far: from each ``node`` to what its ``up`` leads to; links past the top are gone."""
    return steps.join(steps.select(F.col("node").alias("up"), F.col("up").alias("next")), "up").select("node", F.col("next").alias("up"))


def circles(links: DataFrame) -> DataFrame:
    """The nodes on circles of some links (``node``, ``up``; one link a node): ``node`` and ``circle``, the least node of its circle.

    Whoever still has a node above after as many steps as there are links is on a circle or below one, and that node is on it.
    """
    count, reach, far = links.count(), 1, links
    while reach <= count:
        far, reach = stored(_jumped(far), "links"), 2 * reach
        if far.isEmpty():
            return far.select("node", F.col("node").alias("circle"))
    on_circle = stored(far.select(F.col("up").alias("node")).distinct(), "circle_nodes")
    around = links.join(on_circle, "node").select("node", "up", F.col("node").alias("circle"))
    size, reach = on_circle.count(), 1
    while reach < size:
        ahead = around.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("circle").alias("other"))
        around = stored(around.join(ahead, "up").select("node", F.col("next").alias("up"), F.least("circle", "other").alias("circle")), "circles")
        reach *= 2
    return around.select("node", "circle")


def totals_below(nodes: DataFrame, key: str, parent: str, value: str) -> DataFrame:
    """For every node with a child: ``key``, ``direct`` (its children), ``below`` (all nodes below it) and ``<value>_below``, the sum of theirs.

    ``key`` must be unique.  A NULL parent, an unknown one or the node itself counts as none.  No node is below itself, even on a
    circle.  NULL values count as 0.
    """
    rows = stored(nodes.select(F.col(key).alias("node"), F.col(parent).alias("up"), F.coalesce(value, F.lit(0)).cast("bigint").alias("value")), "nodes")
    links = rows.where("up != node").select("node", "up").join(rows.select(F.col("node").alias("up")), "up", "left_semi").select("node", "up")
    links = stored(links, "links")
    direct = links.groupBy(F.col("up").alias("node")).agg(F.count(F.lit(1)).alias("direct"))
    ring = stored(circles(links), "rings")
    inside = rows.select("node", "value").join(ring, "node", "left").withColumn("group", F.coalesce("circle", "node"))
    totals = stored(inside.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("value")), "totals")
    tops = ring.select(F.col("node").alias("up"), "circle")
    steps = links.join(ring, "node", "left_anti").join(tops, "up", "left").select("node", F.coalesce("circle", "up").alias("up"))
    while not steps.isEmpty():
        arriving = steps.join(totals, steps["node"] == totals["group"]).groupBy("up").agg(F.sum("n").alias("more"), F.sum("value").alias("more_value"))
        joined = totals.join(arriving, totals["group"] == arriving["up"], "left")
        added = [(F.col(a) + F.coalesce(b, F.lit(0))).alias(a) for a, b in (("n", "more"), ("value", "more_value"))]
        totals, steps = stored(joined.select("group", *added), "totals"), stored(_jumped(steps), "links")
    found = inside.join(direct, "node").join(totals.withColumnRenamed("value", "total"), "group")
    return found.select(F.col("node").alias(key), "direct", (F.col("n") - 1).alias("below"), (F.col("total") - F.col("value")).alias(f"{value}_below"))
