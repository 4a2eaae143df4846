"""Which nodes of a graph hang together, such as customer ids that share an email."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.workspace import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of some edges (``a``, ``b``; numbers or texts) the least node it is connected to: ``node``, ``component``.

    In turn, every node hands its larger neighbours to its least one, and then itself and its smaller ones.  The edges soon are
    stars around the least nodes.  No neighbourhood is gathered in one place, and every step is saved in the shared folder.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    seen = None
    while True:
        edges = stored(edges, "edges")
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = state
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        moved = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = moved.filter("a != b").distinct()
