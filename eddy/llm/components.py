"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.common import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that is linked to a smaller one; ``component`` is
    the smallest node reachable. Nodes without a row are the smallest of their component.

    ``edges`` has two columns; order, repeats and loops do not matter, rows with nulls link
    nothing. Alternating large-star and small-star steps hang every node under a smaller
    neighbour until only stars are left, after about the logarithm of the longest path.
    Each step is aggregates and joins, so a hub with many links is split like any hot key.
    """
    a, b = edges.columns
    stars = staged(edges.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct(),
                   "edges")
    seen = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now[0] == 0 or now == seen:
            return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        seen = now
        both = stars.union(stars.select("lo", "hi")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
        large = (both.join(least, "node").where("other > node")
                 .select(F.col("other").alias("hi"), F.col("low").alias("lo")).distinct())
        least = large.groupBy("hi").agg(F.min("lo").alias("low"))
        small = (large.join(least, "hi").select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
                 .where("hi > lo").union(least.select("hi", "low")).distinct())
        stars = staged(small, "edges")
