"""The lightest set of segments that keeps a graph connected, by Borůvka's method.

In each round every group of vertices picks its first segment to another group,
and the picked segments merge groups. The number of groups at least halves, so
rounds grow with the logarithm of the vertices. As no two segments rank alike,
the picks never form a cycle and the result is unique.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkgraph.operators.components import component_stars
from inkgraph.runtime import saved


def segments(edges: DataFrame) -> DataFrame:
    """``(a, b, weight)``: each unordered pair of joined vertices, ``a < b``, with its least weight."""
    kept = edges.where(F.col("weight").isNotNull() & (F.col("src") != F.col("dst")))
    return kept.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(F.min("weight").alias("weight"))


def spanning_forest(edges: DataFrame) -> DataFrame:
    """Segments ``(a, b, weight)`` of the minimum spanning forest; ties go to the smaller ``a``, then ``b``.

    Direction is ignored; rows without a weight and self-loops are left out.
    """
    order = F.struct("weight", "a", "b").alias("s")
    live = saved(segments(edges).select(F.col("a").alias("ga"), F.col("b").alias("gb"), order), "segments")
    picked = [live.limit(0).select("s.*")]
    while not live.isEmpty():
        ends = live.select(F.col("ga").alias("g"), "s", "ga", "gb").unionByName(live.select(F.col("gb").alias("g"), "s", "ga", "gb"))
        first = ends.groupBy("g").agg(F.min(F.struct("s", "ga", "gb")).alias("p"))
        pick = saved(first.select("p.*").distinct(), "picked_segments")
        picked.append(pick.select("s.*"))
        stars = component_stars(pick.select(F.col("ga").alias("src"), F.col("gb").alias("dst")))
        for end in ("ga", "gb"):
            moved = stars.select(F.col("id").alias(end), F.col("component").alias("_to"))
            live = live.join(moved, end, "left").withColumn(end, F.coalesce("_to", end)).drop("_to")
        between = live.where("ga != gb").groupBy(F.least("ga", "gb").alias("ga"), F.greatest("ga", "gb").alias("gb"))
        live = saved(between.agg(F.min("s").alias("s")), "segments")
    return reduce(DataFrame.unionByName, picked).select("a", "b", "weight")
