"""Weakly connected components by alternating large-star and small-star steps.

The method of Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii
("Connected Components in MapReduce and Beyond", SoCC 2014) rewires the edge
set so that every component becomes a star around its smallest vertex, in a
number of rounds logarithmic in practice, unlike label propagation whose
rounds grow with the diameter. Both steps keep connectivity, so when every
edge points from a vertex straight to a vertex that points nowhere, each star
is a component and its centre is the component's smallest id.

Edges are kept as undirected pairs ``(hi, lo)`` with ``hi > lo``. Each round's
pairs and each step's smallest neighbours are written to the shared scratch
folder: that cuts the lineage, survives lost executors, and lets the planner
broadcast a small side or split a vertex that holds a large share of the pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkgraph.operators.graph import vertices
from inkgraph.runtime import saved


def _pairs(edges: DataFrame) -> DataFrame:
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
        .distinct()
    )


def _smallest_below(p: DataFrame) -> DataFrame:
    return saved(p.groupBy(F.col("hi").alias("x")).agg(F.min("lo").alias("m")), "component_mins")


def _large_star(p: DataFrame) -> DataFrame:
    """Link every neighbour above a vertex to the smallest of the vertex and its neighbours."""
    mins = _smallest_below(p)
    j = p.join(mins, p["lo"] == mins["x"], "left")
    return j.select(F.col("hi"), F.coalesce(F.col("m"), F.col("lo")).alias("lo")).distinct()


def _small_star(p: DataFrame) -> DataFrame:
    """Link a vertex and its neighbours below it to the smallest of them."""
    mins = _smallest_below(p)
    j = p.join(mins, p["hi"] == mins["x"])
    moved = j.where(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    centre = mins.select(F.col("x").alias("hi"), F.col("m").alias("lo"))
    return moved.unionByName(centre).distinct()


def _settled(p: DataFrame) -> bool:
    """True when every vertex points to one centre and no centre points on."""
    ends = p.select(F.col("hi").alias("x"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        p.select(F.col("lo").alias("x"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    seen = ends.groupBy("x").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return seen.where((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0))).isEmpty()


def component_stars(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every vertex that is not the smallest of its component.

    ``edges`` has the columns ``src`` and ``dst``; direction, repeated pairs and self-loops do not matter.
    """
    p = saved(_pairs(edges), "component_pairs")
    while not _settled(p):
        large = saved(_large_star(p), "component_pairs")
        p = saved(_small_star(large), "component_pairs")
    return p.select(F.col("hi").alias("id"), F.col("lo").alias("component"))


def weak_components(edges: DataFrame) -> DataFrame:
    """Label each vertex with the smallest id of its weakly connected component.

    Returns ``(id, component)``, one row for every vertex in ``src`` or ``dst``.
    """
    return vertices(edges).join(component_stars(edges), "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )
