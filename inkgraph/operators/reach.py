"""Reachability, strongly connected components and bridges of graphs of any size.

Every step is a join or an aggregation over saved tables, so no vertex's edges
and no component need to fit in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkgraph.operators.components import component_stars
from inkgraph.operators.graph import vertices
from inkgraph.operators.paths import search_paths, unit_edges
from inkgraph.runtime import new_run_dir, saved

# Segments from the root within which a spanning tree is grown one segment a round.
NEAR = 16


def arcs(edges: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` between different vertices."""
    return edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def reachable(edges: DataFrame, start: DataFrame, forward: bool = True) -> DataFrame:
    """Ids that a directed path leads to from ``start(id)``, or from which one leads there, ``start`` included."""
    spark = edges.sparkSession
    near, far = ("src", "dst") if forward else ("dst", "src")
    run = new_run_dir(spark, "reached")
    level, front = 0, start.select("id").distinct()
    while True:
        front.write.parquet(f"{run}/level={level}")
        front = spark.read.schema("id bigint").parquet(f"{run}/level={level}")
        seen = spark.read.schema("id bigint").parquet(f"{run}/level=*")
        if front.isEmpty():
            return seen
        front = front.join(edges, front["id"] == edges[near]).select(F.col(far).alias("id")).distinct().join(seen, "id", "left_anti")
        level += 1


def _trimmed(live: DataFrame) -> DataFrame:
    """Arcs that are left when those from vertices without arcs in, or to vertices without arcs out, go again and again."""
    before = live.count()
    while True:
        entered, left = live.select(F.col("dst").alias("src")).distinct(), live.select(F.col("src").alias("dst")).distinct()
        live = saved(live.join(entered, "src", "left_semi").join(left, "dst", "left_semi").select("src", "dst"), "arcs")
        after = live.count()
        if after == before:
            return live
        before = after


def _least_sources(live: DataFrame) -> DataFrame:
    """``(id, colour)``: the smallest id from which a path leads to each vertex, itself included."""
    colours = saved(vertices(live).select("id", F.col("id").alias("colour"), F.lit(True).alias("fell")), "colours")
    while not colours.where("fell").isEmpty():
        sent = colours.where("fell").join(live, F.col("id") == F.col("src")).groupBy(F.col("dst").alias("id")).agg(F.min("colour").alias("_c"))
        colours = saved(colours.join(sent, "id", "left").select(
            "id", F.least("colour", "_c").alias("colour"), F.coalesce(F.col("_c") < F.col("colour"), F.lit(False)).alias("fell")), "colours")
    return colours.select("id", "colour")


def strong_components(edges: DataFrame) -> DataFrame:
    """``(id, component)``: the smallest id that each vertex can reach and be reached from.

    Every vertex takes the colour of the smallest id that reaches it. Those of a colour that lead back to
    that id are one component; they go, and the rest is coloured anew.
    """
    live = _trimmed(saved(arcs(edges), "arcs"))
    found = [live.limit(0).select(F.col("src").alias("id"), F.col("dst").alias("component"))]
    while not live.isEmpty():
        colours = _least_sources(live)
        to = colours.select(F.col("id").alias("dst"), F.col("colour").alias("_to"))
        inside = live.join(colours.withColumnRenamed("id", "src"), "src").join(to, "dst").where("colour = _to").select("src", "dst")
        back = reachable(saved(inside, "arcs"), colours.where("id = colour"), forward=False)
        whole = saved(colours.join(back, "id", "left_semi").select("id", F.col("colour").alias("component")), "strong_components")
        found.append(whole)
        for end in ("src", "dst"):
            live = live.join(whole.select(F.col("id").alias(end)), end, "left_anti")
        live = _trimmed(saved(live.select("src", "dst"), "arcs"))
    known = reduce(DataFrame.unionByName, found)
    return vertices(edges).join(known, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def bow_tie(edges: DataFrame) -> DataFrame:
    """``(id, component, zone)``: the largest strong component is the ``core``; pages lead ``in``, ``out`` or are ``other``."""
    parts = saved(strong_components(edges), "strong_components")
    core = parts.groupBy("component").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "component").limit(1).select("component")
    start = saved(parts.join(F.broadcast(core), "component").select("id"), "core")
    links = saved(arcs(edges), "arcs")
    marks = [start.select("id", F.lit(0).alias("z")),
             reachable(links, start, forward=False).select("id", F.lit(1).alias("z")),
             reachable(links, start).select("id", F.lit(2).alias("z"))]
    zones = reduce(DataFrame.unionByName, marks).groupBy("id").agg(F.min("z").alias("z"))
    name = F.when(F.col("z") == 0, "core").when(F.col("z") == 1, "in").when(F.col("z") == 2, "out").otherwise("other")
    return parts.join(zones, "id", "left").select("id", "component", name.alias("zone"))


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """Totals over each vertex's subtree: of ``n`` by adding, of ``x`` and ``y`` by exclusive or.

    ``nodes`` has ``(id, up, n, x, y)``. Each step doubles how far below a vertex its totals reach.
    """
    while not nodes.where("up is not null").isEmpty():
        below = nodes.where("up is not null").groupBy(F.col("up").alias("id")).agg(
            F.sum("n").alias("_n"), F.bit_xor("x").alias("_x"), F.bit_xor("y").alias("_y"))
        above = nodes.select(F.col("id").alias("up"), F.col("up").alias("_up"))
        zero = F.lit(0).cast("bigint")
        nodes = saved(nodes.join(below, "id", "left").join(above, "up", "left").select(
            "id", F.col("_up").alias("up"), (F.col("n") + F.coalesce("_n", zero)).alias("n"),
            F.col("x").bitwiseXOR(F.coalesce("_x", zero)).alias("x"), F.col("y").bitwiseXOR(F.coalesce("_y", zero)).alias("y")), "subtrees")
    return nodes


def spanning_trees(both: DataFrame, roots: DataFrame, near: int = NEAR) -> DataFrame:
    """``(id, parent)``: a tree from each of ``roots(id)`` over all it is joined with by ``both``, segments in both directions.

    Most vertices lie within ``near`` segments of a root. What is left are long chains and the like; their simple
    vertices are taken out first, so that rounds do not follow every segment.
    """
    spark = both.sparkSession
    first = search_paths(unit_edges(both), roots, new_run_dir(spark, "span"), max_rounds=near)
    tree = saved(first.paths().select("id", "parent"), "tree")
    known = tree.select("id")
    far = saved(both.join(known.withColumnRenamed("id", "dst"), "dst", "left_anti").select("src", "dst"), "far_segments")
    if far.isEmpty():
        return tree
    edge = saved(far.select(F.col("src").alias("id")).distinct().join(known, "id", "left_semi"), "tree_edge")
    rest = search_paths(unit_edges(far), edge, new_run_dir(spark, "span"), contract=True).paths()
    return saved(tree.unionByName(rest.where("parent is not null").select("id", "parent")), "tree")


def bridges(edges: DataFrame) -> DataFrame:
    """Segments whose closing parts their ends, with the vertices on the smaller side: ``(a, b, cut_off)``.

    Direction and parallel edges do not matter. A tree spans each component; every segment
    outside the trees gives both its ends a 128-bit label. Within a subtree, the labels of segments that
    stay inside cancel out, so what is left is zero exactly when only the tree's own segment leads out.
    """
    pairs = saved(arcs(edges).select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct(), "segments")
    both = pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(pairs.select(F.col("b").alias("src"), F.col("a").alias("dst")))
    stars = saved(component_stars(both), "stars")
    roots = stars.select(F.col("component").alias("id")).distinct()
    tree = spanning_trees(both, roots)
    ends: tuple[Column, Column] = (F.least("id", "parent").alias("a"), F.greatest("id", "parent").alias("b"))
    outside = pairs.join(tree.where("parent is not null").select(*ends), ["a", "b"], "left_anti")
    labels = outside.select(F.explode(F.array("a", "b")).alias("id"), F.xxhash64("a", "b").alias("x"), F.xxhash64("b", F.lit("second"), "a").alias("y"))
    zero = F.lit(0).cast("bigint")
    nodes = tree.join(labels.groupBy("id").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y")), "id", "left").select(
        "id", F.col("parent").alias("up"), F.lit(1).cast("bigint").alias("n"), F.coalesce("x", zero).alias("x"), F.coalesce("y", zero).alias("y"))
    sums = _subtree_sums(saved(nodes, "subtrees"))
    sizes = sums.join(roots, "id", "left_semi").select(F.col("id").alias("component"), F.col("n").alias("whole"))
    cut = sums.where("x = 0 and y = 0").join(tree.where("parent is not null"), "id").join(stars, "id").join(sizes, "component")
    return cut.select(*ends, F.least(F.col("n"), F.col("whole") - F.col("n")).alias("cut_off"))
