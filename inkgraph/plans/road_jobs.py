"""Jobs over the road graph (``road_edges``) and its route requests.

``road_edges(src, dst, weight)`` is a directed multigraph: parallel edges,
repeated rows and self-loops are all edges. Weighted searches leave out rows
with a null weight; unweighted searches cost every row 1. Searches save their
per-round state under a run folder in the session's checkpoint folder unless
a ``state_dir`` is given.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkgraph.operators import components as cc
from inkgraph.operators import graph as g
from inkgraph.operators.corridors import capped_corridors, open_corridors
from inkgraph.operators.forest import spanning_forest
from inkgraph.operators.paths import (
    follow_parents,
    reversed_edges,
    search_paths,
    shortest_paths,
    single_source,
    unit_edges,
    weighted_edges,
)
from inkgraph.operators.reach import bridges
from inkgraph.operators.route_check import walk_back
from inkgraph.runtime import new_run_dir, saved
from inkgraph.sources.sinks import path_line
from inkgraph.sources.tables import read_table

# The eight hub vertices used as landmarks for distance estimates.
HUB_LANDMARKS = (0, -1, -2, 5, 11, 23, 47, 95)


def road_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "road_edges").select("src", "dst", "weight")


def route_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "route_requests").select(
        "request_id", "source", "target", "max_rounds", "mode"
    )


def _run(spark, name, state_dir):
    return state_dir or new_run_dir(spark, name)


# ------------------------------------------------------------ single source

def road_shortest_paths(spark: SparkSession, tables_dir: str, source: int = 0,
                        state_dir: str | None = None) -> DataFrame:
    """Weighted shortest paths from ``source`` to convergence: ``(id, distance, hops, parent)``."""
    res = shortest_paths(road_edges(spark, tables_dir), source, _run(spark, "road_paths", state_dir))
    return res.paths()


def road_hop_distances(spark: SparkSession, tables_dir: str, source: int = 0) -> DataFrame:
    """Breadth-first levels from ``source`` over every row: ``(id, hops, parent)``."""
    res = shortest_paths(road_edges(spark, tables_dir), source, new_run_dir(spark, "road_hops"), weighted=False)
    return res.paths().select("id", "hops", "parent")


def road_capped_paths(spark: SparkSession, tables_dir: str, source: int = 0, k: int = 5) -> DataFrame:
    """Cheapest paths of at most ``k`` edges: ``(id, distance, hops, parent)``."""
    res = shortest_paths(road_edges(spark, tables_dir), source, new_run_dir(spark, "road_capped"), iterations=k)
    return res.paths()


def shortest_path_progress(spark: SparkSession, tables_dir: str, source: int = 0) -> DataFrame:
    """Vertices whose distance improves in each round, through the first round with none."""
    res = shortest_paths(road_edges(spark, tables_dir), source, new_run_dir(spark, "road_progress"),
                         two_hop=False)
    return spark.createDataFrame([(int(r), int(c)) for r, c in res.progress], "round int, improved bigint")


def shortest_path_resume(spark: SparkSession, tables_dir: str, source: int = 0, state_dir: str | None = None,
                         output: str | None = None, stop_after: int | None = None) -> DataFrame | None:
    """Weighted shortest paths that continue from the last saved round after a stop.

    Every round's state is saved under ``state_dir``; calling again with the
    same ``state_dir`` resumes. The final answer is written once to
    ``output`` (replacing earlier output) and returned. With ``stop_after`` the
    call stops after that many rounds and returns ``None``.
    """
    run = _run(spark, "road_resume", state_dir)
    res = shortest_paths(road_edges(spark, tables_dir), source, run, resume=True, stop_after=stop_after)
    if res is None:
        return None
    out = output or f"{run}/result"
    res.paths().write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def path_result_lines(spark: SparkSession, tables_dir: str, source: int = 0) -> DataFrame:
    """Weighted shortest paths rendered as ``id<TAB>distance parent`` lines: ``(id, line)``."""
    return road_shortest_paths(spark, tables_dir, source).select("id", path_line().alias("line"))


# ----------------------------------------------------------- many sources

def landmark_distances(spark: SparkSession, tables_dir: str,
                       landmarks: tuple[int, ...] = HUB_LANDMARKS) -> DataFrame:
    """Weighted distances from every landmark to every vertex it reaches.

    All landmarks are searched at once, keyed by ``landmark``.
    """
    seeds = spark.createDataFrame([(int(x), int(x)) for x in landmarks], "landmark bigint, id bigint")
    e = weighted_edges(road_edges(spark, tables_dir))
    res = search_paths(e, seeds, new_run_dir(spark, "landmarks"), key_cols=("landmark",))
    return res.paths().select("landmark", "id", "distance")


def _is_weighted():
    return F.coalesce(F.col("mode") == F.lit("weighted"), F.lit(False))


def _cap():
    """The most segments that a request allows, null for any number."""
    return F.when(F.col("max_rounds") > 0, F.col("max_rounds"))


def _search_requests(requests: DataFrame, edges: DataFrame, weighted: bool, name: str):
    """One search from all sources of ``requests``, which keeps its rounds if any request has a cap."""
    limits = requests.agg(F.count("*").alias("n"), F.max(_cap()).alias("most"), F.count_if(_cap().isNull()).alias("free")).head()
    if not limits["n"]:
        return None
    seeds = requests.select(F.col("source").cast("bigint").alias("source"), F.col("source").cast("bigint").alias("id")).distinct()
    return search_paths(weighted_edges(edges) if weighted else unit_edges(edges), seeds, new_run_dir(requests.sparkSession, name),
                        key_cols=("source",), max_rounds=None if limits["free"] else limits["most"],
                        keep_rounds=limits["most"] is not None, mode="weighted" if weighted else "hops")


def route_answers(spark: SparkSession, requests: DataFrame, edges: DataFrame) -> DataFrame:
    """``(request_id, weighted, distance, hops)`` for every request.

    Requests with the same mode share one multi-source search. A search keeps every change with the round it came
    in, so a capped request takes the least of its target's changes up to its cap.
    """
    answers = []
    for weighted in (True, False):
        asked = requests.where(_is_weighted() if weighted else ~_is_weighted()).select(
            "request_id", F.col("source").cast("bigint"), F.col("target").cast("bigint").alias("id"), "max_rounds", _cap().alias("cap"))
        res = _search_requests(asked, edges, weighted, "routes")
        if res is None:
            continue
        reached = [asked.where("cap IS NULL").join(res.paths(), ["source", "id"])]
        if res.history is not None:
            reached.append(asked.where("cap IS NOT NULL").join(res.history, ["source", "id"]).where("updated <= cap"))
        answers += [r.select("request_id", F.struct("distance", "hops").alias("way")) for r in reached]
    labelled = requests.select("request_id", _is_weighted().alias("weighted"))
    if not answers:
        return labelled.select("*", F.lit(None).cast("bigint").alias("distance"), F.lit(None).cast("bigint").alias("hops"))
    best = reduce(DataFrame.unionByName, answers).groupBy("request_id").agg(F.min("way").alias("way"))
    return labelled.join(best, "request_id", "left").select("request_id", "weighted", "way.distance", "way.hops")


def route_request_batch(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Distance and hops from each request's source to its target.

    ``mode`` exactly ``weighted`` uses weights; anything else costs 1 per edge.
    ``max_rounds`` > 0 allows paths of at most that many edges. The result is
    written as a table keyed by ``request_id`` and returned.
    """
    result = route_answers(spark, route_requests(spark, tables_dir), road_edges(spark, tables_dir))
    out = output or new_run_dir(spark, "route_request_batch")
    result.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def route_request_check(spark: SparkSession, tables_dir: str, differences: str | None = None) -> DataFrame:
    """Every request answered by another method (:func:`inkgraph.operators.route_check.walk_back`), to check the batch.

    Returns ``(request_id, weighted, cap, distance, hops)``. Requests that the batch answers differently are
    written to the table ``differences`` with both answers.
    """
    requests = route_requests(spark, tables_dir)
    checked = saved(walk_back(requests, road_edges(spark, tables_dir)), "route_check")
    batch = route_request_batch(spark, tables_dir).select(
        "request_id", F.col("distance").alias("batch_distance"), F.col("hops").alias("batch_hops"))
    same = F.col("distance").eqNullSafe(F.col("batch_distance")) & F.col("hops").eqNullSafe(F.col("batch_hops"))
    checked.join(batch, "request_id", "left").where(~same).write.mode("overwrite").parquet(
        differences or new_run_dir(spark, "route_differences"))
    return checked


def route_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vertex sequence of each uncapped request's chosen path, null when unreached."""
    requests, edges = route_requests(spark, tables_dir).where(_cap().isNull()), road_edges(spark, tables_dir)
    parts = []
    for weighted in (True, False):
        asked = requests.where(_is_weighted() if weighted else ~_is_weighted())
        res = _search_requests(asked, edges, weighted, "route_paths")
        if res is not None:
            parts.append(follow_parents(res.paths(), asked.select(
                "request_id", F.col("source").cast("bigint"), F.col("target").cast("bigint")), key_cols=("source",)))
    if not parts:
        return spark.createDataFrame([], "request_id bigint, path array<bigint>")
    return reduce(DataFrame.unionByName, parts)


def _routes(requests: DataFrame, edges: DataFrame, weighted: bool) -> DataFrame | None:
    """The vertices of each answered request's route, caps observed: ``(request_id, path)``."""
    res = _search_requests(requests, edges, weighted, "segment_load")
    if res is None:
        return None
    asked = requests.select("request_id", F.col("source").cast("bigint"), F.col("target").cast("bigint"), _cap().alias("cap"))
    if res.history is None:
        return follow_parents(res.paths(), asked, key_cols=("source",)).where("path IS NOT NULL")
    # A capped route passes vertices in the state they had in earlier rounds, so a stop is a vertex and its number of
    # edges from the source; the search changes a vertex at most once for each such number.
    stop = lambda vertex, hops: F.struct(F.col(vertex).alias("id"), hops.alias("hops"))
    steps = res.history.select("source", stop("id", F.col("hops")).alias("id"), "hops", F.when(
        F.col("parent").isNotNull(), stop("parent", F.col("hops") - 1)).alias("parent"))
    ends = asked.join(res.history.withColumnRenamed("id", "target"), ["source", "target"]).where("cap IS NULL OR updated <= cap").groupBy(
        "request_id", "source", "target").agg(F.min(F.struct("distance", "hops"))["hops"].alias("hops"))
    stops = follow_parents(steps, ends.select("request_id", "source", stop("target", F.col("hops")).alias("target")), key_cols=("source",))
    return stops.select("request_id", F.col("path.id").alias("path"))


def segment_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many requests' routes use each road segment: ``(src, dst, requests)``. Parallel segments count as one.

    Of several best routes, a request takes the one with the fewest segments, then the one with the smaller
    vertex where they first differ, looking back from the target.
    """
    requests, edges = route_requests(spark, tables_dir), road_edges(spark, tables_dir)
    routes = [r for w in (True, False) if (r := _routes(requests.where(_is_weighted() if w else ~_is_weighted()), edges, w)) is not None]
    if not routes:
        return spark.createDataFrame([], "src bigint, dst bigint, requests bigint")
    path = F.col("path")
    segments = F.arrays_zip(F.slice(path, 1, F.size(path) - 1).alias("src"), F.slice(path, 2, F.size(path)).alias("dst"))
    return reduce(DataFrame.unionByName, routes).where(F.size(path) > 1).select(F.inline(segments)).toDF("src", "dst").groupBy(
        "src", "dst").agg(F.count("*").alias("requests"))


def route_corridors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vertex on any least-cost way of each request, both ends included: ``(request_id, id)``.

    Requests without an allowed way have no rows. Where a closed road matters, this tells which requests it can touch.
    """
    requests = saved(route_requests(spark, tables_dir).select(
        "request_id", F.col("source").cast("bigint"), F.col("target").cast("bigint"), _cap().alias("cap"), _is_weighted().alias("weighted")), "asked")
    roads = road_edges(spark, tables_dir)
    parts = []
    for kind in requests.select("weighted", F.col("cap").isNotNull().alias("capped")).distinct().collect():
        asked = requests.where((F.col("weighted") == kind["weighted"]) & (F.col("cap").isNotNull() == kind["capped"])).drop("weighted")
        edges = weighted_edges(roads) if kind["weighted"] else unit_edges(roads)
        parts.append((capped_corridors if kind["capped"] else open_corridors)(asked, edges))
    if not parts:
        return spark.createDataFrame([], "request_id bigint, id bigint")
    return reduce(DataFrame.unionByName, parts)


def valley_searches(spark: SparkSession, tables_dir: str, sources: tuple[int, ...] = (-11, -12, -13)) -> DataFrame:
    """Distances from each valley's entrance over the valley roads alone: ``(source, id, distance)``."""
    valleys = read_table(spark, tables_dir, "valley_roads").select("src", "dst", "weight")
    seeds = spark.createDataFrame([(x, x) for x in sources], "source bigint, id bigint")
    res = search_paths(weighted_edges(valleys), seeds, new_run_dir(spark, "valleys"), key_cols=("source",), blocks=True)
    return res.paths().select("source", "id", "distance")


# ------------------------------------------------------------- reachability

def hop_level_counts(spark: SparkSession, tables_dir: str, source: int = 0) -> DataFrame:
    """Number of vertices at each breadth-first level from ``source``: ``(hops, vertices)``."""
    return road_hop_distances(spark, tables_dir, source).groupBy("hops").agg(F.count("*").alias("vertices"))


def unreached_vertices(spark: SparkSession, tables_dir: str, source: int = 0) -> DataFrame:
    """Vertices with no directed path from ``source``: ``(id)``."""
    edges = road_edges(spark, tables_dir)
    reached = road_hop_distances(spark, tables_dir, source).select("id")
    return g.vertices(edges).join(reached, "id", "left_anti")


def reverse_reachability(spark: SparkSession, tables_dir: str, target: int = 0) -> DataFrame:
    """Vertices with a directed path to ``target`` and the fewest edges on one: ``(id, hops)``."""
    e = reversed_edges(unit_edges(road_edges(spark, tables_dir)))
    res = search_paths(e, single_source(spark, target), new_run_dir(spark, "reverse_reach"))
    return res.paths().select("id", "hops")


def weak_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weakly connected components labelled by their smallest vertex id."""
    return cc.weak_components(road_edges(spark, tables_dir))


# ----------------------------------------------------------------- reports

def edge_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row data-quality summary of the road edge table."""
    return g.edge_quality_report(road_edges(spark, tables_dir))


def weighted_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted adjacency list and out-degree of every vertex with a kept out-edge."""
    return g.weighted_adjacency(road_edges(spark, tables_dir))


def approx_vertex_count(spark: SparkSession, tables_dir: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimate of the number of distinct vertex ids."""
    e = road_edges(spark, tables_dir)
    return e.select(F.explode(F.array("src", "dst")).alias("id")).agg(
        F.approx_count_distinct("id", rsd).cast("bigint").alias("vertices")
    )


# -------------------------------------------------------------- whole network

def road_spanning_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shortest set of road segments that keeps every connected place connected: ``(a, b, weight)``."""
    return spanning_forest(road_edges(spark, tables_dir))


def critical_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Road segments whose closing cuts places off, and how many: ``(a, b, cut_off)``."""
    return bridges(road_edges(spark, tables_dir))


def shortest_path_rounds(spark: SparkSession, tables_dir: str, sources: tuple[int, ...] = (*HUB_LANDMARKS, -11, -12, -13),
                         history: str | None = None) -> DataFrame:
    """Rounds that one-edge-a-round searches need, beside those that the search really ran.

    Returns ``(source, rounds, reached, run_rounds)`` and appends them with the time to the table ``history``,
    which lies in the session's warehouse unless given.
    A vertex gets its final distance in the round equal to its fewest hops at that distance, so the
    rounds follow from the answer. All sources share one search, whose rounds count for each.
    """
    valleys = read_table(spark, tables_dir, "valley_roads").select("src", "dst", "weight")
    seeds = spark.createDataFrame([(int(x), int(x)) for x in sources], "source bigint, id bigint")
    res = search_paths(weighted_edges(road_edges(spark, tables_dir).unionByName(valleys)), seeds,
                       new_run_dir(spark, "path_rounds"), key_cols=("source",))
    found = saved(res.paths().groupBy("source").agg(
        (F.max("hops") + 1).cast("int").alias("rounds"), F.count("*").alias("reached"), F.lit(max(1, res.rounds)).alias("run_rounds")
    ), "path_rounds")
    found.withColumn("run_at", F.current_timestamp()).write.mode("append").parquet(
        history or f"{spark.conf.get('spark.sql.warehouse.dir')}/shortest_path_rounds_history")
    return found
