"""Jobs over the crawled link graph (``link_edges``) and its change stream.

Every ``link_edges`` row is one directed edge ``src -> dst``; repeated rows and
self-links all count, and the crawl time is ignored. PageRank uses teleport
probability 0.15 and spreads the rank of pages without out-links over all
pages (or, personalised, over the teleport pages).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkgraph.operators import graph as g
from inkgraph.operators.cores import core_levels
from inkgraph.operators.pagerank import pagerank
from inkgraph.operators.random_walks import random_walk_pagerank as _walk_ranks
from inkgraph.operators.reach import bow_tie
from inkgraph.runtime import new_run_dir
from inkgraph.sources.sinks import kv_line
from inkgraph.sources.tables import read_table
from inkgraph.streaming.links import current_links

# Teleport set of the personalised ranking: the eight hub pages.
HUB_PAGES = (1, 2, 3, 4, 5, 6, 7, 8)


def link_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "link_edges").select("src", "dst")


# --------------------------------------------------------------- structure

def link_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacency list and out-degree of every page, empty for dangling pages."""
    return g.adjacency(link_edges(spark, tables_dir))


def vertex_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: ``(vertices, edges, dangling)``."""
    return g.graph_size(link_edges(spark, tables_dir))


def dangling_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that are linked to but link nowhere."""
    return g.dangling_vertices(link_edges(spark, tables_dir))


def link_core_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deeply each page sits in a densely interlinked group: ``(id, neighbors, level)``."""
    return core_levels(link_edges(spark, tables_dir))


def degree_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In- and out-degree of every page."""
    return g.degree_table(link_edges(spark, tables_dir))


def degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of pages with each in-degree."""
    return g.degree_histogram(link_edges(spark, tables_dir))


def rank_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank carried by each link in the first update: ``(src, dst, contribution)``."""
    return g.first_update_contributions(link_edges(spark, tables_dir))


def rank_inflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming rank of every page in the first update: ``(id, inflow)``."""
    return g.first_update_inflow(link_edges(spark, tables_dir))


def approx_top_linked_pages(spark: SparkSession, tables_dir: str, k: int = 20, tracked: int = 10_000) -> DataFrame:
    """About the ``k`` most linked-to pages with estimated counts: ``(dst, links)``.

    Each task keeps a summary of at most ``tracked`` pages, and only summaries are shuffled. A count is off
    by at most about ``3.5 / tracked`` of all rows.
    """
    top = link_edges(spark, tables_dir).agg(F.call_function("approx_top_k", F.col("dst"), F.lit(k), F.lit(tracked)).alias("top"))
    return top.select(F.explode("top").alias("t")).select(F.col("t.item").alias("dst"), F.col("t.count").alias("links"))


def link_bow_tie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crawl's core, the pages leading in, those led to and the rest: ``(id, component, zone)``."""
    return bow_tie(link_edges(spark, tables_dir))


# ---------------------------------------------------------------- PageRank

def _pagerank(spark, edges, name, **kw):
    return pagerank(edges, new_run_dir(spark, name), **kw)


def link_pagerank(spark: SparkSession, tables_dir: str, alpha: float = 0.15, iterations: int = 10) -> DataFrame:
    """PageRank after ``iterations`` iterations (the first only initialises): ``(id, rank)``."""
    return _pagerank(spark, link_edges(spark, tables_dir), "link_pagerank", alpha=alpha,
                     iterations=iterations).result()


def link_pagerank_top_pages(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` highest-ranked pages, ties to the smaller id: ``(position, id, rank)``."""
    ranks = link_pagerank(spark, tables_dir)
    top = ranks.orderBy(F.desc("rank"), F.asc("id")).limit(k)
    w = Window.orderBy(F.desc("rank"), F.asc("id"))
    return top.select(F.row_number().over(w).cast("int").alias("position"), "id", "rank")


def personalized_pagerank(spark: SparkSession, tables_dir: str, pages: tuple[int, ...] = HUB_PAGES,
                          iterations: int = 10) -> DataFrame:
    """PageRank whose teleport and dangling rank go only to ``pages``."""
    return _pagerank(spark, link_edges(spark, tables_dir), "personalized_pagerank",
                     iterations=iterations, teleport_ids=[int(p) for p in pages]).result()


def pagerank_to_tolerance(spark: SparkSession, tables_dir: str, tolerance: float = 1e-10,
                          max_updates: int = 500) -> DataFrame:
    """PageRank updated until one update changes the ranks by less than ``tolerance`` in total.

    Returns ``(id, rank, updates)``.
    """
    res = _pagerank(spark, link_edges(spark, tables_dir), "pagerank_tolerance", tolerance=tolerance,
                    max_updates=max_updates)
    return res.result().withColumn("updates", F.lit(res.updates).cast("int"))


def pagerank_dangling_mass(spark: SparkSession, tables_dir: str, iterations: int = 10) -> DataFrame:
    """Rank held by pages without out-links after each iteration 1 .. ``iterations - 1``."""
    res = _pagerank(spark, link_edges(spark, tables_dir), "pagerank_mass", iterations=iterations)
    rows = [(int(i), float(m)) for i, m in res.masses if 1 <= i < iterations]
    return spark.createDataFrame(rows, "iteration int, mass double")


def pagerank_resume(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                    output: str | None = None, stop_after: int | None = None,
                    iterations: int = 10) -> DataFrame | None:
    """PageRank that continues from its last saved iteration after a stop.

    Ranks are saved under ``state_dir`` after every iteration; calling again
    with the same ``state_dir`` resumes without repeating or skipping an
    update. The final ranks are written once to ``output`` (replacing earlier
    output) and returned; with ``stop_after`` the call stops early and returns
    ``None``.
    """
    run = state_dir or new_run_dir(spark, "pagerank_resume")
    res = pagerank(link_edges(spark, tables_dir), run, iterations=iterations, resume=True, stop_after=stop_after)
    if res is None:
        return None
    out = output or f"{run}/result"
    res.result().write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def rank_result_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank rendered as ``id<TAB>rank`` lines: ``(id, line)``."""
    return link_pagerank(spark, tables_dir).select("id", kv_line("id", "rank").alias("line"))


def pagerank_after_updates(spark: SparkSession, tables_dir: str, iterations: int = 10) -> DataFrame:
    """PageRank of the current links after the change stream is applied, each link once."""
    snapshot = read_table(spark, tables_dir, "link_edges")
    events = read_table(spark, tables_dir, "link_events")
    links = current_links(snapshot, events)
    return _pagerank(spark, links, "pagerank_after_updates", iterations=iterations).result()


def random_walk_pagerank(spark: SparkSession, tables_dir: str, walks_per_vertex: int = 16,
                         alpha: float = 0.15) -> DataFrame:
    """Approximate PageRank from random walks: ``(id, rank)``, quick for very large crawls."""
    return _walk_ranks(link_edges(spark, tables_dir), new_run_dir(spark, "random_walk_pagerank"), alpha=alpha,
                       walks_per_vertex=walks_per_vertex)
