"""Jobs over raw edge-list files (the ``edge_lines`` table or text files).

The published jobs quarantine rejected lines, compute from the parsed edges
and write their result as text lines, replacing earlier output. A weighted
search that meets a reachable negative cycle fails before writing anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkgraph.operators.pagerank import pagerank
from inkgraph.operators.paths import shortest_paths
from inkgraph.runtime import new_run_dir, saved
from inkgraph.sources import edge_files as ef
from inkgraph.sources.sinks import kv_line, path_line, write_lines
from inkgraph.sources.tables import read_table


def edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "edge_lines").select("file", "line_no", "line")


def weighted_edge_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted lines parsed as ``(file, line_no, src, dst, weight)``."""
    return ef.weighted_edges(edge_lines(spark, tables_dir))


def edge_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain lines parsed as ``(file, line_no, src, dst)``."""
    return ef.plain_edges(edge_lines(spark, tables_dir))


def edge_file_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank lines the weighted reader rejects: ``(file, line_no, line, reason)``."""
    return ef.quarantine(edge_lines(spark, tables_dir), weighted=True)


def _path_job(spark, lines: DataFrame, name: str, source: int, weighted: bool, iterations: int | None,
              output: str | None, quarantine_output: str | None, mode: str, **search) -> DataFrame:
    run = new_run_dir(spark, name)
    edges = ef.weighted_edges(lines) if weighted else ef.plain_edges(lines)
    res = shortest_paths(edges, source, f"{run}/state", weighted=weighted, iterations=iterations, **search)
    ef.quarantine(lines, weighted=weighted).write.mode(mode).parquet(quarantine_output or f"{run}/quarantine")
    result = res.paths().select("id", "distance", "parent")
    write_lines(result.select(path_line()), output or f"{run}/output", mode)
    return result


def _rank_job(spark, lines: DataFrame, name: str, alpha: float, iterations: int, output: str | None,
              quarantine_output: str | None, mode: str) -> DataFrame:
    run = new_run_dir(spark, name)
    res = pagerank(ef.plain_edges(lines).select("src", "dst"), f"{run}/state", alpha=alpha, iterations=iterations)
    ef.quarantine(lines, weighted=False).write.mode(mode).parquet(quarantine_output or f"{run}/quarantine")
    result = res.result()
    write_lines(result.select(kv_line("id", "rank")), output or f"{run}/output", mode)
    return result


def shortest_path_job(spark: SparkSession, tables_dir: str, source: int = 0, output: str | None = None,
                      quarantine_output: str | None = None, mode: str = "overwrite") -> DataFrame:
    """Weighted distances and predecessors from ``source`` to convergence."""
    return _path_job(spark, edge_lines(spark, tables_dir), "shortest_path_job", source, True, None,
                     output, quarantine_output, mode)


def hop_distance_job(spark: SparkSession, tables_dir: str, source: int = 0, output: str | None = None,
                     quarantine_output: str | None = None, mode: str = "overwrite") -> DataFrame:
    """Breadth-first hop counts and predecessors from ``source`` over plain lines."""
    return _path_job(spark, edge_lines(spark, tables_dir), "hop_distance_job", source, False, None,
                     output, quarantine_output, mode)


def capped_shortest_path_job(spark: SparkSession, tables_dir: str, source: int = 0, iterations: int = 3,
                             output: str | None = None, quarantine_output: str | None = None,
                             mode: str = "overwrite") -> DataFrame:
    """Cheapest paths of at most ``iterations`` edges from ``source``."""
    return _path_job(spark, edge_lines(spark, tables_dir), "capped_shortest_path_job", source, True,
                     iterations, output, quarantine_output, mode)


def pagerank_job(spark: SparkSession, tables_dir: str, alpha: float = 0.15, iterations: int = 10,
                 output: str | None = None, quarantine_output: str | None = None,
                 mode: str = "overwrite") -> DataFrame:
    """PageRank over plain lines (weights ignored), written as ``id<TAB>rank`` lines."""
    return _rank_job(spark, edge_lines(spark, tables_dir), "pagerank_job", alpha, iterations, output, quarantine_output, mode)


def edge_folder_jobs(spark: SparkSession, input_dir: str, output_dir: str, source: int = 0, alpha: float = 0.15,
                     iterations: int = 10) -> DataFrame:
    """Shortest paths and PageRank over a folder of edge-list text files.

    Writes ``paths`` (``id<TAB>distance parent`` lines), ``ranks`` (``id<TAB>rank`` lines) and, for the lines
    that each cannot use, the tables ``rejected_by_paths`` and ``rejected_by_ranks`` into ``output_dir``,
    replacing earlier ones. Returns ``(id, distance, parent, rank)`` for every vertex of an edge.
    """
    lines, out = saved(ef.read_edge_files(spark, input_dir), "edge_lines"), output_dir.rstrip("/")
    named = ef.plain_edges(lines).select(F.explode(F.array("src", "dst")).alias("id"))  # the source may stand in unweighted lines alone
    paths = _path_job(spark, lines, "folder_paths", source, True, None, f"{out}/paths", f"{out}/rejected_by_paths", "overwrite",
                      vertices=named)
    ranks = _rank_job(spark, lines, "folder_ranks", alpha, iterations, f"{out}/ranks", f"{out}/rejected_by_ranks", "overwrite")
    return ranks.join(paths, "id", "left").select("id", "distance", "parent", "rank")
