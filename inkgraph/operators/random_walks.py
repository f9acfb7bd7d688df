"""PageRank estimated from random walks (Monte Carlo, complete-path counting).

``walks_per_vertex`` walks start at every vertex. At each step a walk stops
with probability ``alpha``; otherwise it follows one of its vertex's out-edge
rows chosen uniformly (parallel edges count), and a walk at a vertex without
out-edges stops. A vertex's rank is its share of all visits. This estimates
PageRank with uniform teleport and dangling rank spread evenly (Avrachenkov,
Litvak, Nemirovsky and Osipova, "Monte Carlo methods in PageRank computation:
when one iteration is sufficient", SIAM J. Numer. Anal. 2007); the error
shrinks with the number of walks.

To pick the k-th out-edge of a vertex, edges are numbered within their source
by the two-level scan of :mod:`inkgraph.operators.sequence`, so a source with
a huge out-degree is numbered by many tasks. They are saved bucketed by source
and number, so that they stay where they are in every step. Walks that follow
the same edge in a step are one row with their number, and a row carries the
out-degree of its vertex, so a step only shuffles edges and how many walks take
them. Every step's rows are written under the run folder, which cuts the
lineage; the visits are the union of all steps' rows, summed per vertex at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from inkgraph.operators.graph import vertices
from inkgraph.operators.sequence import scan_lines
from inkgraph.runtime import shuffle_partitions
from inkgraph.sources.tables import bucketed_table, drop_working_table


def numbered_edges(edges: DataFrame) -> DataFrame:
    """Edge rows numbered ``0 .. out_degree - 1`` within their source: ``(src, k, dst)``."""
    e = edges.select("src", "dst", F.monotonically_increasing_id().alias("eid"), F.array("dst").alias("items"))
    scanned = scan_lines(e, "items", doc_cols=("src",), order_col="eid")
    return scanned.select("src", F.col("offset").alias("k"), "dst")


def random_walk_pagerank(edges: DataFrame, run_dir: str, alpha: float = 0.15, walks_per_vertex: int = 16,
                         seed: int = 7) -> DataFrame:
    """Estimated PageRank ``(id, rank)`` of the multigraph ``edges(src, dst)``."""
    if not 0.0 < alpha <= 1.0:
        raise ValueError("alpha must lie in (0, 1]")
    spark = edges.sparkSession
    e = edges.select(F.col("src").cast("bigint"), F.col("dst").cast("bigint"))
    degrees = e.groupBy("src").agg(F.count("*").alias("deg"))
    verts = vertices(e)

    def with_degree(rows: DataFrame, vertex: str) -> DataFrame:
        found = rows.join(degrees.withColumnRenamed("src", vertex), vertex, "left")
        return found.withColumn("deg", F.coalesce("deg", F.lit(0).cast("bigint")))

    numbered = bucketed_table(with_degree(numbered_edges(e), "dst"), f"{run_dir}/edges", ["src", "k"], shuffle_partitions(spark), "numbered")
    walks = with_degree(verts.withColumnRenamed("id", "cur"), "cur").withColumn("n", F.lit(walks_per_vertex).cast("bigint"))
    step, left = 0, True
    while left:
        obs = Observation(f"walks_{step}")
        walks.select("cur", "deg", "n").observe(obs, F.count("*").alias("rows")).write.mode("overwrite").parquet(f"{run_dir}/walks/step={step}")
        left = int(obs.get["rows"]) > 0
        each = spark.read.schema("cur bigint, deg bigint, n bigint").parquet(f"{run_dir}/walks/step={step}").where("deg > 0").select(
            F.col("cur").alias("src"), "deg", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n"))))
        moving = each.where(F.rand(seed + 1000003 * step) >= F.lit(alpha))
        step += 1
        chosen = moving.select("src", F.floor(F.rand(seed + 7919 * step) * F.col("deg")).cast("bigint").alias("k"))
        walks = chosen.groupBy("src", "k").agg(F.count("*").alias("n")).join(spark.table(numbered), ["src", "k"]).withColumnRenamed("dst", "cur")
    drop_working_table(spark, numbered)
    visits = spark.read.schema("cur bigint, n bigint").parquet(f"{run_dir}/walks").groupBy("cur").agg(F.sum("n").alias("n"))
    total = visits.agg(F.sum("n")).collect()[0][0] or 1
    return verts.join(visits, verts["id"] == visits["cur"], "left").select(
        "id", (F.coalesce(F.col("n"), F.lit(0)) / F.lit(float(total))).alias("rank")
    )
