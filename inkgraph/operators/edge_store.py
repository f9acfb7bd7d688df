"""Out-edges saved once for iterative graph jobs.

Each round of shortest paths or PageRank joins the vertices that send (a
frontier, or all ranks) to their out-edges. The edges are written once as a
table bucketed by ``src`` with the same bucket count as the round state, so
that join reads both sides in place without a shuffle.

A source with a very large out-degree would make one bucket, and so one
task, far larger than the rest. Sources with more edges than an average
bucket are therefore *hot*: their edges are stored apart, unbucketed and
spread evenly over files, and the hot part of each frontier is broadcast to
them. Because the out-degrees sum to the edge count, fewer sources than there
are buckets can be hot, which bounds both the hot-id list kept on the driver
and the broadcast frontier.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkgraph.runtime import read_json, write_json
from inkgraph.sources.tables import _table_name, bucketed_table, open_bucketed_name


class OutEdges:
    """Edges ``(src, dst, *payload)`` stored for repeated joins by source."""

    def __init__(self, spark: SparkSession, normal_name: str, hot_name: str | None,
                 hot_ids: list[int], buckets: int, edge_count: int):
        self.spark = spark
        self.normal_name = normal_name
        self.hot_name = hot_name
        self.normal = spark.table(normal_name)
        self.hot_edges = spark.table(hot_name) if hot_name else None
        self.hot_ids = hot_ids
        self.buckets = buckets
        self.edge_count = edge_count

    @classmethod
    def build(cls, edges: DataFrame, path: str, buckets: int, hot_degree: int | None = None) -> "OutEdges":
        """Save ``edges`` under ``path``; sources above ``hot_degree`` edges are hot.

        By default ``hot_degree`` is the average bucket load, ``edges / buckets``.
        """
        spark = edges.sparkSession
        degrees = edges.groupBy("src").agg(F.count("*").alias("deg"))
        total = degrees.agg(F.sum("deg")).collect()[0][0] or 0
        if hot_degree is None:
            hot_degree = max(1, math.ceil(total / max(buckets, 1)))
        hot_rows = degrees.where(F.col("deg") > hot_degree).select("src").collect()
        hot_ids = sorted(r[0] for r in hot_rows)
        if hot_ids:
            is_hot = F.col("src").isin(hot_ids)
            normal = bucketed_table(edges.where(~is_hot), f"{path}/normal", ["src"], buckets, "edges")
            edges.where(is_hot).repartition(buckets).write.mode("overwrite").parquet(f"{path}/hot")
            hot = _table_name("hot_edges")
            spark.read.parquet(f"{path}/hot").createOrReplaceTempView(hot)
        else:
            normal = bucketed_table(edges, f"{path}/normal", ["src"], buckets, "edges")
            hot = None
        write_json(spark, f"{path}/edges.json", {"columns": spark.table(normal).schema.simpleString()[7:-1].replace(":", " "),
                                                 "hot": hot_ids, "buckets": buckets, "edges": int(total)})
        return cls(spark, normal, hot, hot_ids, buckets, int(total))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "OutEdges | None":
        """The edges that an earlier run saved under ``path``, if it finished doing so."""
        made = read_json(spark, f"{path}/edges.json")
        if made is None:
            return None
        normal, hot = open_bucketed_name(spark, f"{path}/normal", made["columns"], ["src"], made["buckets"], "edges"), None
        if made["hot"]:
            hot = _table_name("hot_edges")
            spark.read.schema(made["columns"]).parquet(f"{path}/hot").createOrReplaceTempView(hot)
        return cls(spark, normal, hot, made["hot"], made["buckets"], made["edges"])

    def select_joined(self, select_list: str, senders: str, id_col: str = "id", broadcast_hot: bool = True) -> str:
        """SQL ``SELECT select_list`` over the relation ``senders`` (alias ``s``) joined to its out-edges (``e``).

        Cold senders join the bucketed table in place; hot senders are
        broadcast to the separately stored hot edges. The broadcast is bounded
        by the hot-id count when each vertex sends at most one row; callers
        whose senders carry several rows per vertex (one per search) pass
        ``broadcast_hot=False`` and leave the join strategy to the planner.
        """
        cold = f"SELECT {select_list} FROM {senders} s JOIN {self.normal_name} e ON s.{id_col} = e.src"
        if not self.hot_ids:
            return cold
        hot = ", ".join(str(int(h)) for h in self.hot_ids)
        return (
            f"{cold} WHERE s.{id_col} NOT IN ({hot}) UNION ALL "
            f"SELECT {'/*+ BROADCAST(s) */ ' if broadcast_hot else ''}{select_list} FROM {senders} s "
            f"JOIN {self.hot_name} e "
            f"ON s.{id_col} = e.src WHERE s.{id_col} IN ({hot})"
        )
