"""Blocks of neighbouring vertices, in which a search runs to its end within one round.

A search that relaxes one edge a round needs as many rounds as its longest way
has edges. Here a network is dealt into blocks of bounded size. A round carries
the rows that improved over the edges between blocks, by a join, and then
spreads what arrived through each block in one task, so that rounds count the
blocks on a way instead of its edges.

A large network first shrinks by levels: about a third of all groups are
centres, and every other group joins the centre next to it to which most edges
lead. Once few links are left, one task grows the blocks from them, breadth
first. Vertices with very many neighbours stay apart: they would tie all blocks
together.
"""

from __future__ import annotations

import heapq
from collections import deque
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkgraph.runtime import saved
from inkgraph.sources.tables import _table_name, bucketed_table, is_complete, open_bucketed_name

#: The most vertices in a block, the most neighbours of a vertex in one, and the most searches that go through blocks at once.
BLOCK_SIZE, MOST_NEIGHBOURS, MOST_SEARCHES = 6000, 64, 16
#: Groups with at most so many links are dealt into blocks by one task.
FEW_LINKS = 500_000
#: A network stops shrinking when a level leaves more than this share of the groups.
LEAST_FALL = 0.95
#: While a network shrinks, no group takes in more than this share of a block.
GROUP_SHARE = 1 / 16


def vertex_blocks(edges: DataFrame, apart: DataFrame, size: int, few_links: int) -> DataFrame:
    """``(id, block)`` of the vertices of ``edges(src, dst)`` that are in a block; those of ``apart(id)`` are in none."""
    ends = F.explode(F.array(F.struct(F.col("src").alias("a"), F.col("dst").alias("b")), F.struct(F.col("dst").alias("a"), F.col("src").alias("b"))))
    both = saved(edges.where("src <> dst").select(ends.alias("e")).select("e.*").distinct(), "neighbours")
    few = saved(both.groupBy(F.col("a").alias("id")).agg(F.count("*").alias("n")).where(F.col("n") <= MOST_NEIGHBOURS).join(
        apart.select("id").distinct(), "id", "left_anti").select("id"), "few_neighbours")
    links = saved(both.join(few.toDF("a"), "a", "left_semi").join(few.toDF("b"), "b", "left_semi").select("a", "b", F.lit(1).cast("bigint").alias("n")), "links")
    groups = few.select("id", F.lit(1).cast("bigint").alias("size"))
    levels = []
    while links.count() > few_links:
        centre = lambda c: F.pmod(F.xxhash64(c, F.lit(len(levels))), F.lit(3)) == 0
        wish = links.where(~centre("a") & centre("b")).groupBy(F.col("a").alias("id")).agg(F.max(F.struct("n", "b"))["b"].alias("to"))
        # groups that join a centre are let in by turns while it has room
        asked = groups.join(wish, "id", "left").select("id", "size", F.coalesce("to", "id").alias("to"), F.col("to").isNotNull().alias("moves"))
        filled = F.sum("size").over(Window.partitionBy("to").orderBy("moves", "size", "id"))
        step = saved(asked.withColumn("filled", filled).select(
            "id", "size", F.when(F.col("filled") <= max(2, size * GROUP_SHARE), F.col("to")).otherwise(F.col("id")).alias("to")), "groups")
        levels.append(step.select("id", "to"))
        before, groups = groups.count(), saved(step.groupBy(F.col("to").alias("id")).agg(F.sum("size").alias("size")), "groups")
        if groups.count() > LEAST_FALL * before:
            return _down(levels, groups.select("id", F.col("id").alias("block")))
        links = saved(links.join(step.select(F.col("id").alias("a"), F.col("to").alias("_a")), "a").join(
            step.select(F.col("id").alias("b"), F.col("to").alias("_b")), "b").where("_a <> _b").groupBy(
            F.col("_a").alias("a"), F.col("_b").alias("b")).agg(F.sum("n").alias("n")), "links")
    linked = groups.join(links.select(F.col("a").alias("id")), "id", "left_semi")
    grown = linked.groupBy().cogroup(links.groupBy()).applyInPandas(_grow(size), "id bigint, block bigint")
    return _down(levels, saved(grown, "blocks"))


def _down(levels: list[DataFrame], block: DataFrame) -> DataFrame:
    """The blocks of vertices from those of the last level's groups."""
    for step in reversed(levels):
        block = saved(step.join(block.withColumnRenamed("id", "to"), "to").select("id", "block"), "blocks")
    return block


def _grow(size: int) -> Callable:
    """A function that deals groups ``(id, size)`` with links ``(a, b)`` into blocks of at most ``size``, breadth first."""
    import pandas as pd

    def run(groups: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
        near: dict[int, list] = {}
        for a, b in zip(links["a"].tolist(), links["b"].tolist()):
            near.setdefault(a, []).append(b)
        left, block = dict(zip(groups["id"].tolist(), groups["size"].tolist())), {}
        for start in groups["id"].tolist():
            queue, room = deque([start]), size
            while queue:
                group = queue.popleft()
                if left.get(group, room + 1) <= room:
                    room -= left.pop(group)
                    block[group] = start
                    queue.extend(near[group])
        return pd.DataFrame({"id": list(block), "block": list(block.values())}, dtype="int64")

    return run


def spread(keys: list[str]) -> Callable:
    """A function for a block's ``(*keys, id, distance, hops, parent)`` and edges ``(src, dst, cost)``.

    It returns the least rows of all vertices that the given ones lead to inside the block, for each search by itself.
    """
    import pandas as pd

    columns = [*keys, "id", "distance", "hops", "parent"]

    def run(arrived: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
        out: dict[int, list] = {}
        for src, dst, cost in zip(edges["src"].tolist(), edges["dst"].tolist(), edges["cost"].tolist()):
            out.setdefault(src, []).append((dst, cost))
        found = []
        for key, rows in arrived.groupby(keys) if keys else [((), arrived)]:
            best = {v: (d, h, p) for v, d, h, p in zip(*(rows[c].tolist() for c in columns[len(keys):]))}
            queue = [(way, v) for v, way in best.items()]
            heapq.heapify(queue)
            while queue:
                way, v = heapq.heappop(queue)
                if best[v] != way:
                    continue
                for to, cost in out.get(v, ()):
                    further = (way[0] + cost, way[1] + 1, v)
                    if to not in best or further < best[to]:
                        best[to] = further
                        heapq.heappush(queue, (further, to))
            found.extend((*key, v, *way) for v, way in best.items())
        return pd.DataFrame(found, columns=columns)

    return run


class BlockEdges:
    """The edges inside blocks, saved in buckets by block."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name

    @classmethod
    def build(cls, edges: DataFrame, seeds: DataFrame, path: str, buckets: int) -> tuple["BlockEdges", DataFrame]:
        """Save the edges inside blocks; also returns all others, with the ``block`` that each leads into, null for none.

        No seed is in a block, so every way from one starts with an edge of the second kind.
        """
        blocks = saved(vertex_blocks(edges, seeds, BLOCK_SIZE, FEW_LINKS), "blocks")
        marked = saved(edges.join(blocks.toDF("src", "_from"), "src", "left").join(blocks.toDF("dst", "block"), "dst", "left"), "edges_by_block")
        inside = F.coalesce(F.col("_from") == F.col("block"), F.lit(False))
        name = bucketed_table(marked.where(inside).select("block", "src", "dst", "cost"), path, ["block"], buckets, "block_edges")
        return cls(edges.sparkSession, name), marked.where(~inside).select(*edges.columns, "block")

    @classmethod
    def open(cls, spark: SparkSession, path: str, buckets: int) -> "BlockEdges | None":
        """The edges that an earlier run saved under ``path``, if it used blocks."""
        if not is_complete(spark, path):
            return None
        return cls(spark, open_bucketed_name(spark, path, "block bigint, src bigint, dst bigint, cost bigint", ["block"], buckets, "block_edges"))

    def spread(self, arrived: DataFrame, keys: list[str]) -> str:
        """The view of ``arrived(*keys, id, distance, hops, parent, block)`` and of all rows that follow inside the blocks."""
        rows, entered = arrived.drop("block"), arrived.where("block IS NOT NULL")
        edges = self.spark.table(self.name).join(entered.select("block").distinct(), "block", "left_semi")
        inside = entered.groupBy("block").cogroup(edges.groupBy("block")).applyInPandas(spread(keys), rows.schema)
        name = _table_name("arrived")
        arrived.where("block IS NULL").drop("block").unionByName(inside).createOrReplaceTempView(name)
        return name
