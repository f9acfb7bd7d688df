"""A network without its simple vertices, for searches that would take many rounds.

Each level takes out vertices that few pieces lead into and out of, no two of
them linked, and joins every piece in with every piece out, so all least ways
between the vertices that stay keep their cost. A search then runs on the small
core. The vertices taken out get their rows afterwards, level by level, from
the pieces that led into them. Levels grow with the logarithm of a chain's
length, where rounds would grow with the length itself.

The method is that of contraction hierarchies (Geisberger, Sanders, Schultes
and Delling, 2008), with whole levels instead of single vertices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkgraph.runtime import saved

PIECE = "src bigint, dst bigint, cost bigint, step bigint, via bigint"
#: A vertex may be taken out if its pieces in times its pieces out are at most this.
MOST_PAIRS = 16
#: A core of so few pieces, or one from which a level would take less than this share of its vertices, is searched as it is.
SMALL_CORE, LEAST_SHARE = 16, 0.1


def best_pieces(pieces: DataFrame) -> DataFrame:
    """One piece per ``(src, dst)``: the least ``(cost, step, via)``, which dominates the others for any sender."""
    best = pieces.groupBy("src", "dst").agg(F.min(F.struct("cost", "step", "via")).alias("p"))
    return best.select("src", "dst", "p.cost", "p.step", "p.via")


def joined_pieces(into: DataFrame, out: DataFrame) -> DataFrame:
    """Every piece of ``into`` followed by every piece of ``out`` that starts at its end, without those that return."""
    a, b = into.alias("a"), out.alias("b")
    return a.join(b, F.col("a.dst") == F.col("b.src")).where(F.col("a.src") != F.col("b.dst")).select(
        F.col("a.src").alias("src"), F.col("b.dst").alias("dst"), (F.col("a.cost") + F.col("b.cost")).alias("cost"),
        (F.col("a.step") + F.col("b.step")).alias("step"), F.col("b.via").alias("via"))


class Contraction:
    """The ``core`` of a network, as pieces, and the pieces into the vertices of each level, under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, levels: int):
        self.spark, self.folder, self.levels = spark, folder, levels
        self.core = self._pieces("core")

    def _pieces(self, name: str) -> DataFrame:
        return self.spark.read.schema(PIECE).parquet(f"{self.folder}/{name}")

    @classmethod
    def build(cls, edges: DataFrame, keep: DataFrame, folder: str) -> "Contraction":
        """Contract ``edges(src, dst, cost)``, none of negative cost, but leave the vertices ``keep(id)`` in."""
        spark = edges.sparkSession
        stay = saved(keep.select("id").distinct(), "kept_vertices")
        one = edges.where("src <> dst").select("src", "dst", F.col("cost").cast("bigint").alias("cost"),
                                               F.lit(1).cast("bigint").alias("step"), F.col("src").alias("via"))
        pieces, level = saved(best_pieces(one), "pieces"), 0
        while pieces.count() > SMALL_CORE:
            ends = pieces.select(F.explode(F.array(
                F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
                F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")))).alias("e")).select("e.*")
            degrees = saved(ends.groupBy("id").agg((F.sum("i") * F.sum("o")).alias("pairs")), "degrees")
            simple = degrees.where(F.col("pairs") <= MOST_PAIRS).join(stay, "id", "left_anti").select(
                "id", F.struct("pairs", F.xxhash64("id", F.lit(level)).alias("h"), "id").alias("turn"))
            # of two linked vertices only the one whose turn comes first may go
            met = pieces.join(simple.select(F.col("id").alias("src"), F.col("turn").alias("t")), "src").join(
                simple.select(F.col("id").alias("dst"), F.col("turn").alias("u")), "dst")
            later = met.select(F.greatest("t", "u")["id"].alias("id")).distinct()
            gone = saved(simple.select("id").join(later, "id", "left_anti"), "taken_out")
            if gone.count() < LEAST_SHARE * degrees.count():
                break
            marks = saved(pieces.join(gone.select(F.col("id").alias("dst"), F.lit(True).alias("into")), "dst", "left").join(
                gone.select(F.col("id").alias("src"), F.lit(True).alias("out")), "src", "left"), "pieces")
            into = marks.where("into").select(pieces.columns)
            into.write.mode("overwrite").parquet(f"{folder}/level={level}")
            rest = marks.where("into IS NULL AND out IS NULL").select(pieces.columns)
            pieces = saved(best_pieces(rest.unionByName(joined_pieces(into, marks.where("out").select(pieces.columns)))), "pieces")
            level += 1
        pieces.write.mode("overwrite").parquet(f"{folder}/core")
        return cls(spark, folder, level)

    def expand(self, state: DataFrame, keys: list[str], folder: str) -> DataFrame:
        """Rows ``(*keys, id, distance, hops, parent)`` of all vertices, from the ``state`` of the core's."""
        columns = [*keys, "id", "distance", "hops", "parent"]
        state.select(columns).write.mode("overwrite").parquet(f"{folder}/level={self.levels}")
        schema = state.select(columns).schema
        for level in reversed(range(self.levels)):
            known = self.spark.read.schema(schema).parquet(*[f"{folder}/level={i}" for i in range(level + 1, self.levels + 1)])
            way = F.struct((F.col("distance") + F.col("cost")).alias("distance"), (F.col("hops") + F.col("step")).alias("hops"),
                           F.col("via").alias("parent"))
            found = self._pieces(f"level={level}").join(known.withColumnRenamed("id", "src"), "src").groupBy(
                *keys, F.col("dst").alias("id")).agg(F.min(way).alias("way")).select(*keys, "id", "way.*")
            found.write.mode("overwrite").parquet(f"{folder}/level={level}")
        return self.spark.read.schema(schema).parquet(*[f"{folder}/level={i}" for i in range(self.levels + 1)])
