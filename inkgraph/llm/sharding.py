"""Sharding by jump consistent hashing (Lamping and Veach, 2014), in Spark expressions.

A key jumps forward through the shard numbers with the law that makes it land
in shard ``n`` with probability ``1 / (n + 1)`` when that shard is added. No
ring table is kept, and a further shard takes rows from all others but moves
none between them. XXH64 of the key and the step number is the random stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkgraph.llm.ranking import running_totals

#: A key makes about ln(shards) jumps; the chance that one needs more than this is below 1e-40.
MOST_JUMPS = 128


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards - 1``, of ``key``. A null key is a key like any other."""
    if shards < 1:
        raise ValueError("shards must be at least 1")
    hashed = F.xxhash64(key)

    def jump(state: Column, step: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(hashed, step), 33).cast("double") + 1
        ahead = F.floor((state["next"].cast("double") + 1) * F.lit(float(1 << 31)) / draw)
        inside = state["next"] < shards
        return F.struct(
            F.when(inside, state["next"]).otherwise(state["shard"]).alias("shard"),
            F.when(inside, F.least(ahead, F.lit(shards).cast("bigint"))).otherwise(state["next"]).alias("next"),
        )

    start = F.struct(F.lit(0).cast("bigint").alias("shard"), F.lit(0).cast("bigint").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(min(shards, MOST_JUMPS)))
    return F.aggregate(steps, start, jump, lambda s: s["shard"].cast("int"))


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Put every row into a shard by its key and number the rows of each shard from 0 without gaps.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``shard``, ``slot``
    and ``grown_shard`` (the shard if there were one more). Other columns are left out, whatever their
    names. A null text has no bytes; rows with a null key share one shard; repeated rows each get a slot.
    """
    rows = docs.select(
        F.col(key).alias("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1).alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
    ).withColumns({"shard": jump_hash(F.col("doc_id"), shards), "grown_shard": jump_hash(F.col("doc_id"), shards + 1)})
    return running_totals(rows, "shard", ["doc_id", "text_crc32", "size"], F.lit(1).cast("bigint"), "slot").select(
        "doc_id", "size", "text_crc32", "shard", "slot", "grown_shard"
    )
