"""Gapless positions and running totals within groups of any size, by Spark expressions alone.

A window over a whole group would put that group in one task. Here each group
is cut into buckets by a hash; totals per bucket are few, so their running sum
gives every bucket its offset, and a second window ranks rows within a bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Buckets per group. A group's share in one task is its size divided by this.
BUCKETS = 512


def running_totals(rows: DataFrame, group: str, order: list[str], amount: Column, out: str) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over the rows of the same ``group`` that come earlier.

    Rows are ordered by a hash of the ``order`` columns, then by those columns. Rows that are
    equal in all of them take adjacent positions in no particular order.
    """
    h = F.xxhash64(*order)
    bucketed = rows.withColumns({"_amount": amount, "_hash": h, "_bucket": F.pmod(h, F.lit(BUCKETS)).cast("int")})
    offsets = (
        bucketed.groupBy(F.col(group).alias("_group"), F.col("_bucket").alias("_b"))
        .agg(F.sum("_amount").alias("_sum"))
        .select("_group", "_b", (F.sum("_sum").over(Window.partitionBy("_group").orderBy("_b")) - F.col("_sum"))
                .alias("_offset"))
    )
    w = Window.partitionBy(group, "_bucket").orderBy("_hash", *order).rowsBetween(Window.unboundedPreceding, 0)
    within = bucketed.withColumn("_before", F.sum("_amount").over(w) - F.col("_amount"))
    return (
        within.join(offsets, (F.col(group) == F.col("_group")) & (F.col("_bucket") == F.col("_b")))
        .withColumn(out, F.col("_before") + F.col("_offset"))
        .drop("_amount", "_hash", "_bucket", "_group", "_b", "_offset", "_before")
    )
