"""Comparing a stated set of vectors with all vectors, tile by tile.

Both sides are dealt into groups of bounded size by a hash of their id, and
each pair of groups is one tile. A row travels once for every group on the
other side. That is little beside the comparisons that it then takes part in.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

#: Rows on either side of a tile.
QUERIES, ROWS = 2048, 8192


def whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` if there is one, and ``weights``: the components times ``scale``, rounded down.

    Left out are rows without an id, a vector or a label, rows with a null or non-finite component, and those so
    long that a score might not fit 64 bits (a scaled length of 2 ** 30 or more). Of rows that repeat an id, the
    one with the smallest vector stays.
    """
    x = F.col("embedding").cast("array<double>")
    scaled = F.transform(x, lambda v: F.floor(v * scale))
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & (
        F.aggregate(x, F.lit(0.0), lambda total, v: total + (F.abs(v) * scale + 1) * (F.abs(v) * scale + 1)) < float(2**60))
    labels = ["label"] if "label" in vectors.columns else []
    kept = vectors.dropna(subset=["vec_id", *labels]).where(F.coalesce(sound, F.lit(False)))
    one = kept.groupBy("vec_id").agg(F.min(F.struct(scaled.alias("weights"), *labels)).alias("row"))
    return one.select("vec_id", *[f"row.{c}" for c in (*labels, "weights")])


def dealt(queries: DataFrame, query_id: str, rows: DataFrame) -> PandasCogroupedOps:
    """Tiles of ``queries`` and ``rows``, to be compared with ``applyInArrow``."""
    def groups(df: DataFrame, size: int) -> int:
        return max(1, -(-df.count() // size))

    def own(key: str, n: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")

    across, down = groups(queries, QUERIES), groups(rows, ROWS)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("across", own(query_id, across)).withColumn("down", every(down))
    right = rows.withColumn("across", every(across)).withColumn("down", own("vec_id", down))
    return left.groupBy("across", "down").cogroup(right.groupBy("across", "down"))


def flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of arrays in one array, and how many each row has."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy(zero_copy_only=False)


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, earlier positions first among equal ones."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[:k - len(above)]])
