"""Exact top-k search by inner product, term at a time.

The rows of a tile are turned into postings: for each term, the rows that hold
it and their weights. A query adds each of its terms' postings, times its own
weight, to an array with a score for every row. Nothing is estimated or
skipped, and rows that share no term with the query have a score too: zero.
The best of each tile are merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkgraph.llm.tiles import best, dealt, flat, whole_numbers
from inkgraph.runtime import saved

FOUND = "query_id long, vec_id long, score long"


class Postings:
    """Rows by term. ``terms`` and ``weights`` hold those of all rows on end; a row's terms are distinct."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, lengths: np.ndarray):
        by_term = np.argsort(terms, kind="stable")
        self.size, self.weights = len(lengths), weights[by_term]
        self.rows = np.repeat(np.arange(len(lengths)), lengths)[by_term]
        names, starts = np.unique(terms[by_term], return_index=True)
        self.spans = dict(zip(names.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(terms)])))

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        out = np.zeros(self.size, np.int64)
        for term, weight in zip(terms.tolist(), weights.tolist()):
            start, end = self.spans.get(term, (0, 0))
            out[self.rows[start:end]] += weight * self.weights[start:end]
        return out


def _search(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    rows = rows.sort_by("vec_id")  # so that equal scores go to smaller ids
    ids = rows["vec_id"].to_numpy()
    weights, lengths = flat(rows["weights"])
    postings = Postings(flat(rows["terms"])[0], weights, lengths)
    weights, lengths = flat(queries["weights"])
    ends, terms = np.cumsum(lengths), flat(queries["terms"])[0]
    found = [(np.zeros(0, np.int64),) * 3]
    for query, end, length in zip(queries["query_id"].to_pylist(), ends.tolist(), lengths.tolist()):
        scores = postings.scores(terms[end - length:end], weights[end - length:end])
        others = np.flatnonzero(ids != query)
        top = others[best(scores[others], k)]
        found.append((np.full(len(top), query), ids[top], scores[top]))
    return pa.table([np.concatenate(c) for c in zip(*found)], ["query_id", "vec_id", "score"])


def top_rows(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score``: the ``k`` rows with the highest scores for each query.

    ``queries`` has ``(query_id, terms, weights)`` and ``rows`` ``(vec_id, terms, weights)``, with whole numbers as
    weights and ids that don't repeat. A row with the query's own id is no result. Equal scores go to smaller ids.
    """
    found = dealt(queries.select("query_id", "terms", "weights"), "query_id", rows.select("vec_id", "terms", "weights")).applyInArrow(
        lambda q, r: _search(q, r, k), FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(vectors: DataFrame, every: int, k: int = 20, scale: int = 64) -> DataFrame:
    """For each vector whose id is divisible by ``every``, the ``k`` others with the highest inner product.

    Components are multiplied by ``scale`` and rounded down, so that scores are whole numbers. The shorter of two
    vectors counts as having zeros at its end. Vectors that are null or hold null or non-finite components take
    no part; see :func:`inkgraph.llm.tiles.whole_numbers` for repeated ids and very long vectors.
    """
    w = F.col("weights")
    sparse = saved(whole_numbers(vectors.select("vec_id", "embedding"), scale).select(
        "vec_id", F.filter(F.transform(w, lambda x, i: F.when(x != 0, i)), lambda i: i.isNotNull()).alias("terms"),
        F.filter(w, lambda x: x != 0).alias("weights")), "sparse_vectors")
    return top_rows(sparse.where(F.col("vec_id") % every == 0).withColumnRenamed("vec_id", "query_id"), sparse, k)
