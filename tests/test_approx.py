"""Approximate queries against exact answers on the smallest table folder."""

import os

from pyspark.sql import functions as F

from inkgraph.operators import text as ops
from inkgraph.plans import link_jobs, road_jobs, text_jobs
from inkgraph.sources.corpus import read_current_lines


def tables(root):
    return os.path.join(root, "sf0.001")


def test_distinct_ngrams_within_two_percent(spark, data_root):
    d = tables(data_root)
    est = {r["n"]: r["distinct_ngrams"] for r in text_jobs.approx_distinct_ngrams(spark, d).collect()}
    cur = read_current_lines(spark, d)
    for n in (3, 4, 5):
        exact = ops.initial_ngram_occurrences(cur, n).select("ngram").distinct().count()
        assert abs(est[n] - exact) <= 0.02 * exact


def test_quantiles_within_one_percent_of_rank(spark, data_root):
    d = tables(data_root)
    q = text_jobs.approx_word_length_quantiles(spark, d).collect()[0]
    lengths = sorted(r["word_length"] for r in ops.whitespace_tokens(read_current_lines(spark, d)).collect())
    n = len(lengths)
    for p, v in ((0.5, q["p50"]), (0.9, q["p90"]), (0.99, q["p99"])):
        lo = next(i for i, x in enumerate(lengths) if x == v)
        hi = max(i for i, x in enumerate(lengths) if x == v)
        target = p * n
        assert lo - 0.01 * n <= target <= hi + 1 + 0.01 * n


def test_vertex_count_and_top_pages(spark, data_root):
    d = tables(data_root)
    est = road_jobs.approx_vertex_count(spark, d).collect()[0][0]
    e = road_jobs.road_edges(spark, d)
    exact = e.select(F.explode(F.array("src", "dst"))).distinct().count()
    assert abs(est - exact) <= 0.02 * exact
    top = link_jobs.approx_top_linked_pages(spark, d).collect()
    counts = link_jobs.link_edges(spark, d).groupBy("dst").count().orderBy(F.desc("count"), "dst").collect()
    assert [tuple(r) for r in top] == [tuple(r) for r in counts[:20]]
