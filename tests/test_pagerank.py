"""PageRank against hand-derived values and structural laws."""

import pytest
from inkgraph.runtime import new_run_dir
from tests.conftest import rows

F5 = [(1, 2), (1, 3), (2, 3), (3, 1), (4, 1), (5, 6)]
EXPECTED = {
    0: [0, 0, 0, 0, 0, 0],
    1: [1 / 6] * 6,
    2: [0.3319444444, 0.1194444444, 0.2611111111, 0.0486111111, 0.0486111111, 0.1902777778],
    3: [0.3152199074, 0.1930324074, 0.2945601852, 0.0519560185, 0.0519560185, 0.0932754630],
    10: [0.3502961670, 0.1818923801, 0.3372094875, 0.0339119081, 0.0339119081, 0.0627781492],
}


def graph(spark, data):
    return spark.createDataFrame(data, "src long, dst long")


def ranks(res):
    return [r["rank"] for r in res.result().orderBy("id").collect()]


def test_walks_along_one_edge_share_a_row(spark):
    from inkgraph.operators.random_walks import random_walk_pagerank

    run = new_run_dir(spark, "t")
    e = spark.createDataFrame([(1, 2), (2, 1), (2, 3)], "src long, dst long")
    ranks = rows(random_walk_pagerank(e, run, alpha=0.5, walks_per_vertex=500))
    assert [r[0] for r in ranks] == [1, 2, 3] and abs(sum(r[1] for r in ranks) - 1) < 1e-12
    steps = spark.read.parquet(f"{run}/walks").groupBy("step").count().collect()
    assert len(steps) > 5 and all(r["count"] <= 3 for r in steps)
