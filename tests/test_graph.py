"""Graph summaries and components against brute-force answers."""

import random

from inkgraph.operators import components as cc
from tests.conftest import rows

EDGES = [(1, 2), (1, 2), (2, 2), (2, 3), (4, 3), (5, 5)]


def df(spark, data, schema="src long, dst long"):
    return spark.createDataFrame(data, schema)


def union_find(data):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in data:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


def test_components_match_union_find(spark):
    rnd = random.Random(7)
    data = [(rnd.randrange(60), rnd.randrange(60)) for _ in range(50)]
    data += [(100 + i, 101 + i) for i in range(20)]  # a long chain
    data += [(-5, -5), (7, 7)]
    got = dict(rows(cc.weak_components(df(spark, data))))
    assert got == union_find(data)
