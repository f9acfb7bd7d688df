"""Searches that go through whole blocks of neighbouring vertices in a round."""

import random

import pytest

from inkgraph.operators import blocks
from inkgraph.operators.paths import search_paths
from inkgraph.runtime import new_run_dir
from tests.conftest import rows
from tests.test_paths import dijkstra


def grid(side, rng):
    """Two-way roads of random length between neighbours on a square, and one-way ones from a busy corner."""
    at = lambda x, y: x * side + y
    pairs = [(at(x, y), at(x + i, y + 1 - i)) for x in range(side) for y in range(side) for i in (0, 1) if x + i < side and y + 1 - i < side]
    data = [(a, b, rng.randrange(4)) for p in pairs for a, b in (p, p[::-1])]
    return data + [(5, v, 40) for v in range(70, side * side)] + [(3, 3, 0), data[0]]


@pytest.mark.parametrize("size,few_links", [(6000, 500_000), (30, 500_000), (30, 100)])
def test_blocks_of_any_size_give_the_least_ways(spark, monkeypatch, size, few_links):
    monkeypatch.setattr(blocks, "BLOCK_SIZE", size)
    monkeypatch.setattr(blocks, "FEW_LINKS", few_links)
    data = grid(14, random.Random(7))
    edges = spark.createDataFrame(data, "src long, dst long, cost long")
    seeds = spark.createDataFrame([(s, s) for s in (0, 100, 999)], "source long, id long")
    got = search_paths(edges, seeds, new_run_dir(spark, "t"), key_cols=("source",), blocks=True)
    want = [(s, v, *way) for s in (0, 100) for v, way in dijkstra(data, s).items()]
    assert {r[:2]: r[2:] for r in map(tuple, got.paths().collect())} == {r[:2]: r[2:] for r in want}
    dealt = blocks.vertex_blocks(edges, seeds, size, few_links)
    assert dealt.groupBy("block").count().where(f"count > {size}").isEmpty()
    assert dealt.count() == dealt.select("id").distinct().count() > 150


def test_a_long_road_takes_few_rounds_and_can_be_resumed(spark):
    chain = spark.createDataFrame([(i, i + 1, 1) for i in range(500)], "src long, dst long, cost long")
    run, source = new_run_dir(spark, "t"), spark.createDataFrame([(0,)], "id long")
    assert search_paths(chain, source, run, blocks=True, resume=True, stop_after=1) is None
    res = search_paths(chain, source, run, blocks=True, resume=True)
    assert res.rounds <= 3
    assert rows(res.paths(), "id", "distance", "hops") == [(i, i, i) for i in range(501)]


def test_many_searches_at_once_give_the_same_ways(spark):
    chain = spark.createDataFrame([(i, i + 1, 2) for i in range(24)], "src long, dst long, cost long")
    seeds = spark.createDataFrame([(s, s) for s in range(20)], "source long, id long")
    res = search_paths(chain, seeds, new_run_dir(spark, "t"), key_cols=("source",), blocks=True)
    assert rows(res.paths(), "source", "id", "distance") == [(s, v, 2 * (v - s)) for s in range(20) for v in range(s, 25)]
