"""Shortest paths against hand-worked cases and a heap-based Dijkstra."""

import heapq
import random

import pytest

from inkgraph.operators.paths import NegativeCycleError, search_paths, shortest_paths, unit_edges, weighted_edges
from inkgraph.runtime import new_run_dir
from tests.conftest import rows

SCHEMA = "src long, dst long, weight long"
F5 = [(1, 2, 7), (1, 3, 20), (2, 3, 3), (3, 1, 5), (4, 1, 9), (5, 6, 10)]


def edges(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def run(spark, data, source, **kw):
    res = shortest_paths(edges(spark, data), source, new_run_dir(spark, "t"), **kw)
    return rows(res.paths(), "id", "distance", "parent"), res


@pytest.mark.parametrize("source,expected", [
    (1, [(1, 0, None), (2, 7, 1), (3, 10, 2)]),
    (4, [(1, 9, 4), (2, 16, 1), (3, 19, 2), (4, 0, None)]),
    (5, [(5, 0, None), (6, 10, 5)]),
    (6, [(6, 0, None)]),
    (99, []),
])
def test_published_graph(spark, source, expected):
    got, _ = run(spark, F5, source)
    assert got == sorted(expected, key=lambda r: r[0])


def test_capped_and_unweighted(spark):
    got, _ = run(spark, F5, 1, iterations=1)
    assert got == [(1, 0, None), (2, 7, 1), (3, 20, 1)]
    got, _ = run(spark, F5, 1, weighted=False)
    assert got == [(1, 0, None), (2, 1, 1), (3, 1, 1)]
    _, res = run(spark, F5, 1, two_hop=False)
    assert res.progress == [(1, 2), (2, 1), (3, 0)]


def test_chain_needs_fewer_rounds_with_pieces(spark):
    chain = [(i, i + 1, 1) for i in range(12)] + [(3, 7, 5), (7, 7, 0)]
    got1, r1 = run(spark, chain, 0, two_hop=False)
    got2, r2 = run(spark, chain, 0)
    assert got1 == got2 == [(0, 0, None)] + [(i, i, i - 1) for i in range(1, 13)]
    assert r2.rounds * 2 < r1.rounds


def test_pieces_are_real_walks(spark):
    from inkgraph.operators.paths import path_pieces
    e = spark.createDataFrame([(1, 2, 1), (2, 3, 2), (3, 4, 3), (4, 5, 4)], "src long, dst long, cost long")
    got = rows(path_pieces(e), "src", "dst", "cost", "step", "via")
    assert (1, 5, 10, 4, 4) in got and (1, 3, 3, 2, 2) in got and (2, 5, 9, 3, 4) in got
    assert len({(a, b) for a, b, _, _, _ in got}) == len(got)
    back = spark.createDataFrame([(1, 2, 1), (2, 1, 1), (2, 3, 1), (2, 3, 5)], "src long, dst long, cost long")
    got = rows(path_pieces(back), "src", "dst", "cost", "step", "via")
    assert got == [(1, 2, 1, 1, 1), (1, 3, 2, 2, 2), (2, 1, 1, 1, 2), (2, 3, 1, 1, 2)]


@pytest.mark.parametrize("data,kw,expected", [
    ([(1, 2, 5), (1, 2, 3), (2, 2, 1)], {}, [(2, 3, 1)]),
    ([(1, 2, 10), (1, 3, 1), (3, 2, 1), (2, 4, 1)], {"iterations": 2}, [(2, 2, 3), (3, 1, 1), (4, 11, 2)]),
    ([(1, 2, 10), (1, 3, 1), (3, 2, 1), (2, 4, 1)], {}, [(2, 2, 3), (3, 1, 1), (4, 3, 2)]),
    ([(1, 2, 1), (1, 3, 1), (2, 4, 1), (3, 4, 1)], {}, [(2, 1, 1), (3, 1, 1), (4, 2, 2)]),
    ([(1, 9, 1), (9, 2, 0), (2, 3, 0), (3, 2, 0), (1, 1, 0)], {}, [(2, 1, 9), (3, 1, 2), (9, 1, 1)]),
    ([(1, 2, 1), (3, 4, 500000)], {}, [(2, 1, 1)]),
    ([(1, 2, 4), (1, 3, 5), (3, 2, -3)], {}, [(2, 2, 3), (3, 5, 1)]),
])
def test_edge_cases(spark, data, kw, expected):
    got, _ = run(spark, data, 1, **kw)
    assert got == sorted([(1, 0, None)] + expected, key=lambda r: r[0])


def test_negative_cycle_raises(spark):
    with pytest.raises(NegativeCycleError):
        run(spark, [(1, 2, 1), (2, 1, -2)], 1)


def test_large_ids(spark):
    got, _ = run(spark, [(-2, -1, 4), (-1, 0, 1)], -2)
    assert got == [(-2, 0, None), (-1, 4, -2), (0, 5, -1)]


def dijkstra(data, source):
    adj = {}
    verts = set()
    for s, d, w in data:
        adj.setdefault(s, []).append((d, w))
        verts |= {s, d}
    if source not in verts:
        return {}
    best = {source: (0, 0)}
    heap = [(0, 0, source)]
    while heap:
        d, h, u = heapq.heappop(heap)
        if best.get(u) != (d, h):
            continue
        for v, w in adj.get(u, []):
            cand = (d + w, h + 1)
            if v not in best or cand < best[v]:
                best[v] = cand
                heapq.heappush(heap, (cand[0], cand[1], v))
    parents = {}
    for s, d, w in data:
        if s in best and d in best and d != source and (best[s][0] + w, best[s][1] + 1) == best[d]:
            parents[d] = min(parents.get(d, s), s)
    return {v: (dh[0], dh[1], parents.get(v)) for v, dh in best.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_random_graph_matches_dijkstra(spark, seed):
    rnd = random.Random(seed)
    data = [(rnd.randrange(30), rnd.randrange(30), rnd.randrange(0, 5)) for _ in range(120)]
    data += [(0, 0, 0), (3, 3, 2)]
    exp = dijkstra(data, 0)
    res = shortest_paths(edges(spark, data), 0, new_run_dir(spark, "t"))
    got = {r[0]: (r[1], r[2], r[3]) for r in res.paths().collect()}
    assert got == exp
    # one-edge rounds only: same answer
    res1 = shortest_paths(edges(spark, data), 0, new_run_dir(spark, "t"), two_hop=False)
    assert {r[0]: (r[1], r[2], r[3]) for r in res1.paths().collect()} == exp
    # hot sources take the broadcast path; the answer must not change
    res2 = shortest_paths(edges(spark, data), 0, new_run_dir(spark, "t"), hot_degree=3)
    assert {r[0]: (r[1], r[2], r[3]) for r in res2.paths().collect()} == exp


def test_multi_source_and_resume(spark):
    e = weighted_edges(edges(spark, F5))
    seeds = spark.createDataFrame([(1, 1), (4, 4), (99, 99)], "landmark long, id long")
    res = search_paths(e, seeds, new_run_dir(spark, "t"), key_cols=("landmark",))
    got = rows(res.paths(), "landmark", "id", "distance")
    assert got == [(1, 1, 0), (1, 2, 7), (1, 3, 10), (4, 1, 9), (4, 2, 16), (4, 3, 19), (4, 4, 0)]
    for two_hop in (False, True):
        run_dir = new_run_dir(spark, "resume")
        calls, done = 0, None
        while done is None:
            calls += 1
            done = search_paths(e, spark.createDataFrame([(4,)], "id long"), run_dir, resume=True, stop_after=1,
                                two_hop=two_hop)
        assert calls == done.rounds + (0 if done.converged else 1)
        assert rows(done.paths(), "id", "distance", "parent") == [(1, 9, 4), (2, 16, 1), (3, 19, 2), (4, 0, None)]
        assert [r for r, _ in done.progress] == list(range(1, done.rounds + 1))


def test_unit_edges_keep_null_weights(spark):
    e = edges(spark, [(1, 2, None), (2, 3, 4)])
    res = search_paths(unit_edges(e), spark.createDataFrame([(1,)], "id long"), new_run_dir(spark, "t"))
    assert rows(res.paths(), "id", "hops") == [(1, 0), (2, 1), (3, 2)]
    res = search_paths(weighted_edges(e), spark.createDataFrame([(1,)], "id long"), new_run_dir(spark, "t"))
    assert rows(res.paths(), "id") == []
