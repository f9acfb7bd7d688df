"""Forests, bridges, strong components and negative cycles against plain searches on small random graphs."""

import random
from collections import Counter

import pytest

from inkgraph.operators import reach
from inkgraph.operators.forest import spanning_forest
from inkgraph.operators.paths import NegativeCycleError, shortest_paths
from inkgraph.operators.reach import bow_tie, bridges
from inkgraph.runtime import new_run_dir
from tests.conftest import rows


def reached(links, start):
    seen, todo = {start}, [start]
    while todo:
        at = todo.pop()
        for a, b in links:
            if a == at and b not in seen:
                seen.add(b)
                todo.append(b)
    return seen


@pytest.fixture(scope="module")
def roads():
    rng = random.Random(5)
    data = [(rng.randrange(40), rng.randrange(40), rng.choice([None, 0, 1, 2, 2, 3])) for _ in range(44)]
    return data + [(50 + i, 51 + i, 1) for i in range(9)] + [(7, 7, 1), data[0]]


def test_forest_keeps_the_first_segment_between_groups(spark, roads):
    best = {}
    for a, b, w in roads:
        if w is not None and a != b:
            best[min(a, b), max(a, b)] = min(w, best.get((min(a, b), max(a, b)), w))
    kept = []
    for w, a, b in sorted((w, *ends) for ends, w in best.items()):
        if b not in reached([(x, y) for x, y, _ in kept] + [(y, x) for x, y, _ in kept], a):
            kept.append((a, b, w))
    assert rows(spanning_forest(spark.createDataFrame(roads, "src long, dst long, weight long"))) == sorted(kept)


def test_bridges_part_their_ends(spark, roads):
    pairs = {(min(a, b), max(a, b)) for a, b, _ in roads if a != b}
    want = []
    for a, b in sorted(pairs):
        left = [p for p in pairs if p != (a, b)]
        side = reached(left + [(y, x) for x, y in left], a)
        if b not in side:
            want.append((a, b, min(len(side), len(reached(left + [(y, x) for x, y in left], b)))))
    assert rows(bridges(spark.createDataFrame(roads, "src long, dst long, weight long"))) == want


@pytest.mark.parametrize("seed", [1, 2])
def test_bow_tie(spark, seed):
    rng = random.Random(seed)
    links = [(rng.randrange(30), rng.randrange(30)) for _ in range(38)] + [(40, 41), (41, 42), (42, 40), (43, 43)]
    ids = sorted({v for link in links for v in link})
    to = {v: reached(links, v) for v in ids}
    part = {v: min(u for u in ids if u in to[v] and v in to[u]) for v in ids}
    sizes = Counter(part.values())
    core = min(sizes, key=lambda c: (-sizes[c], c))
    zone = lambda v: "core" if part[v] == core else "in" if core in to[v] else "out" if v in to[core] else "other"
    assert rows(bow_tie(spark.createDataFrame(links, "src long, dst long"))) == [(v, part[v], zone(v)) for v in ids]


def test_empty_graphs(spark):
    none = spark.createDataFrame([], "src long, dst long, weight long")
    assert not rows(spanning_forest(none)) and not rows(bridges(none)) and not rows(bow_tie(none))


def test_a_negative_cycle_is_found_within_few_rounds(spark):
    chain = spark.range(10_000).selectExpr("id as src", "id + 1 as dst", "1L as weight")
    cycle = spark.createDataFrame([(3, 2, -5)], "src long, dst long, weight long")
    with pytest.raises(NegativeCycleError):
        shortest_paths(chain.unionByName(cycle), 0, new_run_dir(spark, "t"), stop_after=40)


def test_negative_edges_without_a_cycle_are_no_error(spark):
    data = [(i, i + 1, -1 if i % 5 == 0 else 2) for i in range(40)] + [(0, 20, 100)]
    got = shortest_paths(spark.createDataFrame(data, "src long, dst long, weight long"), 0, new_run_dir(spark, "t"), two_hop=False)
    assert got.converged and got.paths().where("id = 40").head()["distance"] == 8 * 7


def test_far_places_join_the_trees_in_few_rounds(spark, monkeypatch):
    rounds = []
    search = reach.search_paths

    def counted(*args, **kw):
        rounds.append(search(*args, **kw))
        return rounds[-1]

    monkeypatch.setattr(reach, "search_paths", counted)
    rng = random.Random(5)
    ids = [0, *rng.sample(range(1, 5000), 399)]
    chain = [(ids[i], ids[i + 1], 1) for i in range(399)]
    loop = [(ids[100], ids[104], 1)]
    got = rows(reach.bridges(spark.createDataFrame(chain + loop, "src long, dst long, weight long")))
    assert got == sorted((min(a, b), max(a, b), min(i + 1, 399 - i)) for i, (a, b, _) in enumerate(chain) if not 100 <= i < 104)
    assert sum(r.rounds for r in rounds) < 30
