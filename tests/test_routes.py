"""Route requests against a plain round-by-round search, and text folders against counts by hand."""

import random

import pytest

from inkgraph.plans import edge_file_jobs, link_jobs, road_jobs, text_jobs
from tests.conftest import rows

REQUESTS = "request_id long, source long, target long, max_rounds int, mode string"
ROADS = "src long, dst long, weight long"


def best(roads, source, weighted, cap):
    """Least ``(cost, edges)``, and the smallest vertex before, for paths of at most ``cap`` edges."""
    used = [(a, b, w if weighted else 1) for a, b, w in roads if w is not None or not weighted]
    state = {source: (0, 0, None)} if any(source in e[:2] for e in used) else {}
    for _ in range(cap or 60):
        new = dict(state)
        for a, b, w in used:
            if a in state:
                found = (state[a][0] + w, state[a][1] + 1, a)
                if b not in new or found[:2] < new[b][:2] or (found[:2] == new[b][:2] and new[b][2] is not None and a < new[b][2]):
                    new[b] = found
        if new == state:
            break
        state = new
    return state


@pytest.fixture(scope="module")
def routes(spark, tmp_path_factory):
    rng = random.Random(8)
    roads = [(rng.randrange(12), rng.randrange(12), rng.choice([None, 0, 1, 4, 9])) for _ in range(30)] + [(20, 21, 1)]
    asked = [(i, rng.choice([0, 0, 3, 20, 99]), rng.choice([0, 3, 5, 7, 21, 99]), rng.choice([None, 0, 1, 2, 3]),
              rng.choice(["weighted", "Weighted", None, "unweighted"])) for i in range(40)]
    folder = str(tmp_path_factory.mktemp("routes"))
    spark.createDataFrame(roads, ROADS).write.parquet(f"{folder}/road_edges.parquet")
    spark.createDataFrame(asked, REQUESTS).write.parquet(f"{folder}/route_requests.parquet")
    return folder, roads, asked


def test_batch_and_its_check(spark, routes, scratch):
    folder, roads, asked = routes
    want = []
    for i, source, target, cap, mode in asked:
        found = best(roads, source, mode == "weighted", cap).get(target, (None, None))
        want.append((i, mode == "weighted", *found[:2]))
    assert sorted(map(tuple, road_jobs.route_request_batch(spark, folder).collect())) == want
    checked = road_jobs.route_request_check(spark, folder, f"{scratch}/differences")
    assert sorted(map(tuple, checked.drop("cap").collect())) == want
    assert spark.read.parquet(f"{scratch}/differences").isEmpty()


def test_paths_follow_parents(spark, routes):
    folder, roads, asked = routes
    want = {}
    for i, source, target, cap, mode in asked:
        if not cap:
            state = best(roads, source, mode == "weighted", None)
            path = [target] if target in state else None
            while path and state[path[0]][2] is not None:
                path.insert(0, state[path[0]][2])
            want[i] = path
    assert {r.request_id: r.path for r in road_jobs.route_paths(spark, folder).collect()} == want


def test_corridors(spark, scratch):
    """A vertex is on a least way if some split of the allowed edges gives two parts that add up to the whole cost."""
    rng = random.Random(4)
    roads = [(rng.randrange(14), rng.randrange(14), rng.choice([None, 0, 1, 1, 2])) for _ in range(45)] + [(20, 21, 1)]
    asked = [(i, rng.choice([0, 1, 3, 20, 99]), rng.choice([0, 5, 7, 9, 21, 99]), [None, 0, 2, 3, 5][i % 5],
              rng.choice(["weighted", "weighted", None])) for i in range(40)]
    spark.createDataFrame(roads, ROADS).write.parquet(f"{scratch}/road_edges.parquet")
    spark.createDataFrame(asked, REQUESTS).write.parquet(f"{scratch}/route_requests.parquet")
    want = set()
    for i, source, target, cap, mode in asked:
        weighted = mode == "weighted"
        whole = best(roads, source, weighted, cap).get(target)
        if whole is None:
            continue
        turned = [(b, a, w) for a, b, w in roads]
        for first in range(cap + 1) if cap else [None]:
            ahead = best(roads, source, weighted, first) if first != 0 else {source: (0, 0, None)}
            rest = None if first is None else cap - first
            back = best(turned, target, weighted, rest) if rest != 0 else {target: (0, 0, None)}
            want |= {(i, v) for v in ahead.keys() & back.keys() if ahead[v][0] + back[v][0] == whole[0]}
    assert len(want) > 40
    assert rows(road_jobs.route_corridors(spark, scratch)) == sorted(want)


def test_no_requests(spark, scratch):
    spark.createDataFrame([(1, 2, 3)], ROADS).write.parquet(f"{scratch}/road_edges.parquet")
    spark.createDataFrame([], REQUESTS).write.parquet(f"{scratch}/route_requests.parquet")
    assert not rows(road_jobs.route_request_batch(spark, scratch)) and not rows(road_jobs.route_paths(spark, scratch))
    assert not rows(road_jobs.route_corridors(spark, scratch))


def test_text_folder(spark, scratch, tmp_path):
    (tmp_path / "a.txt").write_text("Big cats\n\nrun, big\n")
    (tmp_path / "b.txt").write_text("cats run")
    got = rows(text_jobs.text_folder_jobs(spark, str(tmp_path), scratch))
    assert [r[1:] for r in got if r[0] == "word_length"] == [("3", 3.0), ("4", 3.0)]
    assert [r[1:] for r in got if r[0] == "ngram_count"] == [("B c", 1.0), ("c r", 2.0), ("r b", 1.0)]
    assert [r[1:] for r in got if r[0] == "ngram_frequency"] == [("B c", 1.0), ("c r", 1.0), ("r b", 1.0)]
    assert rows(spark.read.text(f"{scratch}/word_length")) == [("3\t3",), ("4\t3",)]
    with pytest.raises(FileExistsError):
        text_jobs.text_folder_jobs(spark, str(tmp_path), scratch)
    assert rows(text_jobs.text_folder_jobs(spark, str(tmp_path), scratch, overwrite=True)) == got


def test_edge_folder(spark, scratch, tmp_path):
    (tmp_path / "edges.txt").write_text("1 2 7\n1 3 20\r\n2\t3 3 later\nnone\n3 4\n")
    for _ in range(2):  # the second run replaces the first
        got = rows(edge_file_jobs.edge_folder_jobs(spark, str(tmp_path), scratch, source=1), "id", "distance", "parent")
    assert got == [(1, 0, None), (2, 7, 1), (3, 10, 2), (4, None, None)]
    assert rows(spark.read.text(f"{scratch}/paths")) == [("1\t0 nil",), ("2\t7 1",), ("3\t10 2",)]
    assert rows(spark.read.parquet(f"{scratch}/rejected_by_paths"), "line", "reason") == [("3 4", "too_few_fields"), ("none", "too_few_fields")]
    assert rows(spark.read.parquet(f"{scratch}/rejected_by_ranks"), "line") == [("none",)]


def test_top_linked_pages(spark, scratch):
    links = [(i, d) for d in range(1, 31) for i in range(d * 10)]
    spark.createDataFrame(links, "src long, dst long").write.parquet(f"{scratch}/link_edges.parquet")
    assert rows(link_jobs.approx_top_linked_pages(spark, scratch)) == [(d, d * 10) for d in range(11, 31)]


def test_phrases_and_line_breaks(spark, scratch):
    lines = [(1, 1, "big cats run"), (1, 2, "--"), (1, 5, "big cows"), (2, 1, "big cows"), (2, 2, None)]
    for name in ("corpus_lines", "log_lines"):
        df = spark.createDataFrame(lines, "doc_id long, line_no long, text string").selectExpr("*", "timestamp'2026-01-01' as ingested_at")
        df.write.parquet(f"{scratch}/{name}.parquet")
    assert sorted(map(tuple, text_jobs.initial_ngram_phrases(spark, scratch).collect())) == [
        ("b c", 3, 2, "big cows", 2), ("c r", 1, 1, "cats run", 1), ("r b", 1, 1, "run big", 1)]
    assert rows(text_jobs.ngram_boundary_counts(spark, scratch)) == [("r b", 2)]
