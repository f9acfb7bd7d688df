"""Reports over small tables that the tests make up, against answers worked out by hand or in plain Python."""

from datetime import datetime, timedelta

import pytest

from inkgraph.plans import link_jobs, road_jobs, text_jobs
from tests.conftest import rows

T = datetime(2026, 1, 1)
LATER = T + timedelta(hours=2)


def plain(df):
    """Rows as tuples, nulls first."""
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(v is not None, v) for v in r])


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))

    def write(name, schema, data):
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")

    write("corpus_lines", "doc_id long, line_no long, text string, ingested_at timestamp", [
        (1, 1, "Big cats", T), (1, 1, "Big cats", T), (1, 1, "Big cats run", LATER), (1, 2, "b-4", T),
        (2, 1, "big cows", T), (3, 1, "Big cats", T)])
    write("corpus_files", "doc_id long, path string, collection string, created_at timestamp",
          [(1, "a", " News ", T), (2, "b", "news", T), (4, "empty", "mail", T)])
    write("road_edges", "src long, dst long, weight long", [(0, 1, 5), (1, 2, None), (3, 0, 1), (4, 3, 1), (4, 4, 1), (5, 6, 1), (0, 1, 5)])
    write("link_edges", "src long, dst long, crawled_at timestamp", [(1, 2, T), (1, 2, LATER), (2, 3, T), (3, 1, T), (4, 1, T), (1, 5, T)])
    write("link_events", "event_id long, src long, dst long, op string, event_time timestamp, arrival_time timestamp", [
        (1, 2, 3, " Remove", T, LATER), (2, 5, 4, "add", T, T), (2, 5, 4, "add", T, T), (3, 1, 5, "remove", T, T), (4, 1, 5, "ADD ", LATER, LATER)])
    return folder


def test_line_reports(spark, tables):
    assert plain(text_jobs.duplicate_line_report(spark, tables)) == [(1, 4, 1, 1, 1), (2, 1, 0, 0, 0), (3, 1, 0, 0, 0)]
    assert plain(text_jobs.document_token_stats(spark, tables)) == [(1, 2, 4, 4, 4), (2, 1, 2, 2, 4), (3, 1, 2, 2, 4)]


def test_counts_by_collection_and_document(spark, tables):
    assert plain(text_jobs.word_length_by_collection(spark, tables)) == [(None, 3, 1), (None, 4, 1), ("news", 3, 4), ("news", 4, 2)]
    assert plain(text_jobs.ngram_counts_by_collection(spark, tables)) == [
        (None, "B c", 1), ("news", "B c", 1), ("news", "b c", 1), ("news", "c r", 1), ("news", "r b", 1)]
    assert plain(text_jobs.initial_ngram_document_frequency(spark, tables)) == [("B c", 2), ("b c", 1), ("c r", 1), ("r b", 1)]


def test_reach_of_a_place(spark, tables):
    assert rows(road_jobs.reverse_reachability(spark, tables)) == [(0, 0), (3, 1), (4, 2)]
    assert rows(road_jobs.hop_level_counts(spark, tables)) == [(0, 1), (1, 1), (2, 1)]
    assert rows(road_jobs.unreached_vertices(spark, tables)) == [(3,), (4,), (5,), (6,)]


def ranks(links, alpha=0.15, updates=9):
    ids = {v for link in links for v in link}
    rank = dict.fromkeys(ids, 1 / len(ids))
    out = {v: [b for a, b in links if a == v] for v in ids}
    for _ in range(updates):
        lost = sum(rank[v] for v in ids if not out[v])
        new = dict.fromkeys(ids, alpha / len(ids) + (1 - alpha) * lost / len(ids))
        for v in ids:
            for b in out[v]:
                new[b] += (1 - alpha) * rank[v] / len(out[v])
        rank = new
    return rank


def test_ranks_of_top_pages_and_after_changes(spark, tables):
    want = sorted(((-r, v) for v, r in ranks([(1, 2), (1, 2), (2, 3), (3, 1), (4, 1), (1, 5)]).items()))[:3]
    got = rows(link_jobs.link_pagerank_top_pages(spark, tables, k=3))
    assert [r[:2] for r in got] == [(i + 1, v) for i, (_, v) in enumerate(want)]
    assert [r[2] for r in got] == pytest.approx([-r for r, _ in want])
    want = ranks([(1, 2), (3, 1), (4, 1), (1, 5), (5, 4)])
    assert dict(rows(link_jobs.pagerank_after_updates(spark, tables))) == pytest.approx(want)
