"""Stops during first writes, sessions outside UTC, empty tables and restarts with other settings."""

from datetime import datetime, timedelta, timezone

import pytest
from inkgraph.operators.paths import search_paths, shortest_paths
from inkgraph.plans import edge_file_jobs, road_jobs
from inkgraph.runtime import list_dir, new_run_dir
from inkgraph.streaming import corpus, links
from tests.conftest import rows

LINES = "doc_id long, line_no long, text string, ingested_at timestamp"
NOON = datetime(2026, 1, 1, 12)


def test_bigram_stream_after_a_stop_in_its_first_write(spark, scratch):
    spark.createDataFrame([(1, 1, "big cats", NOON), (1, 2000, "run", NOON)], LINES).write.parquet(f"{scratch}/corpus_lines.parquet")
    spark.range(0).selectExpr("1 AS x").where("false").write.parquet(f"{scratch}/out/blocks/batch=0/_temporary/0")  # no file that counts
    got = corpus.streaming_initial_ngram_counts(spark, scratch, result_dir=f"{scratch}/out")
    assert rows(got) == [("b c", 1), ("c r", 1)]


def test_late_events_by_utc_day(spark):
    late = datetime(2026, 1, 1, 23, 30, tzinfo=timezone.utc)
    data = [(1, late, late + timedelta(hours=2)), (1, late, late + timedelta(hours=2)), (2, late + timedelta(hours=1), late + timedelta(hours=1))]
    df = spark.createDataFrame(data, "event_id long, event_time timestamp, arrival_time timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            got = links.late_event_report(df).selectExpr("string(day)", "events", "late", "max_delay_seconds")
            assert rows(got) == [("2026-01-01", 1, 1, 7200), ("2026-01-02", 1, 0, 0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_source_named_only_by_unweighted_lines(spark, scratch, tmp_path):
    (tmp_path / "edges.txt").write_text("0 1\n2 3 4\n")
    got = edge_file_jobs.edge_folder_jobs(spark, str(tmp_path), scratch)
    assert rows(got, "id", "distance") == [(0, 0), (1, None), (2, None), (3, None)]
    assert rows(spark.read.text(f"{scratch}/paths")) == [("0\t0 nil",)]


def test_line_table_has_one_row_per_line(spark, scratch):
    for version in range(3):  # a later load revises line 1 and repeats line 2
        spark.createDataFrame([(1, 1, f"v{version}", NOON + timedelta(hours=version)), (1, 2, None, NOON)], LINES).write.mode(
            "append").parquet(f"{scratch}/corpus_lines.parquet")
        got = corpus.corpus_line_load(spark, scratch, f"{scratch}/table")
        assert sorted((r.line_no, r.text) for r in got.collect()) == [(1, f"v{version}"), (2, None)]
        latest = max(int(v[2:]) for v in list_dir(spark, f"{scratch}/table/lines"))
        assert spark.read.parquet(f"{scratch}/table/lines/v={latest}").count() == 2


def test_round_history_grows(spark, scratch):
    spark.createDataFrame([(0, 1, 1), (1, 2, 1)], "src long, dst long, weight long").write.parquet(f"{scratch}/road_edges.parquet")
    spark.createDataFrame([(-11, 3, 5)], "src long, dst long, weight long").write.parquet(f"{scratch}/valley_roads.parquet")
    for runs in (1, 2):
        got = road_jobs.shortest_path_rounds(spark, scratch, history=f"{scratch}/history")
        assert rows(got, "source", "rounds", "reached") == [(-11, 2, 2), (0, 3, 3)]
        assert spark.read.parquet(f"{scratch}/history").count() == 2 * runs
    assert rows(road_jobs.valley_searches(spark, scratch)) == [(-11, -11, 0), (-11, 3, 5)]


def test_search_folds_merges_and_resumes(spark, monkeypatch):
    from inkgraph.operators import change_log
    monkeypatch.setattr(change_log, "FEW", 6)
    monkeypatch.setattr(change_log, "FOLDERS", 2)
    e = spark.createDataFrame([(i, i + 1, 1) for i in range(9)] + [(0, i, 3 * i) for i in range(2, 10)], "src long, dst long, weight long")
    want = [(0, 0, 0, None)] + [(i, i, i, i - 1) for i in range(1, 10)]
    run, res = new_run_dir(spark, "t"), None
    while res is None:  # stops after every round
        res = shortest_paths(e, 0, run, two_hop=False, resume=True, stop_after=1)
    assert rows(res.paths()) == want
    assert rows(shortest_paths(e.limit(0), 0, run, resume=True).paths()) == want  # finished: the edges aren't read again
    for other in ({"iterations": 2}, {"weighted": False}):
        with pytest.raises(ValueError):
            shortest_paths(e, 0, run, resume=True, **other)
    kept = search_paths(e.withColumnRenamed("weight", "cost"), spark.createDataFrame([(0,)], "id long"), new_run_dir(spark, "t"), keep_rounds=True)
    assert rows(kept.history.where("id = 5"), "updated", "distance") == [(1, 15), (2, 13), (3, 11), (4, 9), (5, 5)]
