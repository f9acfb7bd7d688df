"""Restarts with other settings, tables stored as folders, and events out of order."""

import random
from datetime import datetime, timedelta

import pytest

from inkgraph.operators.components import weak_components
from inkgraph.streaming import corpus, links
from inkgraph.streaming.common import parquet_stream
from tests.conftest import rows


def test_components_of_paths_and_trees(spark):
    edges, base = [(2, 3), (3, 4), (4, 5), (5, 1)], 10
    want = dict.fromkeys(range(1, 6), 1)
    rng = random.Random(3)
    for _ in range(20):
        ids = list(range(base, base + rng.randint(2, 25)))
        want |= dict.fromkeys(ids, base)
        base += len(ids)
        rng.shuffle(ids)
        edges += [(ids[i], ids[rng.randint(max(0, i - 2), i - 1)]) for i in range(1, len(ids))]
    assert rows(weak_components(spark.createDataFrame(edges, "src long, dst long"))) == sorted(want.items())


def test_streams_read_folders_of_part_files(spark, scratch):
    t = datetime(2026, 1, 1)
    data = [(1, i, f"word{i} is here", t) for i in range(20)]
    df = spark.createDataFrame(data, "doc_id long, line_no long, text string, ingested_at timestamp")
    df.repartition(4).write.parquet(f"{scratch}/parts/corpus_lines.parquet")
    assert rows(corpus.streaming_word_lengths(spark, f"{scratch}/parts")) == [(2, 20), (4, 20), (5, 10), (6, 10)]


def test_hourly_changes_do_not_depend_on_order(spark, scratch):
    t, rng = datetime(2026, 1, 1), random.Random(4)
    data = [(i, i, i + 1, rng.choice(["add", "remove"]), t + timedelta(minutes=17 * i)) for i in range(60)]
    data = [(*r, r[4] + timedelta(minutes=90 if r[0] % 7 == 0 else 2)) for r in data]
    want = {}
    for i, _, _, op, at, _ in data:
        if i % 7:
            hour = want.setdefault(at.replace(minute=0), [0, 0])
            hour[op == "remove"] += 1
    data += data[:9]
    rng.shuffle(data)
    schema = "event_id long, src long, dst long, op string, event_time timestamp, arrival_time timestamp"
    for part in range(3):
        spark.createDataFrame(data[part::3], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/events")
    for _ in range(2):  # the second run is a restart with nothing new
        links.hourly_change_counts(parquet_stream(spark, f"{scratch}/events", schema, max_files_per_trigger=1),
                                   f"{scratch}/hours", f"{scratch}/check")
    got = links.read_latest(spark, f"{scratch}/hours", "window_start timestamp, adds bigint, removes bigint")
    assert rows(got, "window_start", "adds", "removes") == sorted((h, *n) for h, n in want.items())
