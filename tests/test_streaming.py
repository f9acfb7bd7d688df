"""Streaming jobs fed several files in shuffled order, with a restart, against batch answers."""

import os
import random
from datetime import datetime, timedelta

from inkgraph.operators import text as ops
from inkgraph.sources.corpus import current_lines
from inkgraph.streaming import corpus as cs
from inkgraph.streaming import links as ls
from inkgraph.streaming.common import parquet_stream
from tests.conftest import rows

LINE_SCHEMA = "doc_id long, line_no long, text string, ingested_at timestamp"


def corpus_rows():
    base = datetime(2026, 1, 1)
    rnd = random.Random(3)
    words = ["alpha", "Beta", "gamma.", "dogs.", "x", "don't", "Étion", "a\U0001F600"]
    out = []
    for doc in (1, 2, 3):
        for ln in range(1, 9):
            text = " ".join(rnd.choice(words) for _ in range(rnd.randrange(0, 5))) if ln != 4 else None
            out.append((doc, ln, text, base + timedelta(minutes=ln)))
    out.append((1, 3, "revised Line here", base + timedelta(days=3)))   # a revision arriving late
    out.append((1, 3, "stale version", base + timedelta(days=2)))       # an older revision arriving later
    out.append((2, 5, out[12][2], out[12][3]))                          # an exact copy
    out.append((1, 100, "late tail words", base + timedelta(days=9)))  # a line far beyond the others
    return out


def write_files(spark, folder, data, schema, parts):
    rnd = random.Random(11)
    data = list(data)
    rnd.shuffle(data)
    size = max(1, len(data) // parts)
    for i in range(0, len(data), size):
        spark.createDataFrame(data[i:i + size], schema).coalesce(1).write.parquet(f"{folder}/part-{i:05d}")


def stream_of(spark, folder, schema):
    import glob
    import os
    import shutil
    flat = f"{folder}-flat"
    os.makedirs(flat, exist_ok=True)
    for i, f in enumerate(sorted(glob.glob(f"{folder}/part-*/*.parquet"))):
        shutil.copy(f, f"{flat}/{i:05d}.parquet")
    return flat


def test_word_lengths_and_bigrams_with_restart(spark, scratch):
    data = corpus_rows()
    write_files(spark, f"{scratch}/in", data, LINE_SCHEMA, 6)
    flat = stream_of(spark, f"{scratch}/in", LINE_SCHEMA)
    schema = spark.createDataFrame([], LINE_SCHEMA).schema
    batch = current_lines(spark.createDataFrame(data, LINE_SCHEMA))
    want_len = rows(ops.word_length_counts(batch))
    want_big = rows(ops.initial_ngram_counts(batch, 2))

    for attempt in range(2):  # the second run restarts from the checkpoint and must not double count
        s = parquet_stream(spark, flat, schema, max_files_per_trigger=1)
        cs.stream_word_lengths(s, f"{scratch}/wl", f"{scratch}/wl_ck")
        s = parquet_stream(spark, flat, schema, max_files_per_trigger=1)
        cs.stream_initial_bigrams(s, f"{scratch}/bg", f"{scratch}/bg_ck", block_size=2)
    got_len = rows(ls.read_latest(spark, f"{scratch}/wl", "word_length int, cnt bigint"))
    got_big = rows(ls.read_latest(spark, f"{scratch}/bg/counts", "ngram string, cnt bigint"))
    assert got_len == want_len
    assert got_big == want_big

    s = parquet_stream(spark, flat, schema, max_files_per_trigger=2)
    loaded = cs.load_current_lines(s, f"{scratch}/cur", f"{scratch}/cur_ck")
    assert rows(loaded, "doc_id", "line_no", "text") == rows(batch, "doc_id", "line_no", "text")


def test_revisions_find_their_line_in_joined_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(cs, "STATE_FOLDERS", 2)
    texts = ["one three", "four", None, "seven eleven", "stale"]
    at = [datetime(2026, 1, day) for day in (1, 2, 3, 5, 4)]
    for i, (text, when) in enumerate(zip(texts, at)):
        data = [(1, 1, text, when), (2, i, "ab", when)]
        spark.createDataFrame(data, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    stream = parquet_stream(spark, f"{scratch}/in", spark.createDataFrame([], LINE_SCHEMA).schema, max_files_per_trigger=1)
    cs.stream_word_lengths(stream, f"{scratch}/out", f"{scratch}/checkpoint")
    assert rows(ls.read_latest(spark, f"{scratch}/out", "word_length int, cnt bigint")) == [(2, 5), (5, 1), (6, 1)]
    assert any(name.startswith("whole=") for name in os.listdir(f"{scratch}/out/lines"))


EVENT_SCHEMA = "event_id long, src long, dst long, op string, event_time timestamp, arrival_time timestamp"


def test_link_changes(spark, scratch):
    t0 = datetime(2026, 1, 1)
    ev = [
        (1, 1, 2, "add", t0, t0 + timedelta(minutes=1)),
        (2, 1, 2, " Remove ", t0 + timedelta(minutes=30), t0 + timedelta(minutes=31)),
        (2, 1, 2, " Remove ", t0 + timedelta(minutes=30), t0 + timedelta(minutes=31)),  # redelivered copy
        (3, 2, 3, "ADD", t0 + timedelta(hours=1, minutes=5), t0 + timedelta(hours=1, minutes=6)),
        (4, 2, 3, "remove", t0 + timedelta(minutes=10), t0 + timedelta(days=2)),  # very late, older
        (5, 3, 4, "rename", t0 + timedelta(hours=2), t0 + timedelta(hours=2)),
        (6, 5, 6, "remove", t0 + timedelta(hours=2), t0 + timedelta(hours=2, minutes=1)),
        (7, 5, 6, "add", t0 + timedelta(hours=2), t0 + timedelta(hours=2, minutes=2)),  # tie: larger id wins
    ]
    snapshot = spark.createDataFrame([(1, 2), (3, 4), (5, 6), (8, 9), (8, 9)], "src long, dst long")
    events = spark.createDataFrame(ev, EVENT_SCHEMA)
    want = [(2, 3), (3, 4), (5, 6), (8, 9)]
    assert rows(ls.current_links(snapshot, events)) == want

    ev_sorted = sorted(ev, key=lambda r: r[5])
    folder = f"{scratch}/ev"
    for i, r in enumerate(ev_sorted):
        spark.createDataFrame([r], EVENT_SCHEMA).coalesce(1).write.parquet(f"{folder}/part-{i:05d}")
    flat = stream_of(spark, folder, EVENT_SCHEMA)
    schema = events.schema
    got = ls.merge_link_events(spark, snapshot, parquet_stream(spark, flat, schema, max_files_per_trigger=2),
                               f"{scratch}/merge", f"{scratch}/merge_ck")
    assert rows(got) == want

    for _ in range(2):
        ls.hourly_change_counts(parquet_stream(spark, flat, schema, max_files_per_trigger=1), f"{scratch}/hourly",
                                f"{scratch}/hourly_ck")
    hourly = rows(ls.read_latest(spark, f"{scratch}/hourly", "window_start timestamp, adds bigint, removes bigint"))
    assert hourly == [(t0, 1, 1), (t0 + timedelta(hours=1), 1, 0), (t0 + timedelta(hours=2), 1, 1)]
