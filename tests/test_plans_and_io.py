"""Partition independence, plan shape, file reading and published outputs."""

from datetime import datetime

import pytest

from inkgraph.operators import text as ops
from inkgraph.plans import edge_file_jobs, text_jobs
from inkgraph.sources.corpus import read_text_lines
from tests.conftest import rows

F5 = [(1, 2, 7), (1, 3, 20), (2, 3, 3), (3, 1, 5), (4, 1, 9), (5, 6, 10)]


def test_text_answers_do_not_depend_on_shuffle_partitions(spark):
    df = spark.createDataFrame([(1, i, f"w{i} x y Z") for i in range(1, 40)] + [(2, 1, "a b c")],
                               "doc_id long, line_no long, text string")
    want = rows(ops.initial_ngram_counts(df, 3))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for p in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", p)
            assert rows(ops.initial_ngram_counts(df, 3, block_size=4)) == want
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_plans_stay_in_the_jvm(spark):
    df = spark.createDataFrame([(1, 1, "a b"), (1, 2, "c")], "doc_id long, line_no long, text string")
    for q in (ops.initial_ngram_counts(df, 3), ops.whitespace_tokens(df), ops.word_length_counts(df)):
        plan = q._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan
        for line in plan.splitlines():
            if "Window [" in line:
                assert "windowspecdefinition(doc_id" in line


def test_split_files_keep_exact_line_numbers(spark, scratch):
    path = f"{scratch}/big.txt"
    text = [f"line {i} " + "x" * (i % 7) for i in range(1, 301)]
    with open(path, "w") as f:
        f.write("\n".join(text) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
        got = rows(read_text_lines(spark, path), "line_no", "text")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [(i, t) for i, t in enumerate(text, start=1)]


def test_text_files_are_read_once(spark, tmp_path):
    for i in range(3):
        (tmp_path / f"{i}.txt").write_text(f"file {i}\n\nend")
    lines = read_text_lines(spark, str(tmp_path))
    for i in range(3):
        (tmp_path / f"{i}.txt").unlink()
    assert rows(lines, "line_no", "text") == [(1, f"file {i}") for i in range(3)] + [(2, "")] * 3 + [(3, "end")] * 3


def write_tables(spark, folder):
    t = datetime(2026, 1, 1)
    spark.createDataFrame(
        [(1, 1, "The quick brown fox jumps", t), (1, 2, "over the lazy dogs.", t)],
        "doc_id long, line_no long, text string, ingested_at timestamp",
    ).write.parquet(f"{folder}/corpus_lines.parquet")
    spark.createDataFrame([("f", i, f"{a} {b} {c}") for i, (a, b, c) in enumerate(F5, start=1)],
                          "file string, line_no long, line string").write.parquet(f"{folder}/edge_lines.parquet")


def test_published_jobs_write_lines(spark, scratch):
    write_tables(spark, f"{scratch}/tables")
    out = f"{scratch}/out"
    got = rows(text_jobs.word_length_job(spark, f"{scratch}/tables", output=out))
    assert got == [(3, 3), (4, 2), (5, 4)]
    assert sorted(spark.read.text(out).collect()) == sorted(spark.createDataFrame(
        [("3\t3",), ("4\t2",), ("5\t4",)], "value string").collect())
    with pytest.raises(Exception):
        text_jobs.word_length_job(spark, f"{scratch}/tables", output=out)
    text_jobs.word_length_job(spark, f"{scratch}/tables", output=out, mode="overwrite")
    freq = dict(rows(text_jobs.initial_ngram_frequency_job(spark, f"{scratch}/tables", theta=0.0,
                                                            output=f"{scratch}/freq")))
    assert freq["T q"] == 1.0

    res = edge_file_jobs.shortest_path_job(spark, f"{scratch}/tables", source=1, output=f"{scratch}/paths")
    assert rows(res) == [(1, 0, None), (2, 7, 1), (3, 10, 2)]
    lines = sorted(r[0] for r in spark.read.text(f"{scratch}/paths").collect())
    assert lines == ["1\t0 nil", "2\t7 1", "3\t10 2"]
