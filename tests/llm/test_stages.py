"""Stages that hand documents on, with odd rows and columns, and the whole pipeline. All texts are made up for the tests."""

import os
import random

import corpus_pipeline
from inkgraph.llm import bpe, jobs, lines, mixing, quality, simhash
from tests.conftest import rows

SHARED = "This line stands in several documents"


def texts(n=24, words=70):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8)))
    return [f"{SHARED if i < 4 else word()}\n{' '.join(word() for _ in range(words))}" for i in range(n)]


def documents(spark, clashing=True):
    """Unlike documents, a copy of one, and rows without text or id."""
    made = texts()
    data = [(i, t, "ab"[i % 2]) for i, t in enumerate(made)] + [(90, made[9], "a"), (91, None, "b"), (None, made[5][::-1], None)]
    df = spark.createDataFrame(data, "doc_id long, text string, source string")
    return df.selectExpr("*", *[f"doc_id AS `{c}`" for c in ("_lines", "_hash", "_size", "_id", "_n", "_row", "n", "a.b")]) if clashing else df


def test_stages_carry_clashing_columns(spark):
    docs = documents(spark)
    stages = [quality.keep_good_documents, lines.drop_repeated_lines, lambda d: simhash.drop_near_duplicates(d, 3, 3), mixing.mix_documents]
    for stage in stages:
        done = stage(docs)
        assert done.columns == docs.columns
        got = done.collect()
        assert len(got) > 20 and all(value == r[0] for r in got for value in r[3:])


def test_lines_and_copies_that_go(spark):
    docs = documents(spark, clashing=False)
    kept = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()}
    assert [i for i, t in kept.items() if t and SHARED in t] == [3] and kept[91] is None and len(kept) == 27
    first = rows(simhash.drop_near_duplicates(docs.where("doc_id is not null"), 3, 3), "doc_id")
    assert first == [(i,) for i in [*range(24), 91]]
    good = {r.doc_id for r in quality.keep_good_documents(docs).collect()}
    assert 91 not in good and None in good


def test_encoding_of_odd_rows(spark):
    got = bpe.encode_documents(spark.createDataFrame([(1, None), (None, "cats"), (2, ""), (2, "")], "doc_id long, text string"), jobs.rank_file())
    assert sorted((r.doc_id or 0, r.n_tokens) for r in got.collect()) == [(0, 1), (1, 0), (2, 0), (2, 0)]


def test_pipeline(spark, scratch):
    documents(spark, clashing=False).where("doc_id is not null").write.parquet(os.path.join(scratch, "documents.parquet"))
    done = corpus_pipeline.run(spark, scratch)
    assert done.columns == ["doc_id", "n_tokens", "ids"]
    got = {r.doc_id for r in done.collect()}
    assert got <= set(range(24)) and len(got) > 12  # the copy and the empty text went
