"""Text operators on small hand-built corpora, including odd rows."""

import pytest
from pyspark.sql import functions as F

from inkgraph.operators import text as ops
from inkgraph.sources.corpus import current_lines, documents
from tests.conftest import rows

LINES = "doc_id long, line_no long, text string"


def lines_df(spark, data):
    return spark.createDataFrame(data, LINES)


def docs_as_lines(spark, *texts):
    """Each text becomes one document; its lines are split on line feeds."""
    data = []
    for d, t in enumerate(texts, start=1):
        if t is None:
            data.append((d, 1, None))
            continue
        for i, ln in enumerate(t.split("\n"), start=1):
            data.append((d, i, ln))
    return lines_df(spark, data)


def test_word_lengths_keep_punctuation(spark):
    df = docs_as_lines(spark, "The quick brown fox jumps\nover the lazy dogs.")
    assert rows(ops.word_length_counts(df)) == [(3, 3), (4, 2), (5, 4)]
    assert rows(ops.word_length_counts(df, "alpha")) == [(3, 3), (4, 3), (5, 3)]


def test_separators_and_utf16(spark):
    df = docs_as_lines(spark, "a\x0bb c\xa0d e\ff", "a\U0001F600 \xe9")
    assert rows(ops.word_length_counts(df)) == [(1, 3), (3, 3)]


def test_bigrams_cross_lines(spark):
    df = docs_as_lines(spark, "‘The quick brown fox jumps\nover the lazy dogs.")
    got = rows(ops.initial_ngram_counts(df, 2))
    assert got == sorted((g, 1) for g in ["T q", "q b", "b f", "f j", "j o", "o t", "t l", "l d"])


def test_frequencies_published_sample(spark):
    df = docs_as_lines(
        spark,
        "the quick brown fox jumps over the lazy dogs.\n"
        "the Quick Brown fox jumps Over the Lazy dogs.\n"
        "the Quick Brown fox Jumps Over the Lazy ‘‘dogs’’",
    )
    got = dict(rows(ops.initial_ngram_frequencies(df, 2, 0.6)))
    assert set(got) == {"f j", "q b", "b f", "o t", "l d", "d t", "Q B", "B f", "O t", "L d", "J O"}
    assert got["f j"] == pytest.approx(2 / 3)
    assert all(v == 1.0 for k, v in got.items() if k != "f j")


@pytest.mark.parametrize("block_size", [1, 2, 65536])
def test_edge_cases_any_block_size(spark, block_size):
    df = docs_as_lines(spark, "don't Étion x2y")
    assert rows(ops.initial_ngram_occurrences(df, 2, block_size=block_size).groupBy("ngram").count()) == [
        ("d t", 1), ("t t", 1), ("t x", 1), ("x y", 1)]
    df = docs_as_lines(spark, "a\n\nb\n42\nc d")
    assert rows(ops.initial_ngram_occurrences(df, 3, block_size=block_size), "ngram") == [("a b c",), ("b c d",)]
    df = docs_as_lines(spark, "a b", "c d")
    assert rows(ops.initial_ngram_occurrences(df, 2, block_size=block_size), "ngram") == [("a b",), ("c d",)]
    df = docs_as_lines(spark, "a b", "", None)
    assert ops.initial_ngram_occurrences(df, 3, block_size=block_size).count() == 0


def test_unigrams_have_no_trailing_space(spark):
    df = docs_as_lines(spark, "a A a")
    assert rows(ops.initial_ngram_counts(df, 1)) == [("A", 1), ("a", 2)]
    with pytest.raises(ValueError):
        ops.initial_ngram_counts(df, 0)


def test_share_uses_first_initial_total(spark):
    df = docs_as_lines(spark, "a b c a b d a x y")
    got = dict(rows(ops.initial_ngram_frequencies(df, 3, 0.0)))
    assert got == pytest.approx({"a b c": 1 / 3, "a b d": 1 / 3, "a x y": 1 / 3, "b c a": 0.5, "b d a": 0.5,
                                 "c a b": 1.0, "d a x": 1.0})
    df = docs_as_lines(spark, "a b a c a")
    got = dict(rows(ops.initial_ngram_frequencies(df, 2, 0.5)))
    assert got == pytest.approx({"a b": 0.5, "a c": 0.5, "b a": 1.0, "c a": 1.0})


def brute_positions(texts, pattern):
    import re
    out = []
    for d, t in enumerate(texts, start=1):
        words = []
        for ln in (t or "").split("\n"):
            words.extend(re.findall(pattern, ln))
        out.extend((d, i, w) for i, w in enumerate(words))
    return sorted(out)


@pytest.mark.parametrize("block_size", [1, 3, 65536])
def test_positions_match_brute_force(spark, block_size):
    texts = ["one two\n\nthree  four five\nsix", "x\ny z\n\n\nw", "", "solo"]
    df = docs_as_lines(spark, *texts)
    got = rows(ops.whitespace_tokens(df, block_size=block_size), "doc_id", "pos", "token")
    assert got == brute_positions(texts, r"[^ \t\n\r\f]+")
    got = rows(ops.word_initials(df, block_size=block_size), "doc_id", "pos", "word")
    assert got == brute_positions(texts, r"[A-Za-z]+")


def test_trigram_positions_match_brute_force(spark):
    import re
    texts = ["a b\nc\n\nd e f g\nh", "p q r", "m\nn"]
    df = docs_as_lines(spark, *texts)
    expected = []
    for d, t in enumerate(texts, start=1):
        ini = [w[0] for w in re.findall(r"[A-Za-z]+", t)]
        expected += [(d, i, " ".join(ini[i:i + 3])) for i in range(len(ini) - 2)]
    for b in (1, 2, 100):
        assert rows(ops.initial_ngram_occurrences(df, 3, with_pos=True, block_size=b)) == sorted(expected)


def test_current_lines_take_latest_revision(spark):
    from datetime import datetime
    t1, t2 = datetime(2026, 1, 1), datetime(2026, 1, 2)
    raw = spark.createDataFrame(
        [(1, 1, "old text", t1), (1, 1, "new words", t2), (1, 1, "new words", t2), (1, 2, None, t1),
         (2, 1, "a b", t1)],
        "doc_id long, line_no long, text string, ingested_at timestamp",
    )
    cur = current_lines(raw)
    assert rows(cur, "doc_id", "line_no", "text") == [(1, 1, "new words"), (1, 2, None), (2, 1, "a b")]
    files = spark.createDataFrame([(1, "/a", "News "), (3, "/c", None)], "doc_id long, path string, collection string")
    docs = rows(documents(cur, files), "doc_id", "text", "n_lines")
    assert docs == [(1, "new words\n", 2), (2, "a b", 1), (3, "", 0)]


def test_histogram_sums_to_token_count(spark):
    texts = ["alpha beta, gamma!\n  \n\tdelta", "x", None, "été l’année"]
    df = docs_as_lines(spark, *texts)
    total = ops.word_length_counts(df).agg(F.sum("cnt")).collect()[0][0]
    assert total == ops.whitespace_tokens(df).count()


def test_continuations_and_top(spark):
    df = docs_as_lines(spark, "a b a c a b A b")
    counts = ops.initial_ngram_counts(df, 2)
    cont = {r["first_initial"]: dict(r["next"]) for r in ops.continuations(counts).collect()}
    assert cont == {"a": {"b": 2, "c": 1}, "b": {"a": 1, "A": 1}, "c": {"a": 1}, "A": {"b": 1}}
    top = {r[0]: (r[1], r[2], r[3]) for r in ops.top_continuations(counts).collect()}
    assert top["a"] == ("b", 2, pytest.approx(2 / 3))
    assert top["b"] == ("A", 1, 0.5)
