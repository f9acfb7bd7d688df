"""Quality rules as a short-circuit cascade.

All documents get their base measures. Those that pass the base limits meet
further rules, which stop at the first that rejects. As the verdict does not
depend on the order of the rules, each rule's cost and its share of rejections
are measured on a sample, and the rules run in order of rejections per second.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
#: Documents, on average, whose rules are timed to choose the order.
SAMPLE_ROWS = 2000

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
MEASURE_NAMES = [part.split()[0] for part in MEASURES.split(", ")]


class Measured:
    """A text with its base measures; what only some rules need is computed when first asked for."""

    def __init__(self, raw: bytes | None):
        raw = raw or b""
        self.byte_words = words = raw.split()  # splits at space, tab, \\n, \\v, \\f and \\r alone
        self.n_words = len(words)
        self.word_chars = len(b"".join(words).decode("utf-8", "replace"))
        self.n_symbols = sum(raw.count(s) for s in SYMBOLS)
        lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
        self.n_lines, self.n_dup_lines = len(lines), len(lines) - len(set(lines))
        self.n_repeat_words = self._repeated_words()

    def _repeated_words(self) -> int:
        """Words inside 3-word windows that the text holds twice or more, the first time included."""
        w = self.byte_words
        windows = list(zip(w, w[1:], w[2:]))
        counts = Counter(windows)
        if len(counts) == len(windows):
            return 0
        covered, upto = 0, 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                covered += i + 3 - max(upto, i)
                upto = i + 3
        return covered

    @cached_property
    def words(self) -> list[str]:
        return b" ".join(self.byte_words).decode("utf-8", "replace").split(" ") if self.byte_words else []

    @property
    def base_failed(self) -> bool:
        """Too short, or more than half of the words in repeated phrases."""
        return self.n_words < 50 or 100 * self.n_repeat_words > 50 * self.n_words

    def measures(self) -> tuple[int, ...]:
        return tuple(getattr(self, name) for name in MEASURE_NAMES)


def odd_word_length(d: Measured) -> bool:
    """Words of natural text have three to ten letters on average."""
    return not 3 * d.n_words <= d.word_chars <= 10 * d.n_words


def many_symbols(d: Measured) -> bool:
    """More than one markup or currency symbol for ten words."""
    return 10 * d.n_symbols > d.n_words


def many_repeated_lines(d: Measured) -> bool:
    return 2 * d.n_dup_lines > d.n_lines


def few_letters(d: Measured) -> bool:
    """Less than four words in five hold a letter: tables, number columns, separators."""
    bare = sum(1 for w in d.words if not (w[0].isalpha() or any(map(str.isalpha, w))))
    return 5 * bare > d.n_words


def shouting(d: Measured) -> bool:
    """More than half of the words are in capitals."""
    return 2 * sum(map(str.isupper, d.words)) > d.n_words


RULES: tuple[Callable[[Measured], bool], ...] = (
    odd_word_length, many_symbols, many_repeated_lines, few_letters, shouting)


def _timed(batches: Iterator[pa.RecordBatch], rules) -> Iterator[pa.RecordBatch]:
    """Per batch and rule: seconds spent, and texts rejected."""
    for batch in batches:
        docs = [d for d in map(Measured, batch.column(0).to_pylist()) if not d.base_failed]
        rows = []
        for i, rule in enumerate(rules):
            for d in docs:
                d.__dict__.pop("words", None)  # each rule pays for what it needs
            began = time.thread_time()
            rejected = sum(map(rule, docs))
            rows.append({"rule": i, "seconds": time.thread_time() - began, "rejected": rejected})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("rule", pa.int32()), ("seconds", pa.float64()), ("rejected", pa.int64())]))


def cheapest_first(docs: DataFrame, rules=RULES, text: str = "text", sample_rows: int = SAMPLE_ROWS, seed: int = 42) -> list:
    """The rules in order of rejections per second, as measured on about ``sample_rows`` documents."""
    rows = docs.count()
    if not rows:
        return list(rules)
    sample = docs.select(F.col(text).cast("binary")).sample(min(1.0, sample_rows / rows), seed)
    seen = sample.mapInArrow(lambda b: _timed(b, rules), "rule int, seconds double, rejected long").groupBy("rule").agg(
        F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect()
    gain = {r["rule"]: r["rejected"] / max(r["seconds"], 1e-9) for r in seen}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -gain.get(i, 0.0))]


def quality(text: Column, rules) -> Column:
    """A struct of the base measures, ``base_failed`` and ``kept``. A null text counts as empty."""
    kinds = pa.struct([(name, pa.int64()) for name in MEASURE_NAMES] + [("base_failed", pa.bool_()), ("kept", pa.bool_())])

    def judge(raw: pa.Array) -> pa.Array:
        rows = []
        for value in raw:
            d = Measured(value.as_py())
            failed = d.base_failed
            rows.append((*d.measures(), failed, not failed and not any(rule(d) for rule in rules)))
        columns = list(zip(*rows)) or [()] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kinds)], fields=list(kinds))

    return F.arrow_udf(judge, f"struct<{MEASURES.replace(' long', ':long')},base_failed:boolean,kept:boolean>")(text.cast("binary"))


def quality_report(docs: DataFrame, rules=RULES) -> DataFrame:
    """One row per document: ``doc_id``, the base measures, ``base_failed`` and ``kept``.

    Null and empty texts fail for want of words. Repeated rows each get a row; other columns are left out.
    """
    judged = docs.select("doc_id", quality(F.col("text"), cheapest_first(docs, rules)).alias("q"))
    return judged.select("doc_id", *[f"q.{c}" for c in (*MEASURE_NAMES, "base_failed", "kept")])


def keep_good_documents(docs: DataFrame, rules=RULES) -> DataFrame:
    """The documents that no rule rejects, with all their columns.

    A null text has no words, so it is rejected. Rows without an id and repeated rows are judged like any other.
    """
    return docs.where(quality(F.col("text"), cheapest_first(docs, rules))["kept"])
