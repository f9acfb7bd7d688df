"""Raw edge-list lines: parsing, validation and quarantine.

A line splits into fields at runs of space, tab, carriage return and form
feed. An integer field is an optional ``+`` or ``-`` and ASCII digits, within
the signed 64-bit range. A *weighted* line has at least three fields whose
first three are integers ``(src, dst, weight)``; a *plain* line has at least
two whose first two are integers ``(src, dst)``, so weighted files load as
plain ones too. Later fields are ignored. Lines without fields are skipped;
every other line that does not parse is kept in a quarantine with a reason:
``too_few_fields``, ``not_integer`` or ``out_of_range``.

Input is ``(file, line_no, line)``: the ``edge_lines`` table, or text files
read by :func:`read_edge_files`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkgraph.sources.corpus import read_text_lines

# Characters that separate fields: space, tab, CR, FF.
FIELD_PATTERN = "[^ \\t\\r\\f]+"
# A whole field that is an optional sign followed by ASCII digits.
INTEGER_PATTERN = "\\A[+-]?[0-9]+\\z"


def _field(i: int):
    return F.get(F.col("_f"), i)


def classify(lines: DataFrame, arity: int) -> DataFrame:
    """Add parsed fields and a rejection ``reason`` (null when the line parses).

    ``arity`` is 3 for weighted lines and 2 for plain lines. Lines without any
    field are dropped.
    """
    x = lines.withColumn("_f", F.regexp_extract_all(F.coalesce(F.col("line"), F.lit("")), F.lit(FIELD_PATTERN), 0))
    x = x.where(F.size("_f") > 0)
    fields = [_field(i) for i in range(arity)]
    is_int = [f.rlike(INTEGER_PATTERN) for f in fields]
    values = [f.try_cast("bigint") for f in fields]
    all_int = is_int[0]
    for c in is_int[1:]:
        all_int = all_int & c
    in_range = values[0].isNotNull()
    for v in values[1:]:
        in_range = in_range & v.isNotNull()
    reason = (
        F.when(F.size("_f") < arity, F.lit("too_few_fields"))
        .when(~F.coalesce(all_int, F.lit(False)), F.lit("not_integer"))
        .when(~in_range, F.lit("out_of_range"))
    )
    names = ["src", "dst", "weight"][:arity]
    return x.select(*lines.columns, *[values[i].alias(names[i]) for i in range(arity)], reason.alias("reason"))


def weighted_edges(lines: DataFrame) -> DataFrame:
    """Weighted lines as ``(file, line_no, src, dst, weight)``."""
    c = classify(lines, 3)
    return c.where(F.col("reason").isNull()).select("file", "line_no", "src", "dst", "weight")


def plain_edges(lines: DataFrame) -> DataFrame:
    """Plain lines as ``(file, line_no, src, dst)``."""
    c = classify(lines, 2)
    return c.where(F.col("reason").isNull()).select("file", "line_no", "src", "dst")


def quarantine(lines: DataFrame, weighted: bool = True) -> DataFrame:
    """Rejected non-blank lines with their reason: ``(file, line_no, line, reason)``."""
    c = classify(lines, 3 if weighted else 2)
    return c.where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")


def read_edge_files(spark: SparkSession, path: str) -> DataFrame:
    """Read edge-list text files as ``(file, line_no, line)`` with 1-based line numbers."""
    return read_text_lines(spark, path).select(F.col("path").alias("file"), "line_no", F.col("text").alias("line"))
