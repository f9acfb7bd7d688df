"""Corpus readers: current lines, whole documents and raw text files.

A corpus is kept as lines ``(doc_id, line_no, text, ingested_at)``. A line may
be delivered more than once (exact copies) or revised (a later ``ingested_at``
replaces the earlier text). Every text job first reduces the raw rows to the
*current* lines: per ``(doc_id, line_no)`` the row with the latest
``ingested_at``. The reduction is an aggregation, so copies of one line are
combined on the map side before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkgraph.runtime import saved
from inkgraph.sources.tables import read_table


def current_lines(lines: DataFrame, doc_cols: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Latest version of every line: ``(*doc_cols, line_no, text, ingested_at)``.

    Rows equal in key and ``ingested_at`` are copies, so taking the maximum of
    ``(ingested_at, text)`` is deterministic. Null text is kept as null.
    """
    keys = [*doc_cols, "line_no"]
    latest = F.max(F.struct("ingested_at", "text")).alias("v")
    return lines.groupBy(*keys).agg(latest).select(*keys, "v.text", "v.ingested_at")


def read_current_lines(spark: SparkSession, tables_dir: str, text: Column | None = None) -> DataFrame:
    """Current lines of the ``corpus_lines`` table in ``tables_dir``.

    Give ``text`` if a job needs only something shorter than the text, such as its initials: it takes the
    text's place before lines are shuffled.
    """
    lines = read_table(spark, tables_dir, "corpus_lines")
    text = F.col("text") if text is None else text
    return current_lines(lines.select("doc_id", "line_no", text.alias("text"), "ingested_at"))


def normalized_collection(col: str = "collection"):
    """Collection name trimmed and lower-cased; null stays null."""
    return F.lower(F.trim(F.col(col)))


def documents(current: DataFrame, files: DataFrame) -> DataFrame:
    """One row per document: ``(doc_id, path, collection, text, n_lines)``.

    Documents are those with a file row or with at least one current line.
    ``text`` joins the current lines with line feeds in ``line_no`` order (a
    null line is empty) and is empty for a file without lines. A document is
    one output row, so its lines necessarily meet in one task; every other
    text job works on lines and never assembles documents.
    """
    per_doc = current.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("line_no", F.coalesce("text", F.lit("")).alias("t")))).alias("ls"),
        F.count("*").alias("n_lines"),
    )
    per_doc = per_doc.select(
        "doc_id", F.array_join(F.transform("ls", lambda x: x["t"]), "\n").alias("text"), "n_lines"
    )
    f = files.select("doc_id", "path", "collection")
    return f.join(per_doc, "doc_id", "full_outer").select(
        "doc_id",
        "path",
        "collection",
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as lines with file identity and exact 1-based line numbers.

    Returns ``(path, line_no, text)``. Large files are split across tasks;
    each split's lines are numbered locally and the splits' line counts are
    summed in file order, so numbering never needs one task per file.

    The files are read once and their lines saved, because many small files take far longer to open than to read.
    """
    raw = saved(spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("mid"),
        F.col("value").alias("text"),
    ), "text_lines")
    splits = raw.groupBy("path", "block").agg(F.count("*").alias("n"), F.min("mid").alias("first_mid"))
    w = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("path", "block", "first_mid", F.coalesce(F.sum("n").over(w), F.lit(0)).alias("before"))
    return raw.join(splits, ["path", "block"]).select(
        "path",
        (F.col("before") + F.col("mid") - F.col("first_mid") + 1).alias("line_no"),
        "text",
    )
