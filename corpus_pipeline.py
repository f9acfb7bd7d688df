"""From raw documents to token ids, in stages that each write a Parquet table for the next.

    rules     documents that a quality rule rejects go
    lines     lines that three or more documents share stay in one of them
    copies    of each group of near-duplicate documents, one stays
    mixture   sources are repeated or cut to their target weights
    tokens    texts become token ids

All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkgraph.llm import bpe, jobs, lines, mixing, quality, simhash
from inkgraph.runtime import saved
from inkgraph.sources.tables import read_table


#: Documents sent to Python at a time. Spark's default of 10,000 takes hundreds of MB a task where texts are long.
BATCH_ROWS = 1000


def _short_batches(spark: SparkSession) -> None:
    """Have this session send at most ``BATCH_ROWS`` rows to Python at a time."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, BATCH_ROWS)


def rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    _short_batches(spark)
    return quality.keep_good_documents(docs)


def shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    _short_batches(spark)
    return lines.drop_repeated_lines(docs)


def copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    _short_batches(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, most_bits=3)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    _short_batches(spark)
    return bpe.encode_documents(docs, jobs.rank_file(), remembered=60_000)


STAGES = [("rules", rules), ("lines", shared_lines), ("copies", copies), ("mixture", mixture), ("tokens", tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"stage_{name}")
    return docs
