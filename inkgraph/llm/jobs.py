"""Jobs over a folder of tables that prepare training data: each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkgraph.llm import alignment, bpe, embeddings, lines, mixing, pages, passages, quality, search, sharding, simhash
from inkgraph.sources.tables import read_table

RANK_FILE, BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a file in ``folder``, which defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def rank_file(folder: str | None = None) -> str:
    """The byte-level vocabulary."""
    return tokenizer_file(RANK_FILE, folder)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document, and whether the rules keep it."""
    return quality.quality_report(read_table(spark, tables_dir, "documents"))


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return embeddings.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without lines that three or more documents share."""
    return lines.line_report(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without 50-word passages of earlier documents."""
    return passages.passage_report(read_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Every document's shard and place, by its id alone."""
    return sharding.shard_documents(read_table(spark, tables_dir, "documents"), shards).withColumn("law", F.lit("key"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints are linked by three or fewer differing bits."""
    return simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.token_report(read_table(spark, tables_dir, "documents"), rank_file(tokenizer_dir))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return pages.extract_main_text(read_table(spark, tables_dir, "pages"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix to target weights takes."""
    return mixing.mixed_amounts(read_table(spark, tables_dir, "documents"))


def vector_neighbours(spark: SparkSession, tables_dir: str, every: int = 20) -> DataFrame:
    """The 20 best matches of every vector whose id is divisible by ``every``, among all others."""
    return search.nearest_vectors(read_table(spark, tables_dir, "embeddings"), every)


def tokenizer_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level tokenizer and one of word pieces line up in every document."""
    return alignment.alignment_report(read_table(spark, tables_dir, "documents"), tokenizer_file(BYTE_TOKENIZER, tokenizer_dir),
                                      tokenizer_file(PIECE_TOKENIZER, tokenizer_dir))
