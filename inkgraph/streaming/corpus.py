"""Corpus lines arriving as a stream, in any order.

Three jobs keep results current while ``corpus_lines`` rows arrive:

* :func:`load_current_lines` upserts rows into a current-lines table (the
  latest ``ingested_at`` wins per ``(doc_id, line_no)``);
* :func:`stream_word_lengths` keeps the whitespace-token length histogram;
  a revision removes the old version's tokens and adds the new ones;
* :func:`stream_initial_bigrams` keeps initial bigram counts; a late line
  changes the bigrams that cross it.

The histogram job saves the token lengths of each line beside its result. The
bigram job holds the current version of each line in the stream's state store
through ``applyInPandasWithState``. Lines are keyed by
``(doc_id, line block)`` for bigrams, so a very long document is spread over
many state keys; bigrams inside a block are counted by the block's key, and
the bigrams joining consecutive non-empty blocks are recomputed per batch for
the documents whose blocks changed. Results are small tables written as a new
version per batch id.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from inkgraph.functions import text as tx
from inkgraph.runtime import new_run_dir, path_exists
from inkgraph.sources.corpus import current_lines
from inkgraph.streaming.common import committed_versions, latest_before, run_available, table_stream
from inkgraph.streaming.links import read_latest

STREAM_BLOCK_SIZE = 1024
#: Batches of line versions that are read one by one before they become one.
STATE_FOLDERS = 16
LINES = "doc_id bigint, line_no bigint, text string, ingested_at timestamp"
_INITIAL = re.compile(r"(?<![A-Za-z])[A-Za-z]")


def _with_micros(stream: DataFrame) -> DataFrame:
    return stream.select("doc_id", "line_no", "text", F.unix_micros("ingested_at").alias("at"))


# ------------------------------------------------------------ line upserts

def load_current_lines(stream: DataFrame, table_dir: str, checkpoint: str) -> DataFrame:
    """Upsert streamed lines into the current-lines table under ``table_dir``.

    Each micro-batch writes its latest row per line to ``parts/batch=<id>``. At the end of a load the parts that
    are new are merged into the table, which is written as the next version, ``lines/v=<id>``, with one row per
    line. A load that was stopped before that is merged by the next one. Loading the same rows again, in any
    order or batching, gives the same table.
    """
    spark = stream.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        current_lines(batch).write.mode("overwrite").parquet(f"{table_dir}/parts/batch={batch_id}")

    run_available(stream.writeStream.foreachBatch(write_batch), checkpoint)
    merged = committed_versions(spark, f"{table_dir}/lines")
    new = [b for b in committed_versions(spark, f"{table_dir}/parts", "batch=") if not merged or b > merged[-1]]
    if new:
        parts = spark.read.schema(LINES).parquet(*[f"{table_dir}/parts/batch={b}" for b in new])
        current_lines(read_current_table(spark, table_dir).unionByName(parts)).write.mode("overwrite").parquet(f"{table_dir}/lines/v={new[-1]}")
    return read_current_table(spark, table_dir)


def read_current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest version of the table that :func:`load_current_lines` keeps, with one row per line."""
    return read_latest(spark, f"{table_dir}/lines", LINES)


def corpus_line_load(spark: SparkSession, tables_dir: str, table_dir: str | None = None,
                     checkpoint: str | None = None) -> DataFrame:
    """Load ``corpus_lines`` into a current-lines table by streaming upsert."""
    run = table_dir or new_run_dir(spark, "corpus_line_load")
    stream = table_stream(spark, tables_dir, "corpus_lines")
    return load_current_lines(stream, run, checkpoint or f"{run}/_checkpoint")


# --------------------------------------------------------- shared versions

def _merge_counts(spark: SparkSession, result_dir: str, batch_id: int, deltas: DataFrame, key: str,
                  schema: str) -> None:
    """Add ``deltas(key, delta)`` to the latest result version and write version ``batch_id``."""
    prev = latest_before(spark, result_dir, batch_id)
    old = spark.read.parquet(f"{result_dir}/v={prev}") if prev is not None else spark.createDataFrame([], schema)
    d = deltas.groupBy(key).agg(F.sum("delta").alias("delta"))
    merged = old.join(d, key, "full_outer").select(
        key, (F.coalesce("cnt", F.lit(0)) + F.coalesce("delta", F.lit(0))).cast("bigint").alias("cnt")
    )
    merged.where(F.col("cnt") != 0).write.mode("overwrite").parquet(f"{result_dir}/v={batch_id}")


# ------------------------------------------------------ word-length stream

def _line_state(spark: SparkSession, state_dir: str, batch_id: int) -> DataFrame | None:
    """What is known of the lines before a batch, a row per version: ``(doc_id, line_no, ingested_at, lengths)``."""
    whole = [b for b in committed_versions(spark, state_dir, "whole=") if b < batch_id][-1:]
    new = [b for b in committed_versions(spark, state_dir, "batch=") if b < batch_id and b > (whole or [-1])[0]]
    folders = [f"{state_dir}/whole={b}" for b in whole] + [f"{state_dir}/batch={b}" for b in new]
    if not folders:
        return None
    known = spark.read.schema("doc_id bigint, line_no bigint, ingested_at timestamp, lengths array<int>").parquet(*folders)
    if len(new) >= STATE_FOLDERS:
        path = f"{state_dir}/whole={new[-1]}"
        _latest(known).write.mode("overwrite").parquet(path)
        known = spark.read.schema(known.schema).parquet(path)
    return known


def _latest(versions: DataFrame) -> DataFrame:
    return versions.groupBy("doc_id", "line_no").agg(F.max(F.struct("ingested_at", "lengths")).alias("v")).select("doc_id", "line_no", "v.*")


def stream_word_lengths(stream: DataFrame, result_dir: str, checkpoint: str) -> None:
    """Keep the token-length histogram ``(word_length, cnt)`` of the current lines.

    Each micro-batch saves the token lengths of its latest lines under ``lines``. Lines that an earlier batch had
    already are looked up there, so a revision takes off what its line counted before. A batch that is repeated
    after a stop writes the same again.
    """
    spark = stream.sparkSession
    state_dir = f"{result_dir}/lines"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        path = f"{state_dir}/batch={batch_id}"
        lengths = F.transform(tx.whitespace_tokens("text"), lambda t: tx.utf16_length(t).cast("int"))
        current_lines(batch).select("doc_id", "line_no", "ingested_at", lengths.alias("lengths")).write.mode("overwrite").parquet(path)
        now = spark.read.schema("doc_id bigint, line_no bigint, ingested_at timestamp, lengths array<int>").parquet(path)
        known = _line_state(spark, state_dir, batch_id)
        if known is None:
            changes = now.select(F.explode("lengths").alias("word_length"), F.lit(1).alias("delta"))
        else:
            before = _latest(known.join(now.select("doc_id", "line_no"), ["doc_id", "line_no"], "left_semi")).select(
                "doc_id", "line_no", F.col("ingested_at").alias("before"), F.col("lengths").alias("old"))
            signed = lambda c, sign: F.transform(F.coalesce(c, F.array().cast("array<int>")), lambda n: F.struct(
                n.alias("word_length"), F.lit(sign).alias("delta")))
            changes = now.join(before, ["doc_id", "line_no"], "left").where("before IS NULL OR ingested_at > before").select(
                F.inline(F.concat(signed(F.col("lengths"), 1), signed(F.col("old"), -1))))
        _merge_counts(spark, result_dir, batch_id, changes, "word_length", "word_length int, cnt bigint")

    run_available(stream.writeStream.foreachBatch(write_batch), checkpoint)


def streaming_word_lengths(spark: SparkSession, tables_dir: str, result_dir: str | None = None,
                           checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Word-length histogram kept up to date while ``corpus_lines`` streams in."""
    run = result_dir or new_run_dir(spark, "streaming_word_lengths")
    stream = table_stream(spark, tables_dir, "corpus_lines", max_files_per_trigger)
    stream_word_lengths(stream, f"{run}/result", checkpoint or f"{run}/_checkpoint")
    return read_latest(spark, f"{run}/result", "word_length int, cnt bigint")


# ---------------------------------------------------------- bigram stream

def _block_initials(lines: dict) -> list[str]:
    out: list[str] = []
    for ln in sorted(lines):
        text = lines[ln][1]
        if text:
            out.extend(_INITIAL.findall(text))
    return out


def _bigrams(inits: list[str]) -> dict[str, int]:
    c: dict[str, int] = {}
    for a, b in zip(inits, inits[1:]):
        k = f"{a} {b}"
        c[k] = c.get(k, 0) + 1
    return c


def _block_versions(key, pdfs, state):
    """Hold a block's current lines; emit bigram deltas and its new first/last initials."""
    lines: dict = {}
    if state.exists:
        nos, ats, texts = state.get
        lines = {int(n): (int(a), t) for n, a, t in zip(nos, ats, texts)}
    before = dict(lines)
    for pdf in pdfs:
        for n, a, t in zip(pdf["line_no"], pdf["at"], pdf["text"]):
            n, a = int(n), int(a)
            t = None if pd.isna(t) else t
            cur = lines.get(n)
            if cur is None or a > cur[0]:
                lines[n] = (a, t)
    if lines == before:
        return
    old_i, new_i = _block_initials(before), _block_initials(lines)
    nos = sorted(lines)
    state.update((nos, [lines[n][0] for n in nos], [lines[n][1] for n in nos]))
    old_c, new_c = _bigrams(old_i), _bigrams(new_i)
    rows = {"kind": [], "ngram": [], "delta": [], "first": [], "last": []}
    for k in set(old_c) | set(new_c):
        d = new_c.get(k, 0) - old_c.get(k, 0)
        if d:
            rows["kind"].append("ngram"); rows["ngram"].append(k); rows["delta"].append(d)
            rows["first"].append(None); rows["last"].append(None)
    rows["kind"].append("block"); rows["ngram"].append(None); rows["delta"].append(0)
    rows["first"].append(new_i[0] if new_i else None); rows["last"].append(new_i[-1] if new_i else None)
    out = pd.DataFrame(rows)
    out.insert(0, "blk", key[1])
    out.insert(0, "doc_id", key[0])
    yield out


def _boundaries(blocks: DataFrame) -> DataFrame:
    """Bigrams joining consecutive non-empty blocks of each document: ``(ngram, delta=1)``."""
    w = Window.partitionBy("doc_id").orderBy("blk")
    return blocks.select(
        F.concat_ws(" ", F.lag("last").over(w), F.col("first")).alias("ngram"),
        F.lag("last").over(w).isNotNull().alias("ok"),
    ).where("ok").select("ngram", F.lit(1).alias("delta"))


def stream_initial_bigrams(stream: DataFrame, result_dir: str, checkpoint: str,
                           block_size: int = STREAM_BLOCK_SIZE) -> None:
    """Keep initial bigram counts ``(ngram, cnt)`` of the current documents."""
    spark = stream.sparkSession
    blocks_dir = f"{result_dir}/blocks"
    counts_dir = f"{result_dir}/counts"
    keyed = _with_micros(stream).withColumn("blk", F.expr(f"line_no div {int(block_size)}"))
    changes = keyed.groupBy("doc_id", "blk").applyInPandasWithState(
        _block_versions,
        outputStructType="doc_id long, blk long, kind string, ngram string, delta long, first string, last string",
        stateStructType="line_nos array<long>, ats array<long>, texts array<string>",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        internal = batch.where(F.col("kind") == "ngram").select("ngram", "delta")
        changed = batch.where(F.col("kind") == "block").select("doc_id", "blk", "first", "last")
        if path_exists(spark, blocks_dir):
            # with a schema, since a stop during the first write leaves a folder without files
            past = spark.read.schema("doc_id long, blk long, first string, last string, batch long").parquet(blocks_dir)
            past = past.where(F.col("batch") < batch_id)
            w = Window.partitionBy("doc_id", "blk").orderBy(F.desc("batch"))
            old_blocks = past.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch")
        else:
            old_blocks = spark.createDataFrame([], "doc_id long, blk long, first string, last string")
        docs = changed.select("doc_id").distinct()
        old_aff = old_blocks.join(docs, "doc_id", "left_semi")
        new_aff = old_aff.join(changed.select("doc_id", "blk"), ["doc_id", "blk"], "left_anti").unionByName(changed)
        old_b = _boundaries(old_aff.where(F.col("first").isNotNull()))
        new_b = _boundaries(new_aff.where(F.col("first").isNotNull()))
        deltas = internal.unionByName(new_b).unionByName(old_b.select("ngram", (-F.col("delta")).alias("delta")))
        _merge_counts(spark, counts_dir, batch_id, deltas, "ngram", "ngram string, cnt bigint")
        changed.write.mode("overwrite").parquet(f"{blocks_dir}/batch={batch_id}")
        batch.unpersist()

    run_available(changes.writeStream.outputMode("append").foreachBatch(write_batch), checkpoint)


def streaming_initial_ngram_counts(spark: SparkSession, tables_dir: str, result_dir: str | None = None,
                                   checkpoint: str | None = None,
                                   max_files_per_trigger: int | None = None,
                                   block_size: int = STREAM_BLOCK_SIZE) -> DataFrame:
    """Initial bigram counts kept up to date while ``corpus_lines`` streams in."""
    run = result_dir or new_run_dir(spark, "streaming_initial_ngram_counts")
    stream = table_stream(spark, tables_dir, "corpus_lines", max_files_per_trigger)
    stream_initial_bigrams(stream, run, checkpoint or f"{run}/_checkpoint", block_size)
    return read_latest(spark, f"{run}/counts", "ngram string, cnt bigint")
