"""Text jobs over the ``corpus_lines`` and ``corpus_files`` tables.

Every job starts from the current lines of the corpus (latest version of each
``(doc_id, line_no)``). The three published jobs (word lengths, initial n-gram
counts and initial n-gram frequencies) also write ``key<TAB>value`` lines to
an output folder; by default that folder fails if it exists, and
``mode="overwrite"`` replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkgraph.functions import text as tx
from inkgraph.operators import text as ops
from inkgraph.operators import vocabulary
from inkgraph.runtime import new_run_dir, path_exists, saved
from inkgraph.sources.corpus import current_lines, documents, read_current_lines, read_text_lines
from inkgraph.sources.sinks import kv_line, read_kv_lines, write_lines
from inkgraph.sources.tables import read_table


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_files")


def _initials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lines that hold only the initials of their words."""
    return read_current_lines(spark, tables_dir, tx.initials_text("text"))


def _words():
    """The words of a line alone, which is all that word counts need of it."""
    return F.array_join(tx.letter_words("text"), " ")


def _length_histogram(spark: SparkSession, tables_dir: str, tokenizer: str) -> DataFrame:
    lengths = read_current_lines(spark, tables_dir, ops.token_lengths(tokenizer))
    return ops.length_histogram(lengths, F.col("text"))


def _publish(spark: SparkSession, result: DataFrame, key: str, value: str, output: str | None,
             mode: str, name: str, key_type: str, value_type: str) -> DataFrame:
    """Write ``result`` as text lines and return the rows read back from them."""
    out = output or new_run_dir(spark, name)
    write_lines(result.select(kv_line(key, value)), out, mode)
    back = read_kv_lines(spark, out)
    return back.select(F.col("key").cast(key_type).alias(key), F.col("value").cast(value_type).alias(value))


# ------------------------------------------------------------ published jobs

def word_length_job(spark: SparkSession, tables_dir: str, output: str | None = None,
                    mode: str = "errorifexists") -> DataFrame:
    """Histogram of whitespace-token lengths, written as ``word_length<TAB>cnt`` lines."""
    hist = _length_histogram(spark, tables_dir, "whitespace")
    return _publish(spark, hist, "word_length", "cnt", output, mode, "word_length_job", "int", "bigint")


def initial_ngram_count_job(spark: SparkSession, tables_dir: str, n: int = 2, output: str | None = None,
                            mode: str = "errorifexists") -> DataFrame:
    """Counts of each initial n-gram, written as ``ngram<TAB>cnt`` lines."""
    counts = ops.initial_ngram_counts(_initials(spark, tables_dir), n)
    return _publish(spark, counts, "ngram", "cnt", output, mode, "initial_ngram_count_job", "string", "bigint")


def initial_ngram_frequency_job(spark: SparkSession, tables_dir: str, n: int = 2, theta: float = 0.05,
                                output: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Shares of initial n-grams within their first initial, kept at or above ``theta``.

    Written as ``ngram<TAB>rel_freq`` lines; doubles read back exactly.
    """
    freqs = ops.initial_ngram_frequencies(_initials(spark, tables_dir), n, theta)
    return _publish(spark, freqs, "ngram", "rel_freq", output, mode, "initial_ngram_frequency_job",
                    "string", "double")


def text_folder_jobs(spark: SparkSession, input_dir: str, output_dir: str, n: int = 2, theta: float = 0.05,
                     overwrite: bool = False) -> DataFrame:
    """The three published jobs over a folder of plain text files, each file being one document.

    Lines ``key<TAB>value`` go to the folders ``word_length``, ``ngram_count`` and ``ngram_frequency`` in
    ``output_dir``. If one of them exists, the call fails before it writes, unless ``overwrite`` is set.
    Returns all results as ``(program, key, value)``.
    """
    folders = {name: f"{output_dir.rstrip('/')}/{name}" for name in ("word_length", "ngram_count", "ngram_frequency")}
    taken = [path for path in folders.values() if path_exists(spark, path)]
    if taken and not overwrite:
        raise FileExistsError(f"output folders exist: {', '.join(taken)}")
    lines = read_text_lines(spark, input_dir).withColumnRenamed("path", "doc_id")
    counts = saved(ops.initial_ngram_counts(lines, n), "ngram_counts")
    shares = ops.ngram_shares(counts).where(F.col("rel_freq") >= F.lit(float(theta)))
    results = {
        "word_length": saved(ops.word_length_counts(lines), "word_lengths").select(F.col("word_length").alias("key"), F.col("cnt").alias("value")),
        "ngram_count": counts.select(F.col("ngram").alias("key"), F.col("cnt").alias("value")),
        "ngram_frequency": shares.select(F.col("ngram").alias("key"), F.col("rel_freq").alias("value")),
    }
    for name, result in results.items():
        write_lines(result.select(kv_line("key", "value")), folders[name], "overwrite" if overwrite else "errorifexists")
    rows = [r.select(F.lit(name).alias("program"), F.col("key").cast("string").alias("key"), F.col("value").cast("double").alias("value"))
            for name, r in results.items()]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


# ------------------------------------------------------------- histograms

def word_length_alpha_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of ASCII-letter word lengths: ``(word_length, cnt)``."""
    return _length_histogram(spark, tables_dir, "alpha")


def word_length_by_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-length histogram per normalised source collection."""
    return ops.word_length_by_collection(read_current_lines(spark, tables_dir), _files(spark, tables_dir))


# ---------------------------------------------------------------- n-grams

def initial_ngram_counts_n1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of word initials (single letters): ``(ngram, cnt)``."""
    return ops.initial_ngram_counts(_initials(spark, tables_dir), 1)


def initial_ngram_counts_n3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of initial trigrams: ``(ngram, cnt)``."""
    return ops.initial_ngram_counts(_initials(spark, tables_dir), 3)


def initial_ngram_frequencies_n3(spark: SparkSession, tables_dir: str, theta: float = 0.005) -> DataFrame:
    """Trigram shares within their first initial, kept at or above ``theta``."""
    return ops.initial_ngram_frequencies(_initials(spark, tables_dir), 3, theta)


def initial_ngram_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bigram with its count, its first initial's total and its share."""
    counts = ops.initial_ngram_counts(_initials(spark, tables_dir), 2)
    return ops.ngram_shares(counts)


def initial_continuations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each first initial, the map of following initials to bigram counts."""
    counts = ops.initial_ngram_counts(_initials(spark, tables_dir), 2)
    return ops.continuations(counts)


def top_continuations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent follower of every initial, with its count and share."""
    counts = ops.initial_ngram_counts(_initials(spark, tables_dir), 2)
    return ops.top_continuations(counts)


def initial_ngram_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of documents containing each initial bigram."""
    return ops.ngram_document_frequency(_initials(spark, tables_dir), 2)


def ngram_counts_by_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initial bigram counts per normalised source collection."""
    return ops.ngram_counts_by_collection(_initials(spark, tables_dir), _files(spark, tables_dir), 2)


def initial_ngrams(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Every initial n-gram occurrence with its document and first-word position."""
    return ops.initial_ngram_occurrences(_initials(spark, tables_dir), n, with_pos=True)


def initial_ngram_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each initial bigram with the word pair that most often stands behind it."""
    return ops.initial_phrases(read_current_lines(spark, tables_dir))


def ngram_boundary_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initial bigrams that cross a line break, over the corpus and the log files."""
    doc = ("origin", "doc_id")
    lines = [read_table(spark, tables_dir, name).select(
        F.lit(name).alias("origin"), "doc_id", "line_no", tx.initials_text("text").alias("text"), "ingested_at")
        for name in ("corpus_lines", "log_lines")]
    return ops.boundary_bigram_counts(current_lines(lines[0].unionByName(lines[1]), doc), doc)


# ---------------------------------------------------------- token listings

def whitespace_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every whitespace token with its document position and UTF-16 length."""
    return ops.whitespace_tokens(read_current_lines(spark, tables_dir))


def word_initials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ASCII-letter word with its document position and initial."""
    return ops.word_initials(read_current_lines(spark, tables_dir))


# ------------------------------------------------------- corpus and reports

def corpus_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole documents assembled from current lines, with path and collection."""
    return documents(read_current_lines(spark, tables_dir), _files(spark, tables_dir))


def document_token_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-document size profile: lines, tokens, letter words, longest token."""
    return ops.document_token_stats(read_current_lines(spark, tables_dir))


def duplicate_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redelivered, revised and late lines per document."""
    raw = read_table(spark, tables_dir, "corpus_lines").select("doc_id", "line_no", "text", "ingested_at")
    return ops.duplicate_line_report(raw)


# --------------------------------------------------------- approximations

def approx_distinct_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct initial n-grams for N = 3, 4 and 5: ``(n, distinct_ngrams)``."""
    return ops.approx_distinct_ngrams(_initials(spark, tables_dir), (3, 4, 5)).select(
        F.col("n").cast("int").alias("n"), "distinct_ngrams"
    )


def approx_word_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of whitespace-token length."""
    return ops.approx_token_length_quantiles(read_current_lines(spark, tables_dir))


# -------------------------------------------------------------- vocabulary

def document_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The words that most set each document apart from the rest of the corpus."""
    return vocabulary.document_keywords(read_current_lines(spark, tables_dir, _words()), k)


def acronym_glossary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every acronym of the corpus with the phrase that most often spells it."""
    return vocabulary.acronym_glossary(saved(read_current_lines(spark, tables_dir, _words()), "word_lines"))
