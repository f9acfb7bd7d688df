"""Text operators over current corpus lines.

All operators take *current* lines (see :func:`inkgraph.sources.corpus.current_lines`)
with columns ``(doc_id, line_no, text)`` and work line by line. N-grams that
run across line breaks and positions within a document come from
:func:`inkgraph.operators.sequence.scan_lines`, so no operator needs a whole
document in one task. Counts are plain ``groupBy`` aggregations, which Spark
pre-aggregates on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkgraph.functions import text as tx
from inkgraph.operators.sequence import DEFAULT_BLOCK_SIZE, scan_lines
from inkgraph.sources.corpus import normalized_collection


def _check_n(n: int) -> None:
    if n < 1:
        raise ValueError("n must be at least 1")


# ---------------------------------------------------------------- tokens ---

def whitespace_tokens(current: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Every whitespace token: ``(doc_id, pos, token, word_length)``.

    ``pos`` is the 0-based index of the token in its document, counting across
    lines in ``line_no`` order; ``word_length`` is in UTF-16 code units.
    """
    lines = current.select("doc_id", "line_no", tx.whitespace_tokens("text").alias("items"))
    scanned = scan_lines(lines, "items", block_size=block_size)
    return scanned.select(
        "doc_id", "offset", F.posexplode("items").alias("i", "token")
    ).select(
        "doc_id",
        (F.col("offset") + F.col("i")).alias("pos"),
        "token",
        tx.utf16_length("token").alias("word_length"),
    )


def word_initials(current: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Every ASCII-letter word: ``(doc_id, pos, word, initial)``, positions across lines."""
    lines = current.select("doc_id", "line_no", tx.letter_words("text").alias("items"))
    scanned = scan_lines(lines, "items", block_size=block_size)
    return scanned.select(
        "doc_id", "offset", F.posexplode("items").alias("i", "word")
    ).select(
        "doc_id",
        (F.col("offset") + F.col("i")).alias("pos"),
        "word",
        F.substring("word", 1, 1).alias("initial"),
    )


def token_lengths(tokenizer: str = "whitespace") -> Column:
    """Lengths of the tokens of ``text`` as an array.

    ``tokenizer="whitespace"`` measures whitespace tokens in UTF-16 units, so
    punctuation counts; ``tokenizer="alpha"`` measures ASCII-letter words.
    """
    if tokenizer == "whitespace":
        return F.transform(tx.whitespace_tokens("text"), lambda t: tx.utf16_length(t))
    if tokenizer == "alpha":
        return F.transform(tx.letter_words("text"), lambda w: F.length(w))
    raise ValueError(f"unknown tokenizer {tokenizer!r}")


def length_histogram(lines: DataFrame, lengths: Column) -> DataFrame:
    """How often each length occurs in the arrays ``lengths``: ``(word_length, cnt)``."""
    return lines.select(F.explode(lengths).alias("word_length")).groupBy("word_length").agg(F.count("*").alias("cnt"))


def word_length_counts(current: DataFrame, tokenizer: str = "whitespace") -> DataFrame:
    """Histogram of token lengths: ``(word_length, cnt)``, with tokens as in :func:`token_lengths`."""
    return length_histogram(current, token_lengths(tokenizer))


# ---------------------------------------------------------------- n-grams ---

def initial_ngram_occurrences(
    current: DataFrame, n: int, with_pos: bool = False, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Every n-gram of consecutive word initials: ``(doc_id, [pos,] ngram)``.

    Initials run on across line breaks within a document and never across
    documents. ``pos`` is the index of the n-gram's first word.
    """
    _check_n(n)
    lines = current.select("doc_id", "line_no", tx.word_initials("text").alias("items"))
    if n == 1 and not with_pos:
        return lines.select("doc_id", F.explode("items").alias("ngram"))
    scanned = scan_lines(lines, "items", carry_len=n - 1, with_offset=with_pos, block_size=block_size)
    # The sequence is a column of its own so the n-gram windows read it rather than re-evaluating the concat.
    seq = F.concat("carry", "items") if n > 1 else F.col("items")
    carried = F.size("carry") if n > 1 else F.lit(0)
    keep = ["doc_id", "offset"] if with_pos else ["doc_id"]
    with_seq = scanned.select(*keep, seq.alias("_seq"), carried.alias("_c"))
    if not with_pos:
        return with_seq.select("doc_id", F.explode(tx.ngrams("_seq", n)).alias("ngram"))
    return with_seq.select(
        "doc_id", "offset", "_c", F.posexplode(tx.ngrams("_seq", n)).alias("i", "ngram")
    ).select("doc_id", (F.col("offset") - F.col("_c") + F.col("i")).alias("pos"), "ngram")


def initial_ngram_counts(current: DataFrame, n: int, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Occurrences of each initial n-gram over all documents: ``(ngram, cnt)``."""
    occ = initial_ngram_occurrences(current, n, block_size=block_size)
    return occ.groupBy("ngram").agg(F.count("*").alias("cnt"))


def first_initial(ngram_col: str = "ngram"):
    return F.substring_index(F.col(ngram_col), " ", 1)


def ngram_shares(counts: DataFrame) -> DataFrame:
    """Each n-gram's share of all n-grams with the same first initial.

    Returns ``(ngram, cnt, total, rel_freq)``. The totals are a second small
    aggregation (at most one row per letter) joined back by first initial.
    """
    c = counts.withColumn("first_initial", first_initial())
    totals = c.groupBy("first_initial").agg(F.sum("cnt").alias("total"))
    return c.join(F.broadcast(totals), "first_initial").select(
        "ngram", "cnt", F.col("total").cast("bigint").alias("total"), (F.col("cnt") / F.col("total")).alias("rel_freq")
    )


def initial_ngram_frequencies(current: DataFrame, n: int, theta: float,
                              block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """N-grams whose share within their first initial is at least ``theta``: ``(ngram, rel_freq)``."""
    shares = ngram_shares(initial_ngram_counts(current, n, block_size=block_size))
    return shares.where(F.col("rel_freq") >= F.lit(float(theta))).select("ngram", "rel_freq")


def continuations(bigram_counts: DataFrame) -> DataFrame:
    """For each first initial, a map from following initial to bigram count."""
    c = bigram_counts.select(
        first_initial().alias("first_initial"),
        F.substring_index("ngram", " ", -1).alias("next_initial"),
        "cnt",
    )
    return c.groupBy("first_initial").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("next_initial", "cnt")))).alias("next")
    )


def top_continuations(bigram_counts: DataFrame) -> DataFrame:
    """The most frequent follower of each initial: ``(first_initial, next_initial, cnt, share)``.

    Ties go to the smallest follower by code point.
    """
    c = bigram_counts.select(
        first_initial().alias("first_initial"),
        F.substring_index("ngram", " ", -1).alias("next_initial"),
        "cnt",
    )
    best = c.groupBy("first_initial").agg(
        F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("next_initial").alias("nx"))).alias("b"),
        F.sum("cnt").alias("total"),
    )
    return best.select(
        "first_initial",
        F.col("b.nx").alias("next_initial"),
        (-F.col("b.neg")).alias("cnt"),
        (-F.col("b.neg") / F.col("total")).alias("share"),
    )


def ngram_document_frequency(current: DataFrame, n: int, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Number of documents in which each initial n-gram occurs: ``(ngram, docs)``."""
    occ = initial_ngram_occurrences(current, n, block_size=block_size)
    return occ.select("doc_id", "ngram").distinct().groupBy("ngram").agg(F.count("*").alias("docs"))


def initial_phrases(current: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """The words behind each initial bigram: ``(ngram, cnt, phrases, phrase, phrase_cnt)``.

    ``phrases`` counts the distinct pairs of words with these initials; ``phrase`` is the most frequent of
    them, ties to the smallest by code point. Pairs run on across line breaks.
    """
    lines = current.select("doc_id", "line_no", tx.letter_words("text").alias("items"))
    scanned = scan_lines(lines, "items", carry_len=1, with_offset=False, block_size=block_size)
    pairs = scanned.select(F.concat("carry", "items").alias("_seq")).select(F.explode(tx.ngrams("_seq", 2)).alias("phrase"))
    counts = pairs.groupBy("phrase").agg(F.count("*").alias("n"))
    initial = lambda word: F.substring(word, 1, 1)
    ngram = F.concat_ws(" ", initial(F.col("phrase")), initial(F.substring_index("phrase", " ", -1)))
    return counts.groupBy(ngram.alias("ngram")).agg(
        F.sum("n").alias("cnt"), F.count("*").alias("phrases"), F.min(F.struct((-F.col("n")).alias("less"), "phrase")).alias("top")
    ).select("ngram", "cnt", "phrases", "top.phrase", (-F.col("top.less")).alias("phrase_cnt"))


def boundary_bigram_counts(current: DataFrame, doc_cols: tuple[str, ...] = ("doc_id",),
                           block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Initial bigrams whose two words stand in different lines of a document: ``(ngram, cnt)``."""
    lines = current.select(*doc_cols, "line_no", tx.word_initials("text").alias("items"))
    scanned = scan_lines(lines, "items", doc_cols, carry_len=1, with_offset=False, block_size=block_size)
    crossing = scanned.where(F.size("carry") > 0).select(F.concat_ws(" ", F.col("carry")[0], F.col("items")[0]).alias("ngram"))
    return crossing.groupBy("ngram").agg(F.count("*").alias("cnt"))


# ------------------------------------------------------------ collections ---

def _doc_collections(files: DataFrame) -> DataFrame:
    return files.select("doc_id", normalized_collection("collection").alias("collection"))


def word_length_by_collection(current: DataFrame, files: DataFrame) -> DataFrame:
    """Word-length histogram per normalised collection: ``(collection, word_length, cnt)``.

    Counts are first reduced per document and length, so the join to the file
    table moves one row per (document, length) rather than one per token.
    """
    lengths = F.transform(tx.whitespace_tokens("text"), lambda t: tx.utf16_length(t))
    per_doc = (
        current.select("doc_id", F.explode(lengths).alias("word_length"))
        .groupBy("doc_id", "word_length")
        .agg(F.count("*").alias("cnt"))
    )
    return (
        per_doc.join(_doc_collections(files), "doc_id", "left")
        .groupBy("collection", "word_length")
        .agg(F.sum("cnt").alias("cnt"))
    )


def ngram_counts_by_collection(current: DataFrame, files: DataFrame, n: int = 2,
                               block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Initial n-gram counts per normalised collection: ``(collection, ngram, cnt)``."""
    per_doc = (
        initial_ngram_occurrences(current, n, block_size=block_size)
        .groupBy("doc_id", "ngram")
        .agg(F.count("*").alias("cnt"))
    )
    return (
        per_doc.join(_doc_collections(files), "doc_id", "left")
        .groupBy("collection", "ngram")
        .agg(F.sum("cnt").alias("cnt"))
    )


# ---------------------------------------------------------------- reports ---

def document_token_stats(current: DataFrame) -> DataFrame:
    """Per document: ``(doc_id, n_lines, n_tokens, n_words, max_word_length)``."""
    toks = tx.whitespace_tokens("text")
    per_line = current.select(
        "doc_id",
        F.size(toks).alias("nt"),
        F.size(tx.letter_words("text")).alias("nw"),
        F.array_max(F.transform(toks, lambda t: tx.utf16_length(t))).alias("mx"),
    )
    return per_line.groupBy("doc_id").agg(
        F.count("*").alias("n_lines"),
        F.sum("nt").cast("bigint").alias("n_tokens"),
        F.sum("nw").cast("bigint").alias("n_words"),
        F.max("mx").cast("int").alias("max_word_length"),
    )


def duplicate_line_report(raw_lines: DataFrame) -> DataFrame:
    """Redelivered and revised rows per document.

    ``rows`` all rows; ``copies`` rows minus distinct rows; ``revised`` distinct
    rows minus distinct line numbers; ``late_lines`` lines whose current
    version was ingested more than an hour after the document's first row.
    """
    distinct_rows = raw_lines.groupBy("doc_id", "line_no", "text", "ingested_at").agg(F.count("*").alias("c"))
    per_line = distinct_rows.groupBy("doc_id", "line_no").agg(
        F.sum("c").alias("rows"),
        F.count("*").alias("versions"),
        F.max("ingested_at").alias("current_at"),
        F.min("ingested_at").alias("first_at"),
    )
    firsts = per_line.groupBy("doc_id").agg(F.min("first_at").alias("doc_first"))
    late = F.col("current_at") > F.col("doc_first") + F.expr("INTERVAL 1 HOUR")
    return (
        per_line.join(firsts, "doc_id")
        .groupBy("doc_id")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("versions").alias("distinct_rows"),
            F.count("*").alias("lines"),
            F.count_if(late).alias("late_lines"),
        )
        .select(
            "doc_id",
            F.col("rows").cast("bigint").alias("rows"),
            (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("copies"),
            (F.col("distinct_rows") - F.col("lines")).cast("bigint").alias("revised"),
            F.col("late_lines").cast("bigint").alias("late_lines"),
        )
    )


# ---------------------------------------------------------- approximations

def approx_distinct_ngrams(current: DataFrame, ns: tuple[int, ...] = (3, 4, 5), rsd: float = 0.005,
                           block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """HyperLogLog estimates of the number of distinct initial n-grams per ``n``.

    One line scan carries ``max(ns) - 1`` initials, and every ``n`` takes its
    own window of that carry, so all lengths come from a single pass.
    """
    for n in ns:
        _check_n(n)
    k = max(ns) - 1
    lines = current.select("doc_id", "line_no", tx.word_initials("text").alias("items"))
    scanned = scan_lines(lines, "items", carry_len=k, with_offset=False, block_size=block_size)
    seqs = scanned.select(*[F.concat(tx.last_items("carry", n - 1), F.col("items")).alias(f"_s{n}") for n in ns])
    per_n = F.array(*[F.struct(F.lit(n).alias("n"), tx.ngrams(f"_s{n}", n).alias("g")) for n in ns])
    exploded = seqs.select(F.explode(per_n).alias("x")).select("x.n", F.explode("x.g").alias("ngram"))
    asked = current.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, ns))).alias("n"))
    counted = exploded.groupBy("n").agg(F.approx_count_distinct("ngram", rsd).cast("bigint").alias("distinct_ngrams"))
    return asked.join(counted, "n", "left").select("n", F.coalesce("distinct_ngrams", F.lit(0)).alias("distinct_ngrams"))


def approx_token_length_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of whitespace-token length.

    ``percentile_approx`` keeps a bounded summary per task, so its rank error
    is at most ``1 / accuracy`` of the token count.
    """
    lengths = current.select(F.explode(F.transform(tx.whitespace_tokens("text"), lambda t: tx.utf16_length(t))).alias("l"))
    q = lengths.agg(F.percentile_approx("l", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select(F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
                    F.col("q")[2].cast("int").alias("p99"))
