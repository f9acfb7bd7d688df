"""What documents are about: their telling words, and what their acronyms stand for.

Both operators take current lines ``(doc_id, line_no, text)`` and count or match
words where lines are read; no document is put together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkgraph.functions import text as tx
from inkgraph.operators.sequence import DEFAULT_BLOCK_SIZE, scan_lines
from inkgraph.operators.text import word_initials
from inkgraph.runtime import saved

#: Initials by which runs of words are matched with acronyms; the rest of a longer acronym is compared afterwards.
HEAD = 4


def document_keywords(current: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that most set each document apart: ``(doc_id, position, word, cnt, df, score)``.

    Words are in lower case. With ``cnt`` occurrences in the document and ``df`` of ``D`` documents holding the
    word, its score is ``cnt * ln(D / df)``. Words are ordered by score to six decimals, ties by code point.
    """
    words = current.select("doc_id", F.explode(F.transform(tx.letter_words("text"), F.lower)).alias("word"))
    counts = saved(words.groupBy("doc_id", "word").agg(F.count("*").alias("cnt")), "word_counts")
    documents = counts.select("doc_id").distinct().count()
    spread = counts.groupBy("word").agg(F.count("*").alias("df"))
    scored = counts.join(spread, "word").withColumn("score", F.col("cnt") * F.log(F.lit(float(documents)) / F.col("df")))
    order = Window.partitionBy("doc_id").orderBy(F.round("score", 6).desc(), "word")
    return scored.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k).select(
        "doc_id", "position", "word", "cnt", "df", "score")


def _runs(current: DataFrame, block_size: int) -> DataFrame:
    """Every run of 2 to ``HEAD`` consecutive words: ``(doc_id, start, phrase, head)``.

    ``phrase`` is in lower case and ``head`` holds its initials. Runs go on across line breaks.
    """
    lines = current.select("doc_id", "line_no", F.transform(tx.letter_words("text"), F.lower).alias("items"))
    scanned = scan_lines(lines, "items", carry_len=HEAD - 1, block_size=block_size)
    before = lambda n: tx.last_items("carry", n - 1)
    sequences = scanned.select("doc_id", *[c for n in range(2, HEAD + 1) for c in (
        F.concat(before(n), F.col("items")).alias(f"_s{n}"), (F.col("offset") - F.size(before(n))).alias(f"_o{n}"))])
    runs = F.array(*[F.struct(F.col(f"_o{n}").alias("first"), tx.ngrams(f"_s{n}", n).alias("phrases")) for n in range(2, HEAD + 1)])
    return sequences.select("doc_id", F.explode(runs).alias("r")).select(
        "doc_id", "r.first", F.posexplode("r.phrases").alias("i", "phrase")).select(
        "doc_id", (F.col("first") + F.col("i")).alias("start"), "phrase", F.array_join(tx.word_initials("phrase"), "").alias("head"))


def acronym_glossary(current: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """What each acronym stands for: ``(acronym, uses, phrases, phrase, phrase_cnt)``.

    An acronym is a word of two or more capitals. Its expansions are the runs of words whose initials spell
    it, case ignored, in documents that hold it. ``phrases`` counts the distinct ones; ``phrase`` is the most
    frequent, ties to the smallest by code point. Acronyms that nothing spells have 0, null and 0.

    Runs meet acronyms on their first ``HEAD`` initials. Only where these agree are the further words of a longer
    acronym looked up by position, so acronyms of any length cost little.
    """
    capitals = F.filter(tx.letter_words("text"), lambda w: w.rlike("^[A-Z]{2,}$"))
    held = saved(current.select("doc_id", F.explode(capitals).alias("acronym")).groupBy("doc_id", "acronym").agg(
        F.count("*").alias("uses")), "acronyms")
    length = F.length("acronym")
    asked = held.select("doc_id", "acronym", F.lower(F.substring("acronym", 1, HEAD)).alias("head"))
    hits = saved(_runs(current, block_size).join(asked, ["doc_id", "head"]).select("doc_id", "acronym", "start", "phrase"), "acronym_runs")

    rest = hits.where(length > HEAD).select(
        "*", F.posexplode(F.split(F.lower(F.substring("acronym", HEAD + 1, 2**31 - 1)), "")).alias("i", "letter")
    ).withColumn("pos", F.col("start") + HEAD + F.col("i"))
    words = word_initials(current, block_size).select("doc_id", "pos", F.lower("word").alias("word"), F.lower("initial").alias("letter"))
    longer = rest.join(words, ["doc_id", "pos", "letter"]).groupBy("doc_id", "acronym", "start", "phrase").agg(
        F.sort_array(F.collect_list(F.struct("i", "word"))).alias("more")).where(F.size("more") == length - HEAD).select(
        "acronym", F.concat_ws(" ", "phrase", F.col("more.word")).alias("phrase"))

    counts = hits.where(length <= HEAD).select("acronym", "phrase").unionByName(longer).groupBy("acronym", "phrase").agg(
        F.count("*").alias("n"))
    best = counts.groupBy("acronym").agg(
        F.count("*").alias("phrases"), F.min(F.struct((-F.col("n")).alias("less"), "phrase")).alias("top"))
    none = F.lit(0).cast("bigint")
    return held.groupBy("acronym").agg(F.sum("uses").alias("uses")).join(best, "acronym", "left").select(
        "acronym", "uses", F.coalesce("phrases", none).alias("phrases"), "top.phrase", F.coalesce(-F.col("top.less"), none).alias("phrase_cnt"))
