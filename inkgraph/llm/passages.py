"""Removal of passages that an earlier document already holds, found with phrase automata.

1. Every stretch of ``WINDOW`` words names one of its short phrases, the one with
   the smallest hash. Equal stretches name equal phrases, so a passage can only
   recur where such a phrase does. Phrases named in one document alone end here.
2. Documents are dealt to buckets. Each bucket gets an Aho-Corasick automaton of
   the recurring phrases that its documents named, which locates every
   occurrence in them. The size of an automaton is bounded by its bucket.
3. Only windows whose own phrase was located are hashed (128 bits) and compared
   across documents; a window seen in a smaller document covers its words.

Exact copies of a text are settled by their digest beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkgraph.runtime import saved

WINDOW, PHRASE = 50, 8
#: Text bytes per automaton, and the least number of automata.
BUCKET_BYTES, LEAST_BUCKETS = 64 << 20, 256

ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)  # multipliers of the rolling hashes
INVERSE = np.array([pow(int(x), -1, 1 << 64) for x in ODD], np.uint64)
LARGEST = np.uint64(2**64 - 1)


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _phrase_hashes(words: np.ndarray) -> np.ndarray:
    n = len(words) - PHRASE + 1
    out = np.zeros(n, np.uint64)
    for i in range(PHRASE):
        out = out * ODD[0] + words[i:i + n]
    return (out ^ (out >> np.uint64(29))) * ODD[1]


def _smallest(values: np.ndarray, width: int, pick=np.minimum) -> np.ndarray:
    """The smallest (or largest) of every ``width`` neighbours, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _window_hashes(words: np.ndarray, which: int) -> np.ndarray:
    """Polynomial hash of every window, from running sums modulo 2^64."""
    n = len(words)
    mixed = words if which == 0 else (words ^ (words >> np.uint64(31))) * ODD[1]
    powers = np.cumprod(np.full(n, ODD[which])) * INVERSE[which]
    back = np.cumprod(np.full(n, INVERSE[which])) * ODD[which]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed * powers)])
    return ((sums[WINDOW:] - sums[:-WINDOW]) * back[:n - WINDOW + 1]).view(np.int64)


def named_phrases(raw: bytes | None) -> list[bytes]:
    """The distinct phrases that the document's windows name."""
    words = (raw or b"").split()
    if len(words) < WINDOW:
        return []
    hashes = _phrase_hashes(_word_hashes(words))
    width = WINDOW - PHRASE + 1
    smallest = _smallest(hashes, width)
    edge = np.zeros(width - 1, np.uint64)
    named = _smallest(np.concatenate([edge, smallest, edge]), width, np.maximum) == hashes
    _, first = np.unique(hashes[named], return_index=True)
    return [b" ".join(words[i:i + PHRASE]) for i in np.flatnonzero(named)[first].tolist()]


def _located(automaton: ahocorasick.Automaton, words: list[bytes]) -> np.ndarray:
    """Word positions at which a phrase of the automaton starts."""
    text = " " + b" ".join(words).decode("utf-8", "replace") + " "
    starts = np.fromiter((end - size + 1 for end, size in automaton.iter(text)), np.int64)
    if not len(starts):
        return starts
    lengths = np.fromiter(map(len, text[1:-1].split(" ")), np.int64, len(words))
    return np.searchsorted(np.cumsum(lengths + 1) - lengths - 1, starts)


def _candidates(automaton: ahocorasick.Automaton, raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Starts and hashes of the windows whose own phrase was located."""
    words = raw.split()
    if len(words) < WINDOW or not len(at := _located(automaton, words)):
        return None
    hashes = _word_hashes(words)
    phrases = _phrase_hashes(hashes)
    known = np.full(len(phrases), LARGEST)
    known[at] = phrases[at]
    width = WINDOW - PHRASE + 1
    starts = np.flatnonzero(_smallest(known, width) == _smallest(phrases, width))
    return (starts, _window_hashes(hashes, 0)[starts], _window_hashes(hashes, 1)[starts]) if len(starts) else None


def _stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by bucket, phrases first: compile each bucket's automaton, then stream its documents."""
    bucket, automaton, ready = None, None, False
    for batch in batches:
        found = []
        for number, is_text, doc_id, body in zip(*(batch.column(c) for c in ("bucket", "is_text", "doc_id", "body"))):
            if number.as_py() != bucket:
                bucket, automaton, ready = number.as_py(), ahocorasick.Automaton(), False
            if not is_text.as_py():
                phrase = f" {body.as_py().decode('utf-8', 'replace')} "
                automaton.add_word(phrase, len(phrase))
            elif len(automaton):
                if not ready:
                    automaton.make_automaton()
                    ready = True
                if got := _candidates(automaton, body.as_py()):
                    found.append((np.full(len(got[0]), doc_id.as_py()), *got))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*found)],
                                             ["doc_id", "start", "a", "b"])


def _copies(docs: DataFrame) -> DataFrame:
    """Ids of documents whose whole text a smaller document has."""
    digests = docs.select("doc_id", F.md5(F.col("text").cast("binary")).alias("digest"))
    groups = saved(digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                   .where("first < last").select("digest", "first"), "copied_texts")
    return saved(digests.join(groups, "digest").where("doc_id > first").select("doc_id").distinct(), "text_copies")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``(doc_id, starts)``: the first words of windows that start in a smaller document too.

    ``starts`` is null for a document whose whole text a smaller document has.
    """
    copies = _copies(docs)
    size = int(docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).head()[0])
    buckets = max(LEAST_BUCKETS, -(-size // BUCKET_BYTES))
    texts = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).join(copies, "doc_id", "left_anti").select(
        F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int").alias("bucket"), F.lit(True).alias("is_text"), "doc_id",
        F.col("text").cast("binary").alias("body"))
    name = F.arrow_udf(lambda raw: pa.array([named_phrases(v.as_py()) for v in raw], pa.list_(pa.binary())), "array<binary>")
    phrases = texts.select("doc_id", "bucket", F.explode(name("body")).alias("body")).groupBy("body").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.collect_set("bucket").alias("buckets")
    ).where("first < last").select(
        F.explode("buckets").alias("bucket"), F.lit(False).alias("is_text"), F.lit(None).cast("long").alias("doc_id"), "body")
    windows = saved(texts.unionByName(phrases).repartition("bucket").sortWithinPartitions("bucket", "is_text")
                    .mapInArrow(_stream, "doc_id long, start long, a long, b long"), "windows")
    firsts = saved(windows.groupBy("a", "b").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                   .where("first < last").select("a", "b", "first"), "repeated_windows")
    lost = windows.join(firsts, ["a", "b"]).where("doc_id > first").groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    return saved(lost.unionByName(copies.withColumn("starts", F.lit(None).cast("array<long>"))), "lost_windows")


def _without(raw: pa.Array, hit: pa.Array, starts: pa.Array) -> pa.Array:
    kept, n_words, n_removed = [], [], []
    for value, lost, at in zip(raw, hit, starts):
        words = (value.as_py() or b"").split()
        left = words
        if lost.as_py() and len(words) >= WINDOW:
            left = []
            if at.is_valid:
                edges = np.zeros(len(words) + 1, np.int64)
                first = np.unique(at.values.to_numpy())
                edges[first] += 1
                edges[first + WINDOW] -= 1
                left = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
        kept.append(b" ".join(left))
        n_words.append(len(words))
        n_removed.append(len(words) - len(left))
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], ["kept", "n_words", "n_removed"])


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (the words left, joined by one space), ``n_words`` before and ``n_removed``.

    A word goes if it stands in ``WINDOW`` consecutive words that also start in a document with a smaller
    id. A null text has no words. Rows with one id are one document; rows without an id lose nothing.
    """
    docs = docs.select("doc_id", "text")
    lost = repeated_windows(docs).select(F.col("doc_id").alias("lost_id"), "starts")
    clean = F.arrow_udf(_without, "struct<kept:binary,n_words:long,n_removed:long>")
    done = docs.join(lost, F.col("doc_id") == F.col("lost_id"), "left").select(
        "doc_id", clean(F.col("text").cast("binary"), F.col("lost_id").isNotNull(), F.col("starts")).alias("w"))
    return done.select("doc_id", F.col("w.kept").cast("string").alias("text"), "w.n_words", "w.n_removed")


def passage_report(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256`` of the text that is left."""
    return drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
