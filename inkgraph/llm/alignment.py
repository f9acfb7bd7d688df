"""How the tokens of two tokenizers line up in the same text.

The tokens of both are intervals of bytes. Sorted by start, with a running
maximum of the ends, they fall into groups: a new group begins where a start
reaches the running maximum. Within a group, every overlap of a token of one
side with a token of the other is a link. Counting the documents that link a
pair of ids shows which id of the second tokenizer fits an id of the first.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkgraph.runtime import saved

#: Characters of text that a task aligns at a time; a longer text is aligned by itself.
PORTION = 500_000
#: Id pairs sent to every task. Links of rarer pairs are shuffled instead.
COMMON = 2**18
COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"]


def _byte_characters() -> dict[str, int]:
    """Which byte each character of a byte-level vocabulary stands for: itself if it is printable, else one above 255."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """A byte-level tokenizer from the JSON text that describes it. Strings of special tokens are plain text."""

    def __init__(self, data: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks already use all cores
        self.coder = tokenizers.Tokenizer.from_str(data.decode())
        self.coder.encode_special_tokens = True
        of = _byte_characters()
        vocabulary = self.coder.get_vocab()
        self.tokens = [b""] * (max(vocabulary.values(), default=-1) + 1)
        for token, i in vocabulary.items():
            self.tokens[i] = bytes(map(of.__getitem__, token)) if all(c in of for c in token) else token.encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.coder.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]


class PieceTokenizer:
    """A tokenizer of word pieces with byte fallback from its model; it puts a space before each text itself."""

    def __init__(self, data: bytes):
        self.coder = sentencepiece.SentencePieceProcessor(model_proto=data)
        piece, is_byte = self.coder.id_to_piece, self.coder.is_byte
        self.tokens = [bytes([int(piece(i)[3:5], 16)]) if is_byte(i) else piece(i).replace("▁", " ").encode()
                       for i in range(self.coder.get_piece_size())]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.coder.encode(texts, num_threads=1)


def _offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)])


def coalesce(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The group of each interval, numbered by position: groups end where all intervals so far have ended."""
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(np.concatenate([[False], starts[order][1:] >= reached[:-1]])[:len(order)])
    return group


def overlaps(starts_a, ends_a, starts_b, ends_b) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of positions whose intervals overlap; each side is sorted and free of overlaps itself."""
    first = np.searchsorted(ends_b, starts_a, "right")
    counts = np.searchsorted(starts_b, ends_a, "left") - first
    a = np.repeat(np.arange(len(starts_a)), counts)
    return a, np.repeat(first - _offsets(counts)[:-1], counts) + np.arange(len(a))


def _written(ids: list[np.ndarray], docs: list[np.ndarray], group: list[np.ndarray], names: list[str], texts: int) -> list[str]:
    """Every text's groups: a comma between tokens, a bar between sides and a semicolon between groups.

    ``names`` holds all ids with a comma behind them, then with a bar, then with a semicolon.
    """
    ends = [np.append(g[1:] != g[:-1], True)[:len(g)] for g in group]
    third = len(names) // 3
    written = np.concatenate([ids[0] + third * ends[0], ids[1] + 2 * third * ends[1]])
    order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
    written = list(map(names.__getitem__, written[order].tolist()))
    at = np.searchsorted(np.concatenate(docs)[order], np.arange(texts + 1)).tolist()
    return ["".join(written[i:j])[:-1] for i, j in zip(at, at[1:])]


class Aligner:
    """Two tokenizers, and what their tokens look like."""

    def __init__(self, a: bytes, b: bytes):
        self.sides = ByteTokenizer(a), PieceTokenizer(b)
        self.lengths = [np.array(list(map(len, t.tokens))) for t in self.sides]
        self.names = [f"{i}{mark}" for mark in ",|;" for i in range(max(map(len, self.lengths)))]

    def align(self, texts: list[str]) -> list[pa.Array]:
        """Tokens of either side, groups, the groups written out, and counted links of every text."""
        rows = []
        for text, *ids in zip(texts, *[t.encode(texts) for t in self.sides]):
            whole = (" " + text).encode()
            sound = text and all(b"".join(map(t.tokens.__getitem__, i)) == whole for t, i in zip(self.sides, ids))
            rows.append(ids if sound else [[], []])
        ids, docs, starts, ends = [], [], [], []
        for side, lengths in zip(zip(*rows), self.lengths):
            ids.append(np.fromiter(chain.from_iterable(side), np.int64))
            docs.append(np.repeat(np.arange(len(texts)), list(map(len, side))))
            at = _offsets(lengths[ids[-1]])  # texts stand on end, so that no token overlaps one of another text
            starts.append(at[:-1])
            ends.append(at[1:])
        group = np.split(coalesce(np.concatenate(starts), np.concatenate(ends)), [len(ids[0])])
        i, j = overlaps(starts[0], ends[0], starts[1], ends[1])
        most_a, most_b = map(len, self.lengths)
        pairs, n = np.unique((docs[0][i] * most_a + ids[0][i]) * most_b + ids[1][j], return_counts=True)
        of_doc, pair = np.divmod(pairs, most_a * most_b)
        links = pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in (*np.divmod(pair, most_b), n)], ["a", "b", "n"])
        first = np.flatnonzero(np.diff(group[0], prepend=-1))  # a token of each group
        counts = [np.bincount(d, minlength=len(texts)) for d in (*docs, docs[0][first])]
        return [*map(pa.array, counts), pa.array(_written(ids, docs, group, self.names, len(texts))),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(of_doc, np.arange(len(texts) + 1)), pa.int32()), links)]


@lru_cache(maxsize=1)
def _aligner(a: bytes, b: bytes) -> Aligner:
    """The worker's tokenizers, kept between tasks."""
    return Aligner(a, b)


def align_documents(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``groups`` and ``links`` of every row.

    ``a_file`` describes a byte-level tokenizer in JSON and ``b_file`` is a word-piece model; both are read on the
    driver and sent to every task (about 2 MB). A group is the least stretch of text
    that both cut in the same places. Groups are written as in ``12,7|3;5|81,9``: ids of the first tokenizer, a
    bar, ids of the second. A link holds a pair of ids and how often their tokens overlap in the
    text. A null or empty text has neither, nor does one that a tokenizer changes. Repeated rows each get a row.
    """
    files = []
    for file in (a_file, b_file):
        with open(file, "rb") as f:
            files.append(docs.sparkSession.sparkContext.broadcast(f.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*[f.value for f in files])
        for batch in batches:
            begin = size = 0
            for at in range(len(batch)):
                size += len(batch.column(1)[at].as_py() or "")
                if size >= PORTION or at == len(batch) - 1:
                    part = batch.slice(begin, at + 1 - begin)
                    texts = [t or "" for t in part.column(1).to_pylist()]
                    yield pa.RecordBatch.from_arrays([part.column(0), *aligner.align(texts)], COLUMNS)
                    begin, size = at + 1, 0

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_a long, n_b long, n_groups long, groups string, links array<struct<a:int,b:int,n:int>>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``a``, ``b``, ``docs`` and ``best`` of every linked pair of ids: how many documents link it, and whether no
    other ``b`` has more with this ``a``."""
    pairs = saved(aligned.select(F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(F.count("*").alias("docs")), "id_pairs")
    most = pairs.groupBy("a").agg(F.max("docs").alias("most"))  # no more rows than the first vocabulary has ids
    return pairs.join(most, "a").select("a", "b", "docs", (F.col("docs") == F.col("most")).alias("best"))


def _common(pairs: DataFrame) -> Column:
    """Which pairs are linked in so many documents that at most ``COMMON`` pairs are."""
    level = F.floor(F.log2("docs")).cast("int")
    sizes = dict(pairs.groupBy(level.alias("level")).count().collect())  # at most 64 levels
    held, least = 0, 64
    for at in sorted(sizes, reverse=True):
        held += sizes[at]
        if held > COMMON:
            break
        least = at
    return level >= least


def alignment_report(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Counts of every document's tokens, groups and links, and a digest of its groups.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links to the ``b`` that most
    documents link with their ``a``), ``count_sum`` (documents of each link's pair, summed over links) and
    ``groups_sha256``, empty for a document without tokens. Null texts and repeated rows are as in
    :func:`align_documents`.
    """
    aligned = saved(align_documents(docs, a_file, b_file).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups",
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"), "links"), "aligned_texts")
    pairs = saved(pair_counts(aligned), "pair_counts")
    common = _common(pairs)
    links = aligned.select("row", F.inline("links"))
    sums = lambda found: found.groupBy("row").agg(F.sum("n").alias("n_links"), F.sum(F.col("n") * F.col("best").cast("int")).alias("n_best"),
                                                  F.sum(F.col("n") * F.col("docs")).alias("count_sum"))
    known = F.broadcast(pairs.where(common))
    found = sums(links.join(known, ["a", "b"])).unionByName(sums(links.join(known, ["a", "b"], "left_anti").join(pairs.where(~common), ["a", "b"])))
    summed = found.groupBy("row").agg(*[F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")])
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return aligned.join(summed, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", count("n_links"), count("n_best"), count("count_sum"), "groups_sha256")
