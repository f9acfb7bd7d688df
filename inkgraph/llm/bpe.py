"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

Exactly one token can end the encoding of a byte prefix: the one that fits the
bytes and can stand next to the last token of the prefix before it. Storing
that token for every prefix gives the encoding of any prefix by walking back.
It makes appending exact, and after an edit only the bytes up to where the
stored tokens agree again are encoded anew.

Two tokens can stand side by side if, undoing their merges from the latest,
no pair across the border would have merged earlier.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Split pattern of the rank files for byte-level vocabularies: each match is encoded by itself.
PATTERN = r"""'(?:[stmd]|re|ve|ll)| ?(?:\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
#: Pieces that a Python worker remembers, and pairs of tokens it remembers before it starts afresh.
REMEMBERED, PAIRS = 200_000, 250_000
#: Stands for the last token of a prefix that isn't encoded yet.
UNKNOWN = -1


class Vocabulary:
    """Tokens by rank, with what is known of their merges. ``data`` holds lines of a base64 token and its rank."""

    def __init__(self, data: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}
        self.tokens = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, self.ranks), default=0)
        self.lengths = list(map(len, self.tokens))
        self.bytes = {token.decode("latin-1"): rank for token, rank in self.ranks.items() if len(token) == 1}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in self.ranks.items():
            if len(token) > 1:
                self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self._halves: dict[int, tuple[int, int]] = {}
        self._adjacent: dict[int, bool] = {}  # for pairs of tokens, numbered

    def halves(self, rank: int) -> tuple[int, int]:
        """The two tokens whose merge makes this one."""
        if rank not in self._halves:
            token = self.tokens[rank]
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut], rank), self.ranks.get(token[cut:], rank)
                if left < rank and right < rank and self._can_meet(left, right, rank):
                    self._halves[rank] = left, right
                    break
            else:
                raise ValueError(f"no merge makes token {rank}")
        return self._halves[rank]

    def find_last_tokens(self, text: str, last: list[int], begin: int) -> None:
        """Store the last token of every prefix of ``text`` with ``begin`` characters or more.

        ``text`` has a character per byte, and ``last`` an entry per prefix, the empty one first. One pass of the
        automaton lists the longer tokens that end at each byte. The one that can follow the last token before
        it is stored; where there is none, the byte stands alone.
        """
        lengths, adjacent, width = self.lengths, self._adjacent, len(self.tokens)
        for at, rank in self.automaton.iter(text, max(0, begin - self.longest)):
            if at + 1 < begin or last[at + 1] != UNKNOWN:
                continue
            start = at + 1 - lengths[rank]
            if start:
                before = last[start]
                if before == UNKNOWN:
                    before = last[start] = self.bytes[text[start - 1]]
                pair = before * width + rank
                meet = adjacent.get(pair)
                if meet is None:
                    if len(adjacent) >= PAIRS:
                        adjacent.clear()
                    meet = adjacent[pair] = self._can_meet(before, rank, width)
                if not meet:
                    continue
            last[at + 1] = rank
        for end in range(begin, len(text) + 1):
            if last[end] == UNKNOWN:
                last[end] = self.bytes[text[end - 1]]

    def walk_back(self, last: list[int], at: int) -> list[int]:
        """The encoding of the prefix that ends at ``at``."""
        out, lengths = [], self.lengths
        while at:
            out.append(last[at])
            at -= lengths[last[at]]
        out.reverse()
        return out

    def _can_meet(self, left: int, right: int, before: int) -> bool:
        tokens, ranks = self.tokens, self.ranks
        while True:
            if ranks.get(tokens[left] + tokens[right], before) < before:
                return False
            left_age = left if len(tokens[left]) > 1 else -1
            right_age = right if len(tokens[right]) > 1 else -1
            if left_age == right_age == -1:
                return True
            if left_age > right_age:
                before, left = left, self.halves(left)[1]
            else:
                # merges run from left to right, so an equal merge across the border comes first
                before, right = right + 1, self.halves(right)[0]


class PrefixEncoder:
    """The encoding of a growing or edited byte string that the split pattern leaves in one piece."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.text, self.last = vocabulary, "", [UNKNOWN]
        self.append(data)

    @property
    def data(self) -> bytes:
        return self.text.encode("latin-1")

    def append(self, data: bytes) -> None:
        known = len(self.last)
        self.text += data.decode("latin-1")
        self.last += [UNKNOWN] * len(data)
        self.vocabulary.find_last_tokens(self.text, self.last, known)

    def replace(self, start: int, end: int, data: bytes) -> int:
        """Put ``data`` in place of the bytes from ``start`` to ``end``; return how many prefixes were encoded anew."""
        longest, old = self.vocabulary.longest, self.last
        rest, edited = self.text[end:], start + len(data)
        self.text, self.last = self.text[:start], old[:start + 1]
        self.append(data)
        for at in range(0, len(rest), longest):
            self.append(rest[at:at + longest].encode("latin-1"))
            done = at + longest
            if done <= len(rest) and self.last[edited + at + 1:] == old[end + at + 1:end + done + 1]:
                self.text += rest[done:]
                self.last += old[end + done + 1:]  # all that later prefixes look back on is as it was
                return len(data) + done
        return len(data) + len(rest)

    def encode(self) -> list[int]:
        return self.vocabulary.walk_back(self.last, len(self.last) - 1)


class PieceIds(dict):
    """Ids of pieces of text as little-endian unsigned 32-bit numbers, encoded when first asked for.

    Half of the pieces remembered are the latest ones. When that half is full it replaces the other.
    """

    def __init__(self, vocabulary: Vocabulary, remembered: int = REMEMBERED):
        super().__init__()
        self.vocabulary, self.remembered, self.older = vocabulary, remembered, {}

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.get(piece)
        if packed is None:
            packed = self._encode(piece.encode())
            if len(packed) > 128:
                return packed
        if len(self) >= self.remembered // 2:
            self.older = dict(self)
            self.clear()
        self[piece] = packed
        return packed

    def _encode(self, raw: bytes) -> bytes:
        v = self.vocabulary
        whole = v.ranks.get(raw)
        if whole is None:
            last = [UNKNOWN] * (len(raw) + 1)
            v.find_last_tokens(raw.decode("latin-1"), last, 1)
            ids = v.walk_back(last, len(raw))
        else:
            ids = [whole]
        return pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def _piece_ids(data: bytes, remembered: int = REMEMBERED) -> PieceIds:
    """The worker's encoder for a rank file, kept between tasks."""
    return PieceIds(Vocabulary(data), remembered)


class Tokenizer:
    """Column expressions that encode and decode with a rank file, read on the driver and broadcast (about 1 MB)."""

    def __init__(self, spark: SparkSession, rank_file: str, pattern: str = PATTERN, remembered: int = REMEMBERED):
        with open(rank_file, "rb") as f:
            self._data = spark.sparkContext.broadcast(f.read())
        self._pattern, self._remembered = pattern, remembered

    def encode(self, text: Column) -> Column:
        """Token ids as binary: little-endian unsigned 32-bit numbers. A null text has none."""
        data, pattern, remembered = self._data, self._pattern, self._remembered

        def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            ids, pieces = _piece_ids(data.value, remembered), regex.compile(pattern)
            for texts in columns:
                yield pa.array([b"".join(map(ids.__getitem__, pieces.findall(t.as_py() or ""))) for t in texts], pa.binary())

        return F.arrow_udf(run, "binary").asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that the ids stand for."""
        data = self._data

        def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens = Vocabulary(data.value).tokens
            for encoded in columns:
                yield pa.array([b"".join(map(tokens.__getitem__, np.frombuffer(e.as_py() or b"", "<u4").tolist()))
                                for e in encoded], pa.binary())

        return F.arrow_udf(run, "binary").asNondeterministic()(ids)


def encode_documents(docs: DataFrame, rank_file: str, remembered: int = REMEMBERED) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of every document. Repeated rows each get a row.
    A null text has no tokens, and a null id stays null.

    A lower ``remembered`` leaves more memory to other work on the same executors and takes more time.
    """
    ids = docs.select("doc_id", Tokenizer(docs.sparkSession, rank_file, remembered=remembered).encode(F.col("text")).alias("ids"))
    return ids.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), "ids")


def token_report(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``, the digest of the bytes decoded from the ids."""
    coder = Tokenizer(docs.sparkSession, rank_file)
    ids = docs.select("doc_id", coder.encode(F.col("text")).alias("ids"))
    both = ids.select("doc_id", "ids", coder.decode(F.col("ids")).alias("decoded"))
    return both.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
