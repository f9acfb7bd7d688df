"""Removal of lines that recur across documents, with two Bloom filters ahead of the exact check.

Every task marks the lines it sees in one filter and those it sees in a second
document in another. Merged, a line is suspected if two tasks saw it or one saw
it twice. Most lines of a corpus are unique and end there; only suspects are
shuffled, counted exactly, and compared by document id.

The filters have eight bits for each line up to a fixed size, which bounds what
is broadcast. Beyond that size more unique lines are suspected and shuffled;
the result stays the same.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkgraph.llm.columns import any_columns
from inkgraph.runtime import saved

LEAST_CHARS, LEAST_DOCUMENTS = 20, 3
#: Bits of a filter block, the unit in which filters are merged; least and most bits of a filter (128 MB).
BLOCK_BITS, LEAST_BITS, MOST_BITS = 1 << 15, 1 << 20, 1 << 30
PROBES = 4
#: Shared lines that are sent to every task at most, about 40 MB in each Python worker.
MOST_SENT = 1 << 18


def line_key(line: bytes) -> bytes:
    """The line without ASCII white space at its ends and with A-Z in lower case."""
    return line.strip().lower()


def _long_enough(key: bytes, chars: int) -> bool:
    return len(key) >= chars and (len(key) > 4 * chars or len(key.decode("utf-8", "replace")) >= chars)


def _digests(raw: bytes | None, chars: int) -> list[bytes]:
    """128-bit digests of the document's distinct keys that are long enough."""
    keys = set(map(line_key, (raw or b"").split(b"\n")))
    return [xxhash.xxh3_128_digest(k) for k in keys if _long_enough(k, chars)]


def _probes(digests: np.ndarray, bits: int) -> np.ndarray:
    """Bit positions of each digest, given as rows of two unsigned 64-bit numbers."""
    steps = np.arange(PROBES, dtype=np.uint64)
    return (digests[:, :1] + steps * (digests[:, 1:] | np.uint64(1))) & np.uint64(bits - 1)


def _as_numbers(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, 2)


def _blocks(positions: np.ndarray, seen: int) -> Iterator[dict]:
    """Compressed filter blocks that hold the given bit positions."""
    positions = np.unique(positions)
    numbers = (positions // BLOCK_BITS).astype(np.int64)
    for part in np.split(positions, np.flatnonzero(np.diff(numbers)) + 1) if len(positions) else []:
        block = np.zeros(BLOCK_BITS, np.uint8)
        block[(part % BLOCK_BITS).astype(np.int64)] = 1
        yield {"block": int(part[0] // BLOCK_BITS), "seen": seen, "bits": zlib.compress(np.packbits(block, bitorder="little").tobytes(), 1)}


BLOCK_SCHEMA = pa.schema([("block", pa.int32()), ("seen", pa.int32()), ("bits", pa.binary())])


def _mark(batches: Iterator[pa.RecordBatch], bits: int, chars: int) -> Iterator[pa.RecordBatch]:
    """Filter blocks of a task's lines: ``seen`` is 1 for all lines, 2 for those in more than one document."""
    for batch in batches:
        digests = [d for raw in batch.column(0) for d in _digests(raw.as_py(), chars)]
        if digests:
            distinct, counts = np.unique(_as_numbers(digests), axis=0, return_counts=True)
            rows = [*_blocks(_probes(distinct, bits).ravel(), 1), *_blocks(_probes(distinct[counts > 1], bits).ravel(), 2)]
            yield pa.RecordBatch.from_pylist(rows, BLOCK_SCHEMA)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge sorted filter blocks one by one: a bit is set twice if two blocks set it once, or one did twice."""
    number, once, twice = -1, 0, 0
    done: list[dict] = []

    def close() -> None:
        if twice:
            done.append({"block": number, "seen": 2, "bits": zlib.compress(twice.to_bytes(BLOCK_BITS // 8, "little"), 1)})

    for batch in batches:
        for block, seen, packed in zip(*(c.to_pylist() for c in batch.columns)):
            if block != number:
                close()
                number, once, twice = block, 0, 0
            bits = int.from_bytes(zlib.decompress(packed), "little")
            if seen == 2:
                twice |= bits
            else:
                twice |= once & bits
                once |= bits
        yield pa.RecordBatch.from_pylist(done, BLOCK_SCHEMA)
        done.clear()
    close()
    yield pa.RecordBatch.from_pylist(done, BLOCK_SCHEMA)


def twice_seen_filter(texts: DataFrame, lines: int, chars: int) -> bytearray:
    """The filter of lines suspected to be in two documents; ``texts`` has one binary column."""
    bits = min(MOST_BITS, max(LEAST_BITS, 1 << (8 * lines).bit_length()))
    schema = "block int, seen int, bits binary"
    marked = texts.mapInArrow(lambda b: _mark(b, bits, chars), schema)
    merged = marked.repartition("block").sortWithinPartitions("block").mapInArrow(_merge, schema)
    out = bytearray(bits // 8)
    for row in merged.toLocalIterator():
        at = row["block"] * BLOCK_BITS // 8
        out[at:at + BLOCK_BITS // 8] = zlib.decompress(row["bits"])
    return out


def shared_lines(docs: DataFrame, chars: int = LEAST_CHARS, least: int = LEAST_DOCUMENTS) -> tuple[DataFrame, DataFrame]:
    """Lines in at least ``least`` documents as ``(key, keeper)``, and suspected lines as ``(key, doc_id)``.

    Keys are digests; the keeper is the document with the largest id, the only one where the line stays.
    """
    spark = docs.sparkSession
    text = F.col("text")
    breaks = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    lines = int(docs.agg(F.coalesce(F.sum(breaks + 1), F.lit(0))).head()[0])
    suspected = spark.sparkContext.broadcast(bytes(twice_seen_filter(docs.select(text.cast("binary")), lines, chars)))

    def suspects(raw: pa.Array) -> pa.Array:
        bits = np.frombuffer(suspected.value, np.uint8)
        out = []
        for value in raw:
            digests = _digests(value.as_py(), chars)
            if digests:
                p = _probes(_as_numbers(digests), len(bits) * 8)
                hit = ((bits[(p >> np.uint64(3)).astype(np.int64)] >> (p & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1)
                digests = [d for d, h in zip(digests, hit) if h]
            out.append(digests)
        return pa.array(out, pa.list_(pa.binary()))

    pairs = saved(docs.select("doc_id", F.explode(F.arrow_udf(suspects, "array<binary>")(text.cast("binary"))).alias("key"))
                  .groupBy("key", "doc_id").agg(F.lit(1).alias("seen")), "suspected_lines")
    shared = saved(pairs.groupBy("key").agg(F.count("doc_id").alias("documents"), F.max("doc_id").alias("keeper"))
                   .where(F.col("documents") >= least).select("key", "keeper"), "shared_lines")
    return shared, pairs.select("key", "doc_id")


def _without(raw: pa.Array, lost: Iterable[Callable[[bytes], bool] | None]) -> pa.Array:
    """Each text without the lines whose digest it loses, and its counts. A text that loses none is not repeated."""
    kept, n_lines, n_dropped = [], [], []
    for value, is_lost in zip(raw, lost):
        lines = (value.as_py() or b"").split(b"\n")
        left = [line for line in lines if not is_lost(xxhash.xxh3_128_digest(line_key(line)))] if is_lost else lines
        kept.append(b"\n".join(left) if len(left) < len(lines) else None)
        n_lines.append(len(lines))
        n_dropped.append(len(lines) - len(left))
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], ["kept", "n_lines", "n_dropped"])


CLEANED = "struct<kept:binary,n_lines:long,n_dropped:long>"


def _cleaned(docs: DataFrame, chars: int, least: int, most_sent: int) -> DataFrame:
    """``docs`` with a struct ``_lines``: the text that is left, as binary, or null if that is all, and its counts.

    Up to ``most_sent`` shared lines go to every task, and texts stay where they are read. If there are
    more, each document is joined with the lines it loses.
    """
    shared, pairs = shared_lines(docs, chars, least)
    text = F.col("text").cast("binary")
    if shared.count() <= most_sent:
        keepers = docs.sparkSession.sparkContext.broadcast({bytes(r["key"]): r["keeper"] for r in shared.collect()})

        def clean(raw: pa.Array, ids: pa.Array) -> pa.Array:
            found = keepers.value
            return _without(raw, (None if i is None else lambda key, i=i: found.get(key, i) > i for i in ids.to_pylist()))

        return docs.withColumn("_lines", F.arrow_udf(clean, CLEANED)(text, F.col("doc_id")))

    lost = pairs.join(shared, "key").where(F.col("doc_id") < F.col("keeper")).groupBy(F.col("doc_id").alias("_lost_id")).agg(
        F.collect_list("key").alias("_lost_keys"))

    def clean_joined(raw: pa.Array, keys: pa.Array) -> pa.Array:
        return _without(raw, (set(k).__contains__ if k else None for k in keys.to_pylist()))

    return docs.join(saved(lost, "lost_lines"), F.col("doc_id") == F.col("_lost_id"), "left").withColumn(
        "_lines", F.arrow_udf(clean_joined, CLEANED)(text, F.col("_lost_keys"))).drop("_lost_id", "_lost_keys")


def line_report(docs: DataFrame, chars: int = LEAST_CHARS, least: int = LEAST_DOCUMENTS,
                most_sent: int = MOST_SENT) -> DataFrame:
    """``doc_id``, ``n_lines`` before, ``n_dropped`` and ``kept_sha256`` of the text that is left.

    A null text is one empty line. Rows with one id are one document: they lose and keep the same lines.
    Rows without an id lose nothing and do not count as documents. Other columns are left out.
    """
    done = _cleaned(docs.select("doc_id", "text"), chars, least, most_sent)
    left = F.coalesce(F.col("_lines.kept"), F.col("text").cast("binary"), F.lit("").cast("binary"))
    return done.select("doc_id", "_lines.n_lines", "_lines.n_dropped", F.sha2(left, 256).alias("kept_sha256"))


@any_columns
def drop_repeated_lines(docs: DataFrame, chars: int = LEAST_CHARS, least: int = LEAST_DOCUMENTS,
                        most_sent: int = MOST_SENT) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; documents that lose every line go.

    A null text stays as it is. A row without an id keeps its lines or loses them like any other.
    """
    done = _cleaned(docs, chars, least, most_sent)
    return done.where("_lines.n_dropped < _lines.n_lines").withColumn(
        "text", F.coalesce(F.col("_lines.kept").cast("string"), F.col("text"))).select(*docs.columns)
