"""Near-duplicate documents by SimHash fingerprints, linked by meeting in the middle.

Every distinct fingerprint emits all variants within half the radius; two
fingerprints within the radius share a variant. Where the radius ``r`` is odd,
half is not a whole number. A pair exactly ``r`` bits apart then has one
fingerprint with an even and one with an odd number of set bits, so it is
enough that odd ones emit within ``(r + 1) / 2`` bits and even ones within
``(r - 1) / 2``.

Variants are dealt to buckets by a hash and travel as packed differences, about
seven bytes each. A bucket's expected size does not grow with the table, and no
variant is shared by more fingerprints than a ball has points. Each fingerprint stands for all documents that share it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkgraph.llm.columns import any_columns
from inkgraph.operators.components import component_stars
from inkgraph.runtime import saved

SHINGLE_WORDS, MOST_BITS, SEED = 3, 3, 42
#: Bits set in each value of a byte, lowest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
POWERS = np.uint64(1) << np.arange(64, dtype=np.uint64)
#: Fingerprints for each task and for each step of it, and variants for each bucket.
TASK_PRINTS, STEP_PRINTS, BUCKET_VARIANTS = 8192, 2048, 2 << 20
#: Spreads variants over buckets, and its inverse modulo 2^64.
SPREAD = 0x9E3779B97F4A7C15
GATHER = pow(SPREAD, -1, 1 << 64)


def fingerprint(raw: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles, as a signed 64-bit number; 0 if it has no words."""
    words = (raw or b"").lower().split()  # both touch ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = np.array([xxhash.xxh64_intdigest(joined, SEED)], np.uint64)
    else:
        starts = [0, *accumulate(len(w) + 1 for w in words)]
        digest = xxhash.xxh64_intdigest
        n = len(words) - shingle_words + 1
        hashes = np.fromiter((digest(joined[a:b - 1], SEED) for a, b in zip(starts, starts[shingle_words:])), np.uint64, n)
    by_byte = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(by_byte[:, i], minlength=256) @ BYTE_BITS for i in range(8)])
    return int(POWERS[2 * ones > len(hashes)].sum(dtype=np.uint64).astype(np.int64))


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    def compute(raw: pa.Array) -> pa.Array:
        return pa.array([fingerprint(v.as_py(), shingle_words) for v in raw], pa.int64())

    return F.arrow_udf(compute, "long")(text.cast("binary"))


def _flips(most: int) -> np.ndarray:
    """All 64-bit values with up to ``most`` set bits, those with fewer first."""
    return np.array([sum(1 << b for b in bits) for n in range(most + 1) for bits in combinations(range(64), n)], np.uint64)


def _packed(values: np.ndarray) -> list[bytes]:
    """The numbers' first bytes, their second ones and so on, each compressed: in small numbers the high ones vary little."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return [compress(plane.tobytes()) for plane in values.view(np.uint8).reshape(-1, values.itemsize).T]


def _unpacked(planes: pa.ListScalar, kind: type) -> np.ndarray:
    expand = zstandard.ZstdDecompressor().decompress
    return np.stack([np.frombuffer(expand(p), np.uint8) for p in planes.as_py()], axis=1).view(kind).ravel()


def _balls(prints: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Spread variants of the fingerprints in rising order, and which flip made each."""
    odd = np.bitwise_count(prints) % 2 == 1
    spread, flips = [], []
    for side, radius in ((~odd, most_bits // 2), (odd, (most_bits + 1) // 2)):
        ball = _flips(radius)
        spread.append((prints[side, None] ^ ball).ravel() * np.uint64(SPREAD))
        flips.append(np.tile(np.arange(len(ball), dtype=np.uint32), int(side.sum())))
    spread, flips = np.concatenate(spread), np.concatenate(flips)
    order = np.argsort(spread)
    return spread[order], flips[order]


def _met(spread: np.ndarray, flip: np.ndarray, most_bits: int, every: bool) -> tuple[np.ndarray, np.ndarray]:
    """Verified pairs of fingerprints that share a variant: all, or each with the one nearest to the variant."""
    order = np.argsort(spread)
    same = spread[order[1:]] == spread[order[:-1]]
    shared = order[np.append(same, False) | np.insert(same, 0, False)]
    shared = shared[np.lexsort((flip[shared], spread[shared]))]
    spread, flip = spread[shared], flip[shared]
    prints = (spread * np.uint64(GATHER)) ^ _flips((most_bits + 1) // 2)[flip]
    new = np.insert(spread[1:] != spread[:-1], 0, True) if len(spread) else np.zeros(0, bool)
    at = np.arange(len(spread))
    place = at - np.maximum.accumulate(np.where(new, at, 0))
    if every:
        steps = ((at[place >= k] - k, at[place >= k]) for k in range(1, int(place.max(initial=0)) + 1))
    else:
        steps = [((at - place)[place > 0], at[place > 0])]
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for a, b in steps:
        a, b = prints[a], prints[b]
        near = np.bitwise_count(a ^ b) <= most_bits
        pairs = np.unique(np.stack([a[near].view(np.int64), b[near].view(np.int64)]), axis=1)
        left.append(pairs.min(axis=0))
        right.append(pairs.max(axis=0))
    return np.concatenate(left), np.concatenate(right)


def close_pairs(prints: DataFrame, most_bits: int = MOST_BITS, every: bool = True) -> DataFrame:
    """Pairs ``(src, dst)`` of distinct fingerprints that differ in at most ``most_bits`` bits.

    Without ``every``, fingerprints that share a variant are linked only to the one nearest to it. That one is
    within ``most_bits`` of both ends of any link that meets there, so the same fingerprints stay connected, and
    pairs grow with the number of variants, not with the square of a dense group.
    """
    count = prints.count()
    ball = (len(_flips(most_bits // 2)) + len(_flips((most_bits + 1) // 2))) // 2
    buckets = -(-count * ball // BUCKET_VARIANTS) or 1
    planes = pa.list_(pa.binary())
    borders = np.array([i * (1 << 64) // buckets for i in range(1, buckets)], np.uint64)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for at in range(0, len(values), STEP_PRINTS):
                spread, flips = _balls(values[at:at + STEP_PRINTS], most_bits)
                edges = [0, *np.searchsorted(spread, borders).tolist(), len(spread)]
                held = [(i, _packed(np.diff(spread[a:b], prepend=np.uint64(0))), _packed(flips[a:b]))
                        for i, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*held), (pa.int64(), planes, planes))], ["bucket", "variants", "flips"])

    def meet(packets: pa.Table) -> pa.Table:
        spread = np.concatenate([np.cumsum(_unpacked(p, np.uint64), dtype=np.uint64) for p in packets["variants"]])
        flips = np.concatenate([_unpacked(p, np.uint32) for p in packets["flips"]])
        return pa.table(dict(zip(("src", "dst"), _met(spread, flips, most_bits, every))))

    dealt = prints.select("fingerprint").repartition(-(-count // TASK_PRINTS) or 1, "fingerprint")
    packets = dealt.mapInArrow(emit, "bucket long, variants array<binary>, flips array<binary>")
    return packets.repartition(-(-buckets // 4), "bucket").groupBy("bucket").applyInArrow(meet, "src long, dst long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest document id reachable by links.

    Texts without words have fingerprint zero and link like any other. Repeated rows each get a row; a null
    id is never a component's id unless the whole component has none. Other columns are left out.
    """
    marked = saved(docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    prints = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    stars = component_stars(close_pairs(prints.select("fingerprint"), most_bits, every=False)).select(
        F.col("id").alias("fingerprint"), F.col("component").alias("centre"))
    grouped = prints.join(stars, "fingerprint", "left").withColumn("centre", F.coalesce("centre", "fingerprint"))
    smallest = grouped.groupBy("centre").agg(F.min("first_id").alias("component_id"))
    named = saved(grouped.join(smallest, "centre").select("fingerprint", "component_id"), "fingerprint_components")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


@any_columns
def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """The document with the smallest id of each group, with all its columns.

    If several rows have that id, one of them stays. Rows without an id cannot be told apart and all stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, most_bits)
    first = groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("n"))
    others = groups.where("doc_id != component_id").select("doc_id", F.lit(0).cast("bigint").alias("n"))
    special = saved(first.where("n > 1").unionByName(others).groupBy(F.col("doc_id").alias("_id")).agg(F.max("n").alias("_n")), "near_copies")
    marked = docs.join(special, F.col("doc_id") == F.col("_id"), "left")
    once = marked.where("_n is null").select(*docs.columns)
    return once.unionByName(marked.where("_n > 1").select(*docs.columns).dropDuplicates(["doc_id"]))
