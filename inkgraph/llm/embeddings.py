"""Near-duplicate vectors: a subspace pigeonhole join.

Unit vectors with cosine ``c`` or more lie within a squared distance of
``2 - 2c``. After a random rotation the dimensions are split into blocks; in at
least one block the pair is then within that budget times the block's share of
the dimensions. Only pairs that keep some block's budget are verified on the
original vectors.

Equal vectors are compared once, with their number. The distinct ones are saved
in parts of bounded size, and every pair of parts is one comparison. Tasks read
the parts from where they were saved, so nothing is shuffled for the comparisons
and the disk used grows with the table. Links are summed up where they are found:
a count per vector, and one link per vector to the smallest one it is connected
to there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkgraph.operators.components import component_stars
from inkgraph.runtime import saved

COSINE = 0.95
#: Dimensions of a block.
BLOCK = 32
#: Vectors in a part, and how many of them are compared with another part at once.
PART, STEP = 4096, 512
SLACK = 1e-5  # for rounding in single precision and in the rotation


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # keeps the squares of very large and small numbers finite
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _rotation(n: int) -> np.ndarray:
    """A random rotation of ``n`` dimensions, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(7).standard_normal((n, n)))
    return q * np.sign(np.diag(r))


def _blocks(n: int, budget: float) -> list[tuple[slice, float]]:
    """Dimensions and squared-distance budget of each block."""
    return [(slice(a, min(a + BLOCK, n)), budget * (min(a + BLOCK, n) - a) / n + SLACK) for a in range(0, n, BLOCK)]


def _stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For linked ids ``a`` and ``b``: every id that occurs, and the smallest id connected to it."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    label = np.arange(len(ids))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return ids, ids[label]
        label = new


def _near(x: np.ndarray, y: np.ndarray, budget: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the pairs of rotated unit vectors that keep the budget of at least one block."""
    sides = []
    for dims, most in _blocks(x.shape[1], budget):
        # half the squared distance as one product: |x|^2 / 2 + |y|^2 / 2 - x.y
        u, v = x[:, dims], y[:, dims]
        half = lambda w: (w * w).sum(axis=1, keepdims=True) / 2
        sides.append((np.hstack([-u, half(u), np.ones((len(u), 1))]).astype(np.float32),
                      np.hstack([v, np.ones((len(v), 1)), half(v)]).astype(np.float32).T.copy(), most / 2))
    for at in range(0, len(x), STEP):
        within = np.zeros((min(STEP, len(x) - at), len(y)), bool)
        for u, v, most in sides:
            within |= u[at:at + STEP] @ v <= most
        i, j = np.divmod(np.flatnonzero(within), len(y))
        for k in range(0, len(i), 1 << 16):
            yield i[k:k + (1 << 16)] + at, j[k:k + (1 << 16)]


def _links(left: pa.StructArray, right: pa.StructArray, same: bool, cosine: float) -> pa.RecordBatch | None:
    """Links between two parts, or within one: how many copies each vector links with, and a star per connected group."""
    (ids, copies, u), (others, more, v) = (
        (part.field("vec_id").to_numpy(), part.field("copies").to_numpy(), part.field("embedding").flatten().to_numpy().reshape(len(part), -1))
        for part in (left, right))
    if u.shape[1] != v.shape[1]:
        return None
    u, v = _unit(u), _unit(v)
    turn = _rotation(u.shape[1])
    counts, back, pairs = np.zeros(len(ids), np.int64), np.zeros(len(others), np.int64), []
    for i, j in _near(u @ turn, v @ turn, 2 - 2 * cosine):
        ok = np.einsum("ij,ij->i", u[i], v[j]) >= cosine
        if same:
            ok &= i < j
        i, j = i[ok], j[ok]
        np.add.at(counts, i, more[j])
        np.add.at(back, j, copies[i])
        pairs.append(np.stack(_stars(ids[i], others[j])))
    if not pairs:
        return None
    members, centres = _stars(*np.concatenate(pairs, axis=1))
    a, b = np.flatnonzero(counts), np.flatnonzero(back)
    linked = np.concatenate([ids[a], others[b]])
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate([linked, members])), pa.array(np.concatenate([counts[a], back[b], np.zeros(len(members), np.int64)])),
        pa.array(np.concatenate([linked, centres]))], ["vec_id", "n_links", "centre"])


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors with at least this cosine), ``component_id`` and ``kept``.

    ``component_id`` is the smallest id reachable by links, and the vector with that id is kept. Vectors that
    are null, zero, or hold nulls or non-finite numbers link with nothing, nor do vectors of different
    lengths. Rows that repeat an id count as one vector, the smallest; rows without an id are left out.
    """
    x = F.col("embedding")
    given = saved(vectors.where(F.col("vec_id").isNotNull()).groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")), "vectors")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    sound = given.where(x.isNotNull() & F.coalesce(sound, F.lit(False)))
    distinct = saved(sound.groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "distinct_vectors")
    parts = -(-distinct.count() // PART) or 1
    row = F.struct(F.col("first_id").alias("vec_id"), "copies", "embedding")
    dealt = saved(distinct.groupBy(F.size("embedding").alias("dims"), F.pmod(F.xxhash64("first_id"), F.lit(parts)).alias("part")).agg(
        F.collect_list(row).alias("rows")), "vector_parts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right, same in zip(*batch.columns):
                found = _links(left.values, right.values, same.as_py(), cosine)
                if found is not None:
                    yield found

    a, b = dealt.alias("a"), dealt.alias("b").hint("shuffle_replicate_nl")
    place = lambda side: F.struct(f"{side}.dims", f"{side}.part")
    found = saved(a.join(b, place("a") <= place("b")).select("a.rows", F.col("b.rows").alias("others"), (place("a") == place("b")).alias("same"))
                  .mapInArrow(compare, "vec_id long, n_links long, centre long"), "vector_links")
    links = found.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("n_links").alias("n_links"))
    stars = component_stars(found.select(F.col("vec_id").alias("src"), F.col("centre").alias("dst"))).withColumnRenamed("id", "first_id")
    classes = distinct.join(links, "first_id", "left").join(stars, "first_id", "left").select(
        "embedding", (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"), F.coalesce("component", "first_id").alias("component"))
    linked = sound.join(classes, "embedding").where("n_links > 0").select("vec_id", "n_links", "component")
    component = F.coalesce("component", "vec_id")
    return given.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
