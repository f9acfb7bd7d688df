"""Hard negatives: rows of another label that score nearly as high as a row of the same label.

Each tile of rows is held in an inverted multi-index. The dimensions are cut
into two halves, each with a codebook; a pair of codes is a cell. For an
anchor, a half's score is at most its product with the code's centre plus the
anchor's length times the code's radius. A heap visits cells from the highest
sum of the two bounds down, and stops when no cell left can change the answer:
every window has its rows, all above the next bound, or lies wholly above it.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkgraph.llm.tiles import best, dealt, flat, whole_numbers
from inkgraph.runtime import saved

#: Codes for each half, rows that the codebooks are fitted on, and passes over them.
CODES, SAMPLE, PASSES = 16, 4096, 10
#: Rows scored before the first look at whether to stop. Each later portion is twice as large.
PORTION = 256


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix, with zeros behind shorter ones."""
    values, lengths = flat(column)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def _fit(points: np.ndarray) -> np.ndarray:
    """Centres of up to ``CODES`` groups of points."""
    centres = np.unique(points, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(CODES, len(centres))).astype(int)]
    for _ in range(PASSES):
        code = _nearest(points, centres)
        centres = np.stack([points[code == c].mean(axis=0) for c in np.unique(code)])
    return centres


def codebooks(rows: DataFrame) -> list[np.ndarray]:
    """A codebook for each half of the dimensions, fitted on ``SAMPLE`` rows; every row is indexed and scored."""
    width = max(2, rows.agg(F.max(F.size("weights"))).head()[0] or 0)
    sample = rows.select("weights").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    points = _matrix(sample["weights"], width).astype(float)
    return [_fit(half) if len(half) else half for half in np.split(points, [width // 2], axis=1)]


class MultiIndex:
    """Rows of a tile by cell."""

    def __init__(self, vectors: np.ndarray, books: list[np.ndarray]):
        self.books, self.cut = books, books[0].shape[1]
        codes, self.radii = [], []
        for half, book in zip(np.split(vectors.astype(float), [self.cut], axis=1), books):
            code = _nearest(half, book)
            radius = np.full(len(book), -np.inf)  # codes that no row has are never visited
            np.maximum.at(radius, code, np.sqrt(((half - book[code]) ** 2).sum(axis=1)))
            codes.append(code)
            self.radii.append(radius)
        cell = codes[0] * len(books[1]) + codes[1]
        self.order = np.argsort(cell, kind="stable")
        self.starts = np.searchsorted(cell[self.order], np.arange(len(books[0]) * len(books[1]) + 1)).tolist()

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Portions of rows, each with a bound on the scores of all rows that follow."""
        bounds, codes = [], []
        for half, book, radius in zip(np.split(anchor.astype(float), [self.cut]), self.books, self.radii):
            most = np.where(np.isfinite(radius), book @ half + np.linalg.norm(half) * np.maximum(radius, 0), -np.inf)
            order = np.argsort(-most, kind="stable")[:np.isfinite(most).sum()]
            codes.append(order.tolist())
            bounds.append(most[order].tolist())
        slack = 1 + 1e-9 * sum(abs(b) for half in bounds for b in half)  # for rounding
        (u, v), (first, second) = bounds, codes
        heap, rows, held, portion = [(-u[0] - v[0], 0, 0)], [], 0, PORTION
        while heap:
            _, i, j = heappop(heap)
            cell = first[i] * len(self.books[1]) + second[j]
            start, end = self.starts[cell], self.starts[cell + 1]
            if end > start:
                rows.append(self.order[start:end])
                held += end - start
            if j + 1 < len(v):
                heappush(heap, (-u[i] - v[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(u):
                heappush(heap, (-u[i + 1] - v[0], i + 1, 0))
            if rows and (held >= portion or not heap):
                yield np.concatenate(rows), slack - heap[0][0] if heap else -np.inf
                rows, held, portion = [], 0, 2 * portion


class Tile:
    """All rows of a tile, by ascending id, ready to be scored against anchors."""

    def __init__(self, rows: pa.Table, books: list[np.ndarray]):
        rows = rows.sort_by("vec_id")
        self.width = sum(b.shape[1] for b in books)
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = _matrix(rows["weights"], self.width)
        # products of numbers this small are exact in double precision, which is faster
        self.exact = (self.vectors.astype(float) ** 2).sum(axis=1).max() < 2**52
        self.numbers = self.vectors.astype(float) if self.exact else self.vectors
        self.index = MultiIndex(self.vectors, books)

    def highest(self, anchor: np.ndarray, wanted: np.ndarray, windows: list[tuple[int, int]], k: int):
        """For each window ``(most, percent)``, the ``k`` best ``wanted`` rows that score at most ``most`` and at
        least ``percent`` of it: positions and scores."""
        small = self.exact and float((anchor.astype(float) ** 2).sum()) < 2**52
        anchor_numbers, numbers = (anchor.astype(float), self.numbers) if small else (anchor, self.vectors)
        none = np.zeros(0, np.int64)
        found = [(none, none)] * len(windows)
        open_windows = {w for w, (most, percent) in enumerate(windows) if 100 * most >= percent * most}
        for rows, bound in self.index.visit(anchor):
            if not open_windows:
                break
            rows = rows[wanted[rows]]
            scores = (numbers[rows] @ anchor_numbers).astype(np.int64)
            for w in list(open_windows):
                most, percent = windows[w]
                least = -(-percent * most // 100)
                fit = (scores <= most) & (scores >= least)
                at, s = np.concatenate([found[w][0], rows[fit]]), np.concatenate([found[w][1], scores[fit]])
                by_id = np.argsort(at)
                top = by_id[best(s[by_id], k)]
                found[w] = at[top], s[top]
                if bound < least or len(top) == k and s[top].min() > bound:
                    open_windows.discard(w)
        return found


#: A window without limits: scores are below 2 ** 60 in size.
ANY = 2**61, -100


def _positives(anchors: pa.Table, rows: pa.Table, books, k: int) -> pa.Table:
    found = [(np.zeros(0, np.int64),) * 3]
    if len(anchors) and len(rows):
        tile = Tile(rows, books)
        vectors = _matrix(anchors["weights"], tile.width)
        for anchor, label, vector in zip(anchors["anchor_id"].to_pylist(), anchors["label"].to_pylist(), vectors):
            (at, scores), = tile.highest(vector, (tile.labels == label) & (tile.ids != anchor), [ANY], k)
            found.append((np.full(len(at), anchor), tile.ids[at], scores))
    return pa.table([np.concatenate(c) for c in zip(*found)], ["anchor_id", "positive_id", "positive_score"])


def _negatives(anchors: pa.Table, rows: pa.Table, books, k: int, percent: int) -> pa.Table:
    found = [(np.zeros(0, np.int64),) * 5]
    if len(anchors) and len(rows):
        tile = Tile(rows, books)
        vectors = _matrix(anchors["weights"], tile.width)
        columns = [anchors[c].to_pylist() for c in ("anchor_id", "label", "positives")]
        for anchor, label, positives, vector in zip(*columns, vectors):
            windows = [(p["positive_score"], percent) for p in positives]
            for p, (at, scores) in zip(positives, tile.highest(vector, tile.labels != label, windows, k)):
                same = lambda x: np.full(len(at), x, np.int64)
                found.append((same(anchor), same(p["positive_id"]), tile.ids[at], same(p["positive_score"]), scores))
    return pa.table([np.concatenate(c) for c in zip(*found)],
                    ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])


def hard_negatives(vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: int = 256) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.

    Anchors are the rows whose id is divisible by ``every``. Their positives are the best other rows of the same
    label. For each positive, the negatives are the best rows of other labels that score at most as high and at
    least ``percent`` of it. Scores are inner products of the components times ``scale``, rounded down; equal ones
    go to smaller ids. The shorter of two vectors counts as having zeros at its end.

    Rows with a null label or vector, or with null or non-finite components, take no part; see
    :func:`inkgraph.llm.tiles.whole_numbers` for repeated ids and very long vectors.
    """
    rows = saved(whole_numbers(vectors.select("vec_id", "label", "embedding"), scale), "labelled_vectors")
    books = codebooks(rows)
    anchors = rows.where(F.col("vec_id") % every == 0).withColumnRenamed("vec_id", "anchor_id")
    ranked = lambda keys, score, row: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), row))
    alike = dealt(anchors, "anchor_id", rows).applyInArrow(
        lambda a, r: _positives(a, r, books, positives), "anchor_id long, positive_id long, positive_score long")
    alike = alike.withColumn("n", ranked(["anchor_id"], "positive_score", "positive_id")).where(F.col("n") <= positives)
    chosen = alike.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    paired = saved(anchors.join(chosen, "anchor_id"), "anchors")
    found = dealt(paired, "anchor_id", rows).applyInArrow(
        lambda a, r: _negatives(a, r, books, negatives, percent),
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return found.withColumn("rank", ranked(["anchor_id", "positive_id"], "negative_score", "negative_id")).where(
        F.col("rank") <= negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
