"""In-memory nearest-neighbour search over one task's bounded block of points: metrics, k-d tree and bounding boxes."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Distance matrices are computed in chunks of this many entries to fit in the CPU cache.
MATRIX_ENTRIES = 2**17
# Leaf size grows with point count and dimensionality (pruning is weaker in high dimensions), up to this cap.
MAX_CELL_SIZE = 1024


def chunk_slices(n_rows: int, n_cols: int) -> Iterator[slice]:
    """Return row slices that split a matrix of the given shape into cache-sized chunks."""
    step = max(1, MATRIX_ENTRIES // max(n_cols, 1))
    return (slice(start, start + step) for start in range(0, n_rows, step))


@dataclass(frozen=True)
class Metric:
    """A distance metric and its comparison precision.

    Points are ranked by score (the distance, squared if Euclidean) rounded to `decimals` places, so that
    floating-point noise cannot break a tie. The last `categories` coordinates are category codes; each
    mismatch adds 2 to the score, as two differing one-hot indicators.
    """

    name: str = "euclidean"
    decimals: int = 6
    categories: int = 0

    def __post_init__(self) -> None:
        if self.name not in ("euclidean", "manhattan", "chebyshev"):
            raise ValueError(f"unknown metric {self.name!r}")

    def distance(self, score: np.ndarray) -> np.ndarray:
        return np.sqrt(score) if self.name == "euclidean" else score

    def widen(self, score: np.ndarray) -> np.ndarray:
        """Return an upper bound on the scores that could tie with `score` after rounding."""
        return score * (1 + 1e-12) + 2 * 10.0**-self.decimals

    def score(self, diffs: np.ndarray) -> np.ndarray:
        """Compute the score for each row of absolute coordinate differences."""
        numeric_diffs = diffs[:, : diffs.shape[1] - self.categories]
        if self.name == "euclidean":
            total = np.einsum("ij,ij->i", numeric_diffs, numeric_diffs)
        else:
            total = (
                numeric_diffs.sum(axis=1)
                if self.name == "manhattan"
                else numeric_diffs.max(axis=1)
            )
        return (
            total + 2.0 * (diffs[:, -self.categories :] > 0).sum(axis=1)
            if self.categories
            else total
        )

    def score_matrix(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return pairwise scores between two point sets and a floating-point error bound per left point."""
        n_numeric = left.shape[1] - self.categories
        if self.name == "euclidean":
            a = left[:, :n_numeric] - right[0, :n_numeric]
            b = right[:, :n_numeric] - right[0, :n_numeric]
            norms_a = np.einsum("ij,ij->i", a, a)
            norms_b = np.einsum("ij,ij->i", b, b)
            scores = a @ (-2 * b.T)
            scores += norms_a[:, None]
            scores += norms_b
            error = 1e-13 * (norms_a + norms_b.max())
        else:
            combine = np.add if self.name == "manhattan" else np.maximum
            scores = np.zeros((len(left), len(right)))
            error = np.zeros(len(left))
            for left_col, right_col in zip(left.T[:n_numeric], right.T.copy()):
                diffs = left_col[:, None] - right_col
                combine(scores, np.abs(diffs, out=diffs), out=scores)
        if self.categories:
            mismatches = np.zeros(scores.shape, np.int16)
            for left_col, right_col in zip(
                left.T[n_numeric:], right.T[n_numeric:].copy()
            ):
                mismatches += left_col[:, None] != right_col
            scores += 2 * mismatches
        return scores, error


class KDTree(NamedTuple):
    """A k-d tree split at the median of the axis with the largest spread; node i has children 2i+1 and 2i+2."""

    axis: np.ndarray
    cut: np.ndarray

    @classmethod
    def split(
        cls, points: np.ndarray, leaf_size: float, categories: int = 0
    ) -> tuple[KDTree, list[np.ndarray]]:
        """Build a tree with at most `leaf_size` points per leaf and return it with each leaf's row indices."""
        axes = []
        thresholds = []
        leaf_rows = [np.arange(len(points))]
        for _ in range(max(0, math.ceil(math.log2(len(points) / max(leaf_size, 2))))):
            child_rows = []
            for rows in leaf_rows:
                spread = points[rows].std(axis=0)
                if categories:
                    spread[-categories:] = (
                        np.ptp(points[rows, -categories:], axis=0) > 0
                    )
                axes.append(spread.argmax())
                middle = len(rows) // 2
                values = points[rows, axes[-1]]
                order = np.argpartition(values, middle - 1)
                median = values[order[middle - 1]]
                # Points equal to the median may fall in both children; `locate` picks the one with more of them.
                ties_go_left = (values < median).sum() + (
                    values <= median
                ).sum() <= len(rows)
                thresholds.append(
                    median if ties_go_left else np.nextafter(median, -np.inf)
                )
                child_rows += [rows[order[:middle]], rows[order[middle:]]]
            leaf_rows = child_rows
        return cls(np.array(axes, dtype=int), np.array(thresholds)), leaf_rows

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf index for each point."""
        node = np.zeros(len(points), dtype=np.int64)
        rows = np.arange(len(points))
        for _ in range(len(self.cut).bit_length()):
            node = 2 * node + 1 + (points[rows, self.axis[node]] > self.cut[node])
        return node - len(self.cut)


class BoundingBoxes(NamedTuple):
    """The bounding box of the points under each node of a `KDTree`."""

    low: np.ndarray
    high: np.ndarray

    @classmethod
    def around(cls, low: np.ndarray, high: np.ndarray) -> BoundingBoxes:
        """Build the boxes bottom-up from the leaf bounds. An empty leaf has low=+inf and high=-inf."""
        lows, highs = [low], [high]
        while len(lows[0]) > 1:
            lows.insert(0, np.minimum(lows[0][::2], lows[0][1::2]))
            highs.insert(0, np.maximum(highs[0][::2], highs[0][1::2]))
        return cls(np.vstack(lows), np.vstack(highs))

    def within(
        self, points: np.ndarray, limit: np.ndarray, metric: Metric
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the points whose score to its box is at most `limit`.

        The caller may lower `limit` in place during iteration.
        """
        first_leaf = len(self.low) // 2
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            queries = points[rows]
            diffs = np.maximum(
                np.maximum(self.low[node] - queries, queries - self.high[node]), 0
            )
            rows = rows[metric.score(diffs) <= limit[rows]]
            if len(rows) and node >= first_leaf:
                yield node - first_leaf, rows
            elif len(rows):
                stack += [(2 * node + 1, rows), (2 * node + 2, rows)]


def top_k_per_query(
    query_idx: np.ndarray, scores: np.ndarray, keys: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top k candidates, ordered by query, score and key."""
    # Sorting one integer is several times faster than a three-column sort, so only ties are also sorted by key.
    rank = query_idx * len(scores) + np.unique(scores, return_inverse=True)[1]
    order = np.argsort(rank)
    equal = np.diff(rank[order], prepend=-1, append=-1) == 0
    tied = equal[1:] | equal[:-1]
    order[tied] = order[tied][np.lexsort((keys[order[tied]], rank[order[tied]]))]
    counts = np.bincount(query_idx)
    return order[
        np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts) < k
    ]


class PointBlock:
    """Keyed points indexed by a k-d tree, so that a search can prune distant leaves."""

    def __init__(
        self, keys: np.ndarray, points: np.ndarray, k: int, metric: Metric
    ) -> None:
        self.keys = keys
        self.points = points
        self.k = k
        self.metric = metric
        leaf_size = max(
            4 * k, min(max(32 * points.shape[1], math.sqrt(len(points))), MAX_CELL_SIZE)
        )
        self.cells, self.members = KDTree.split(points, leaf_size, metric.categories)
        self.boxes = BoundingBoxes.around(
            np.array([points[rows].min(axis=0) for rows in self.members]),
            np.array([points[rows].max(axis=0) for rows in self.members]),
        )

    def _candidates(
        self, queries: np.ndarray, limit: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (query, point) indices covering each query's k nearest neighbours, including ties."""
        top_scores = np.full((len(queries), self.k), np.inf)
        candidates = []

        def scan_leaf(leaf: int, rows: np.ndarray) -> None:
            leaf_rows = self.members[leaf]
            for batch in (
                rows[chunk] for chunk in chunk_slices(len(rows), len(leaf_rows))
            ):
                scores, error = self.metric.score_matrix(
                    queries[batch], self.points[leaf_rows]
                )
                in_range = scores.min(axis=1) - error <= limit[batch]
                batch = batch[in_range]
                scores = scores[in_range]
                error = error[in_range, None]
                top_scores[batch] = np.partition(
                    np.hstack([top_scores[batch], scores + error]), self.k - 1
                )[:, : self.k]
                limit[batch] = np.minimum(
                    limit[batch], self.metric.widen(top_scores[batch, -1])
                )
                row, column = np.nonzero(scores <= limit[batch, None] + error)
                candidates.append(
                    (batch[row], leaf_rows[column], scores[row, column] - error[row, 0])
                )

        query_leaves = self.cells.locate(queries)
        order = np.argsort(query_leaves, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(query_leaves[order])) + 1):
            scan_leaf(query_leaves[rows[0]], rows)
        for leaf, rows in self.boxes.within(queries, limit, self.metric):
            scan_leaf(leaf, rows[query_leaves[rows] != leaf])
        query_idx, point_idx, lower_bounds = map(np.concatenate, zip(*candidates))
        within_limit = lower_bounds <= limit[query_idx]
        return query_idx[within_limit], point_idx[within_limit]

    def nearest(
        self, queries: np.ndarray, limit: np.ndarray | float = np.inf
    ) -> tuple[np.ndarray, ...]:
        """Find each query's k nearest neighbours with a score within `limit`.

        Return query indices, point indices and scores, ordered by query, score and key.
        """
        query_idx, point_idx = self._candidates(
            queries, np.full(len(queries), limit, dtype=float)
        )
        scores = np.empty(len(query_idx))
        for chunk in chunk_slices(len(query_idx), queries.shape[1]):
            scores[chunk] = self.metric.score(
                np.abs(queries[query_idx[chunk]] - self.points[point_idx[chunk]])
            )
        top_k = top_k_per_query(
            query_idx, scores.round(self.metric.decimals), self.keys[point_idx], self.k
        )
        return query_idx[top_k], point_idx[top_k], scores[top_k]


def nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the squared Euclidean distance to it."""
    nearest_idx = np.empty(len(points), dtype=np.int64)
    sq_distances = np.empty(len(points))
    # A point's own norm is constant across centres, so one matrix product with a row of squared norms ranks them.
    shifted = centres - centres[0]
    factors = np.vstack([-2 * shifted.T, Metric().score(shifted)])
    for chunk in chunk_slices(len(points), max(factors.shape)):
        batch = points[chunk]
        nearest_idx[chunk] = (
            np.column_stack([batch - centres[0], np.ones(len(batch))]) @ factors
        ).argmin(axis=1)
        sq_distances[chunk] = Metric().score(batch - centres[nearest_idx[chunk]])
    return nearest_idx, sq_distances
