"""k-means for multiple values of k using shared scans, and Ward hierarchical clustering built on top of it."""

from __future__ import annotations

import warnings
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tablewright.errors import InvalidTrainingDataError
from tablewright.functions.draws import DEFAULT_SEED, random_exponential
from tablewright.functions.vectors import FEATURES, KEY, map_vectors, to_matrix
from tablewright.operators.geometry import Metric, nearest_centres, chunk_slices
from tablewright.operators.partials import Partials, pack, sum_partials, unpack
from tablewright.operators.sampling import bottom_k_sample
from tablewright.runtime import cached, materialize

INIT_SAMPLE_SIZE = 2048
MAX_ITERATIONS = 300


def knee(curve: Sequence[float]) -> int:
    """Return the index of the point farthest below the line joining the curve's endpoints, taking the first on ties."""
    return int(
        np.argmax(np.linspace(curve[0], curve[-1], len(curve)) - np.asarray(curve))
    )


def deduplicate_points(points: DataFrame) -> DataFrame:
    """Deduplicate feature vectors, keeping the lowest key and recording the row count as `weight`."""
    return points.groupBy(FEATURES).agg(
        F.min(KEY).alias(KEY), count("*").cast("double").alias("weight")
    )


def _cluster_totals(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return each cluster's total weight, weighted sum of squared distances and weighted sum of points."""
    nearest, sq_distances = nearest_centres(points, centres)
    width = points.shape[1] + 2
    totals = np.zeros(len(centres) * width)
    for chunk in chunk_slices(len(points), width):
        weighted = (
            np.column_stack(
                [np.ones(len(points[chunk])), sq_distances[chunk], points[chunk]]
            )
            * weights[chunk, None]
        )
        np.add.at(
            totals,
            (nearest[chunk, None] * width + np.arange(width)).ravel(),
            weighted.ravel(),
        )
    return totals.reshape(-1, width)


def init_centres(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, float]:
    """Run k-means++ and a few Lloyd iterations on an in-memory set of points. Return the centres and their cost."""
    centre_indices = []
    min_distances = np.full(len(points), np.inf)
    sampling_weights = weights
    for _ in range(k):
        cumulative = np.cumsum(sampling_weights)
        centre_indices.append(
            min(
                np.searchsorted(
                    cumulative, rng.random() * cumulative[-1], side="right"
                ),
                len(points) - 1,
            )
        )
        min_distances = np.minimum(
            min_distances, Metric().score(points - points[centre_indices[-1]])
        )
        sampling_weights = weights * min_distances
    centres, cost = points[centre_indices], np.inf
    for _ in range(30):
        totals = _cluster_totals(points, weights, centres)
        non_empty = totals[:, 0] > 0
        centres[non_empty] = totals[non_empty, 2:] / totals[non_empty, :1]
        previous_cost, cost = cost, totals[:, 1].sum()
        if cost >= 0.999 * previous_cost:
            break
    return centres, cost


@dataclass(frozen=True)
class Clustering:
    """A k-means result: the centres, each cluster's size and mean, and the total squared distance to the centres."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    cost: float

    def __len__(self) -> int:
        return len(self.centres)

    def assignment(self) -> Column:
        """Return a column with the index of the centre nearest to each row's features."""
        centres = self.centres
        return map_vectors(
            lambda points: nearest_centres(points, centres)[0].astype(np.int32), "int"
        )


def _sample_for_init(
    distinct_df: DataFrame, size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Draw a weighted sample of the distinct points and reweight it by inverse inclusion probability."""
    scored_df = distinct_df.withColumn(
        "arrival", random_exponential("seeds", KEY, seed=seed) / col("weight")
    )
    sample = bottom_k_sample(
        scored_df, col("arrival"), size, distinct_df.count()
    ).toArrow()
    weights = sample["weight"].to_numpy()
    if sample.num_rows == size:
        weights = weights / -np.expm1(-weights * sample["arrival"].to_numpy().max())
    return to_matrix(sample[FEATURES]), weights


def _pack_points(distinct_df: DataFrame) -> DataFrame:
    """Pack the points and weights into matrix blocks to avoid per-value conversion on every iteration."""

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_matrix(batch[FEATURES])
            weights = batch["weight"].to_numpy()
            yield pa.record_batch(
                {"points": [pack(points)], "weights": [pack(weights)]}
            )

    return distinct_df.mapInArrow(to_blocks, "points binary, weights binary")


def _lloyd_pass(
    blocks: DataFrame, moving: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    def compute_partials(batch: pa.RecordBatch) -> Partials:
        for block in zip(batch["points"], batch["weights"]):
            points, weights = (unpack(value.as_py()) for value in block)
            yield from (
                (k, _cluster_totals(points, weights, centres))
                for k, centres in moving.items()
            )

    return sum_partials(blocks, compute_partials)


def fit_kmeans(
    points: DataFrame,
    cluster_counts: Iterable[int],
    restarts: int = 5,
    tolerance: float = 0.01,
    rough_passes: int | None = None,
    seed: int = DEFAULT_SEED,
) -> list[Clustering]:
    """Fit one clustering per cluster count, in ascending order. Counts are capped at the number of distinct points.

    Centres are initialized from a bounded sample. Lloyd iterations then scan all points, sharing each scan across
    all counts, until each centre is within `tolerance` of its cluster's mean. Set `rough_passes` to limit the
    iterations when convergence is not required. Reaching `MAX_ITERATIONS` without converging emits a warning.
    """
    cluster_counts = list(cluster_counts)
    distinct_df = materialize(deduplicate_points(points))
    sample, weights = _sample_for_init(
        distinct_df, max(INIT_SAMPLE_SIZE, 4 * max(cluster_counts)), seed
    )
    if not len(sample):
        return []
    rng = np.random.default_rng(seed)
    initial_centres = {
        k: min(
            (init_centres(sample, weights, k, rng) for _ in range(restarts)),
            key=lambda candidate: candidate[1],
        )[0]
        for k in sorted({min(k, len(sample)) for k in cluster_counts})
    }
    with cached(_pack_points(distinct_df)) as blocks:
        return _run_lloyd(blocks, initial_centres, sample, tolerance, rough_passes)


def _run_lloyd(
    blocks: DataFrame,
    moving: dict[int, np.ndarray],
    sample: np.ndarray,
    tolerance: float,
    rough_passes: int | None,
) -> list[Clustering]:
    """Run Lloyd's algorithm for each k, starting from its centres in `moving`."""
    clusterings, iteration = [], 0
    while moving:
        iteration += 1
        for k, totals in _lloyd_pass(blocks, dict(moving)).items():
            centres = moving.pop(k)
            non_empty = totals[:, 0] > 0
            means = totals[non_empty, 2:] / totals[non_empty, :1]
            converged = (
                non_empty.all()
                and np.linalg.norm(means - centres, axis=1).max() <= tolerance
            )
            if iteration == MAX_ITERATIONS and not converged:
                warnings.warn(
                    f"{k} clusters did not settle in {MAX_ITERATIONS} passes",
                    stacklevel=2,
                )
            if converged or iteration in (rough_passes, MAX_ITERATIONS):
                clusterings.append(
                    Clustering(
                        centres[non_empty],
                        totals[non_empty, 0].astype(np.int64),
                        means,
                        totals[:, 1].sum(),
                    )
                )
            else:
                # Reinitialize empty clusters at the sample points farthest from their nearest centre.
                farthest = np.argsort(-nearest_centres(sample, means)[1])[
                    : k - len(means)
                ]
                moving[k] = np.vstack([means, sample[farthest]])
    return sorted(clusterings, key=len)


def select_by_elbow(clusterings: Sequence[Clustering]) -> Clustering:
    """Return the clustering at the elbow of the cost curve."""
    if not clusterings:
        raise InvalidTrainingDataError("there are no points to cluster")
    return clusterings[knee([clustering.cost for clustering in clusterings])]


class Merge(NamedTuple):
    """An internal node of a cluster hierarchy. Node IDs below the leaf count refer to leaves."""

    node: int
    left: int
    right: int
    size: int
    height: float


@dataclass(frozen=True)
class Hierarchy:
    """A binary tree whose leaves are small k-means clusters."""

    leaves: Clustering
    merges: list[Merge]

    def cut(self, k: int) -> np.ndarray:
        """Return each leaf's cluster label, from 0 to k - 1, after undoing the last k - 1 merges."""
        root_ids = np.arange(len(self.leaves))
        for merge in self.merges[: len(self.leaves) - k]:
            root_ids[(root_ids == merge.left) | (root_ids == merge.right)] = merge.node
        return np.unique(root_ids, return_inverse=True)[1]


def _ward_merges(means: np.ndarray, sizes: np.ndarray) -> list[Merge]:
    """Repeatedly merge the pair of clusters that least increases the within-cluster sum of squares."""
    means, sizes, nodes = means.copy(), sizes.astype(float), list(range(len(means)))

    def compute_merge_costs(index: int) -> np.ndarray:
        sse_increase = (
            sizes
            * sizes[index]
            / (sizes + sizes[index])
            * Metric().score(means - means[index])
        )
        sse_increase[sizes == 0] = sse_increase[index] = np.inf
        return sse_increase

    costs = np.array([compute_merge_costs(index) for index in nodes])
    merges = []
    for node in range(len(means), 2 * len(means) - 1):
        left, right = np.unravel_index(costs.argmin(), costs.shape)
        size = sizes[left] + sizes[right]
        merges.append(
            Merge(
                node,
                nodes[left],
                nodes[right],
                int(size),
                float(np.sqrt(2 * costs[left, right])),
            )
        )
        means[left] = (sizes[left] * means[left] + sizes[right] * means[right]) / size
        sizes[left], sizes[right], nodes[left] = size, 0, node
        costs[right] = costs[:, right] = np.inf
        costs[left] = costs[:, left] = compute_merge_costs(left)
    return merges


def fit_hierarchy(
    points: DataFrame, leaves: int = 256, seed: int = DEFAULT_SEED
) -> Hierarchy | None:
    """Fit a Ward (minimum-variance) hierarchy over all points. Return None if the input is empty.

    Ward's method needs only each cluster's size and mean, so k-means first reduces the data to a fixed
    number of leaf clusters. Merging starts from those, which avoids comparing all pairs of rows.
    """
    clusterings = fit_kmeans(points, [leaves], restarts=1, seed=seed)
    return (
        Hierarchy(
            clusterings[0], _ward_merges(clusterings[0].means, clusterings[0].sizes)
        )
        if clusterings
        else None
    )
