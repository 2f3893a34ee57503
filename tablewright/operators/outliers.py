"""Outlier detection using z-scores, IQR bounds, isolation forests and the local outlier factor."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    element_at,
    explode,
    greatest,
    lit,
    transform,
    when,
    zip_with,
)

from tablewright.functions.draws import DEFAULT_SEED, random_exponential
from tablewright.functions.vectors import (
    FEATURES,
    KEY,
    map_vectors,
    to_matrix,
    vector_mean,
)
from tablewright.operators.geometry import KDTree
from tablewright.operators.links import TARGETS, Links
from tablewright.operators.metrics import TOLERANCE
from tablewright.operators.moments import vector_moments
from tablewright.operators.neighbors import NEIGHBORS, knn_self_join
from tablewright.operators.ordering import QUARTILES, exact_quantiles, number_rows
from tablewright.operators.sampling import bottom_k_sample
from tablewright.operators.shape import melt
from tablewright.runtime import create_local_df, materialize, spread


def with_extreme_counts(df: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Add `max_abs_z` and `n_extreme`, the number of features with an absolute population z-score >= `threshold`."""
    abs_z_scores = transform(vector_moments(df).standardized(), lambda z: F.abs(z))
    outlier_stats = {
        "max_abs_z": array_max("_sizes"),
        "n_extreme": F.size(F.filter("_sizes", lambda abs_z: abs_z >= threshold)),
    }
    return (
        df.withColumn("_sizes", abs_z_scores).withColumns(outlier_stats).drop("_sizes")
    )


def compute_iqr_bounds(
    df: DataFrame, columns: Sequence[str], multiplier: float = 1.5
) -> dict[str, tuple[float, float, float]]:
    """Return (lower bound, median, upper bound) for each column with non-null values, using the IQR rule."""
    quartiles = exact_quantiles(
        melt(df, columns), "value", QUARTILES, ["feature"]
    ).collect()
    return {
        row.feature: (
            row.q25 - multiplier * (row.q75 - row.q25),
            row.median,
            row.q75 + multiplier * (row.q75 - row.q25),
        )
        for row in quartiles
    }


def filter_within_bounds(
    df: DataFrame, bounds: dict[str, tuple[float, float, float]]
) -> DataFrame:
    """Drop rows with any value outside its column's bounds. Nulls are not treated as outliers."""
    for name, (lower, _, upper) in bounds.items():
        df = df.filter(
            col(name).isNull() | col(name).between(lower - TOLERANCE, upper + TOLERANCE)
        )
    return df


def flag_and_impute_outliers(
    df: DataFrame, key: str, bounds: dict[str, tuple[float, float, float]]
) -> DataFrame:
    """Return each non-null value's bounds, `side` flag and `treated` value (the median for high outliers)."""
    schema = "feature string, lower_fence double, median double, upper_fence double"
    bounds_df = create_local_df(
        df.sparkSession, [(name, *stats) for name, stats in bounds.items()], schema
    )
    value = col("value")
    is_high = value > col("upper_fence") + TOLERANCE
    is_low = value < col("lower_fence") - TOLERANCE
    return (
        melt(df, list(bounds), [key])
        .filter(value.isNotNull())
        .join(broadcast(bounds_df), "feature")
        .withColumn(
            "side", when(is_high, "high").when(is_low, "low").otherwise("inside")
        )
        .withColumn("treated", when(is_high, col("median")).otherwise(value))
        .select(key, "feature", "lower_fence", "upper_fence", "side", "treated")
    )


def _expected_path_length(size: int) -> float:
    """Return the average path length in an isolation tree built from `size` points."""
    return (
        max(size - 1, 0)
        if size <= 2
        else 2 * (np.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size
    )


def _build_isolation_tree(
    points: np.ndarray, max_depth: int, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    """Build a perfect binary tree in which unsplit nodes route all points left; `path` is the path length per leaf."""
    n_internal = 2**max_depth - 1
    tree = {
        "axis": np.zeros(n_internal, dtype=np.int64),
        "cut": np.full(n_internal, np.inf),
        "path": np.zeros(n_internal + 1),
    }
    stack = [(0, 0, points)]
    while stack:
        node, depth, samples = stack.pop()
        splittable_axes = (
            np.flatnonzero(np.ptp(samples, axis=0)) if len(samples) else []
        )
        if depth == max_depth or not len(splittable_axes):
            tree["path"][((node + 1) << (max_depth - depth)) - 1 - n_internal] = (
                depth + _expected_path_length(len(samples))
            )
            continue
        axis = tree["axis"][node] = splittable_axes[rng.integers(len(splittable_axes))]
        threshold = tree["cut"][node] = rng.uniform(
            samples[:, axis].min(), samples[:, axis].max()
        )
        right_mask = samples[:, axis] > threshold
        stack += [
            (2 * node + 1, depth + 1, samples[~right_mask]),
            (2 * node + 2, depth + 1, samples[right_mask]),
        ]
    return tree


def isolation_scores(
    points: DataFrame,
    trees: int = 100,
    sample_size: int = 256,
    max_depth: int = 8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add the isolation forest anomaly `score` in (0, 1]. Rows isolated in fewer random splits score higher.

    Each tree is fitted on an executor from its own random sample, and the fixed-size forest then scores all rows.
    """
    n_rows = points.count()
    if n_rows < 2:
        return points.withColumn("score", lit(0.5))
    sample_size, pool_size = min(sample_size, n_rows), min(trees * sample_size, n_rows)
    sampled = bottom_k_sample(
        points.select(KEY, FEATURES),
        random_exponential("isolation", KEY, seed=seed),
        pool_size,
        n_rows,
    )
    pool = number_rows(sampled, [KEY])
    rng = np.random.default_rng(seed)
    sample_indices = [
        (tree_id, rng.choice(pool_size, sample_size, replace=False) + 1)
        for tree_id in range(trees)
    ]
    indices_df = create_local_df(
        points.sparkSession, sample_indices, "tree int, places array<bigint>"
    )

    def fit_tree(sample: pa.Table) -> pa.Table:
        tree_id = sample["tree"][0].as_py()
        tree = _build_isolation_tree(
            to_matrix(sample[FEATURES]),
            max_depth,
            np.random.default_rng([seed, tree_id]),
        )
        return pa.table(
            {"tree": [tree_id], **{name: [values] for name, values in tree.items()}}
        )

    # Both sides of the join have at most trees x sample_size rows.
    forest = (
        pool.join(
            broadcast(indices_df.select("tree", explode("places").alias("place"))),
            "place",
        )
        .repartition(
            min(trees, points.sparkSession.sparkContext.defaultParallelism), "tree"
        )
        .groupBy("tree")
        .applyInArrow(
            fit_tree,
            "tree bigint, axis array<bigint>, cut array<double>, path array<double>",
        )
        .toArrow()
        .sort_by("tree")
    )
    axes, thresholds, path_lengths = (
        to_matrix(forest[name]) for name in ("axis", "cut", "path")
    )

    def score_rows(rows: np.ndarray) -> np.ndarray:
        total_length = sum(
            lengths[KDTree(axis, threshold).locate(rows)]
            for axis, threshold, lengths in zip(axes, thresholds, path_lengths)
        )
        return 2.0 ** (-total_length / trees / _expected_path_length(sample_size))

    return spread(points).withColumn("score", map_vectors(score_rows, "double"))


def local_outlier_factors(points: DataFrame, k: int = 20) -> DataFrame:
    """Return each point's `k_distance`, local reachability `density` and `factor` (mean neighbour density / own)."""
    knn_df = knn_self_join(points, k).filter(F.size(NEIGHBORS) > 0)
    neighbors = col(NEIGHBORS)
    links = Links(
        knn_df.select(
            KEY,
            neighbors["key"].alias(TARGETS),
            neighbors["distance"].alias("distances"),
        )
    )
    rows = links.rows.withColumn("k_distance", element_at("distances", -1))
    with_k_distances = links.with_target_values(
        rows, rows.select(KEY, "k_distance"), "theirs"
    )
    mean_reachability = vector_mean(
        zip_with("distances", "theirs", lambda dist, k_dist: greatest(dist, k_dist))
    )
    densities = materialize(
        with_k_distances.withColumn("density", 1 / (mean_reachability + 1e-10)).drop(
            "distances", "theirs"
        )
    )
    with_neighbor_densities = links.with_target_values(
        densities, densities.select(KEY, "density"), "theirs"
    )
    factor = vector_mean(col("theirs")) / col("density")
    return with_neighbor_densities.select(
        KEY, "k_distance", "density", factor.alias("factor")
    )
