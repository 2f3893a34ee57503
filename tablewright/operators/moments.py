"""Moments of feature vectors. Data collected to the driver scales with the feature count, never the row count."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, get, transform, var_pop, when

from tablewright.functions.vectors import (
    FEATURES,
    LABEL,
    constant_vector,
    to_matrix,
    explode_features,
)
from tablewright.operators.partials import Partials, sum_partials


@dataclass(frozen=True)
class Moments:
    """Per-feature count, mean, population variance, minimum and maximum of the non-null values."""

    n: np.ndarray
    mean: np.ndarray
    variance: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @property
    def varies(self) -> np.ndarray:
        return self.low < self.high

    @property
    def scale(self) -> np.ndarray:
        """The population standard deviation, or 1 for zero-variance features."""
        return np.where(self.variance > 0, np.sqrt(self.variance), 1.0)

    def standardized(self) -> Column:
        """Return the features as z-scores. Constant features map to 0."""
        return rescale_features(self.mean, self.scale)


def rescale_features(centre: np.ndarray, scale: np.ndarray) -> Column:
    """Compute (features - centre) / scale element-wise, returning null where the centre is missing."""
    centres = constant_vector(centre)
    scales = constant_vector(scale)
    return transform(FEATURES, lambda x, i: (x - get(centres, i)) / get(scales, i))


def _collect_moments(df: DataFrame, *by: str) -> dict[tuple, Moments]:
    value = col("value")
    varies = F.min(value) < F.max(value)
    # Use a constant feature's value as its mean, since averaging could introduce rounding error.
    aggs = {
        "n": count(value),
        "mean": when(varies, avg(value)).otherwise(F.min(value)),
        "variance": when(varies, var_pop(value)).otherwise(0.0),
        "low": F.min(value),
        "high": F.max(value),
    }
    stats_df = (
        explode_features(df, *by)
        .groupBy(*by, "position")
        .agg(*[expr.alias(name) for name, expr in aggs.items()])
    )
    groups: dict[tuple, list] = {} if by else {(): []}
    for row in sorted(stats_df.collect(), key=lambda row: row.position):
        groups.setdefault(tuple(row[: len(by)]), []).append(row)
    return {
        group: Moments(
            **{
                name: np.array([row[name] for row in rows], dtype=float)
                for name in aggs
            }
        )
        for group, rows in groups.items()
    }


def vector_moments(df: DataFrame) -> Moments:
    """Compute feature moments over all rows."""
    return _collect_moments(df)[()]


def class_moments(df: DataFrame) -> dict[float, Moments]:
    """Compute feature moments for each class label."""
    return {label: moments for (label,), moments in _collect_moments(df, LABEL).items()}


def scatter_matrix(df: DataFrame, vector: Column) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count, mean vector and scatter matrix (sums of products of deviations from the mean).

    Vectors are shifted by the first row to avoid catastrophic cancellation without an extra pass for the mean.
    """
    vectors_df = df.select(vector.alias(FEATURES))
    first_row = vectors_df.first()
    if first_row is None:
        return 0, np.zeros(0), np.zeros((0, 0))
    origin = np.array(first_row[0])

    def compute_gram_matrix(batch: pa.RecordBatch) -> Partials:
        design = np.column_stack(
            [np.ones(batch.num_rows), to_matrix(batch[FEATURES]) - origin]
        )
        yield 0, design.T @ design

    gram = sum_partials(vectors_df, compute_gram_matrix)[0]
    n, offset = gram[0, 0], gram[0, 1:] / gram[0, 0]
    return int(n), origin + offset, gram[1:, 1:] - n * np.outer(offset, offset)
