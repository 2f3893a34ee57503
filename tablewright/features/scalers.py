"""Feature scaling and power transforms. Null elements are ignored when fitting and preserved when transforming."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    floor,
    hypot,
    lit,
    log1p,
    signum,
    skewness,
    stddev_pop,
    transform,
    when,
)

from tablewright.functions.vectors import (
    FEATURES,
    constant_vector,
    map_vectors,
    explode_features,
)
from tablewright.operators.moments import rescale_features, vector_moments
from tablewright.operators.ordering import QUARTILES, exact_quantiles
from tablewright.stages import Learner, Step, stage

EXPONENT_LIMIT = 5.0
SUMMARY_BINS = 1024


@stage
class ScalerModel(Step):
    """Rescales features as (features - centre) / scale."""

    centre: np.ndarray
    scale: np.ndarray

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(FEATURES, rescale_features(self.centre, self.scale))


@stage
class StandardScaler(Learner):
    """Subtracts the mean and divides by the population standard deviation, or by 1 if that is 0."""

    def _fit(self, df: DataFrame) -> ScalerModel:
        moments = vector_moments(df)
        return ScalerModel(moments.mean, moments.scale)


@stage
class RobustScaler(Learner):
    """Subtracts the exact median and divides by the interquartile range, or by 1 if that is 0."""

    def _fit(self, df: DataFrame) -> ScalerModel:
        rows = exact_quantiles(
            explode_features(df), "value", QUARTILES, ["position"]
        ).collect()
        centre, scale = np.full(
            (2, 1 + max((row.position for row in rows), default=0)), np.nan
        )
        for row in rows:
            centre[row.position], scale[row.position] = (
                row.median,
                (row.q75 - row.q25) or 1.0,
            )
        return ScalerModel(centre, scale)


@stage
class MinMaxScaler(Learner):
    """Scales the training range to [0, 1] and maps constant features to 0. New values are not clipped."""

    def _fit(self, df: DataFrame) -> ScalerModel:
        moments = vector_moments(df)
        return ScalerModel(
            moments.low, np.where(moments.varies, moments.high - moments.low, 1.0)
        )


@stage
class L2Normalizer(Step):
    """Scales each feature vector to unit L2 norm. Zero vectors are unchanged."""

    def _transform(self, df: DataFrame) -> DataFrame:
        def normalize(norm: Column) -> Column:
            return transform(
                FEATURES, lambda value: value / when(norm > 0, norm).otherwise(1.0)
            )

        return df.withColumn(
            FEATURES, aggregate(array_compact(FEATURES), lit(0.0), hypot, normalize)
        )


def _signed_log(values: np.ndarray) -> np.ndarray:
    return np.sign(values) * np.log1p(np.abs(values))


def _scaled_expm1(logs: np.ndarray, rate: np.ndarray) -> np.ndarray:
    """Compute expm1(rate * logs) / rate. A zero rate is replaced with an epsilon to approximate the limit, `logs`."""
    rate = np.where(rate == 0, 1e-30, rate)
    return np.expm1(rate * logs) / rate


@stage
class PowerTransform(Step):
    """Applies the Yeo-Johnson transform and standardizes the result.

    With t = sign(x) ln(1 + |x|), the transform is expm1(r t) / r, where r is `exponent` for x >= 0 and
    `exponent` - 2 for x < 0. Here t is measured relative to `anchor`, the point in the training range closest
    to zero. Standardization cancels this affine change, which preserves precision for columns far from zero.
    """

    exponent: np.ndarray
    anchor: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    varies: np.ndarray

    costly = True

    def _transform(self, df: DataFrame) -> DataFrame:
        pos_rate = self.exponent
        neg_rate = self.exponent - 2
        centre = self.centre
        scale = self.scale
        pos_anchor = np.maximum(self.anchor, 0)
        neg_anchor = np.minimum(self.anchor, 0)

        # Spark's log1p and expm1 use StrictMath, which is several times slower than numpy even with the data transfer.
        def transform_batch(rows: np.ndarray) -> np.ndarray:
            logs = _signed_log(rows)
            positive_part = _scaled_expm1(
                np.maximum(logs, 0) - pos_anchor, pos_rate
            ) * np.exp(-neg_rate * neg_anchor)
            negative_part = _scaled_expm1(
                np.minimum(logs, 0) - neg_anchor, neg_rate
            ) * np.exp(-pos_rate * pos_anchor)
            return (positive_part + negative_part - centre) / scale

        return df.withColumn(FEATURES, map_vectors(transform_batch, "array<double>"))


@dataclass(frozen=True)
class _LogSummary:
    """Weighted points approximating each feature's signed-log distribution. Weights sum to 1 per feature."""

    position: np.ndarray
    log: np.ndarray
    weight: np.ndarray
    anchor: np.ndarray

    def mean(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.position, self.weight * values, len(self.anchor))

    def moments(self, exponent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean and variance of each transformed feature."""
        values = _scaled_expm1(
            self.log - self.anchor[self.position],
            exponent[self.position] - 2 * (self.log < 0),
        )
        centre = self.mean(values)
        return centre, self.mean((values - centre[self.position]) ** 2)

    def best_exponents(self) -> np.ndarray:
        """Find the maximum-likelihood exponents by bisection on the slope of the concave log-likelihood."""
        mean_log_offset = self.mean(self.log - self.anchor[self.position])
        step = 1e-4
        exponent = np.zeros(len(self.anchor))
        for iteration in range(1, 30):
            variance_plus, variance_minus = (
                self.moments(exponent + shift)[1] for shift in (step, -step)
            )
            slope = mean_log_offset - np.log(variance_plus / variance_minus) / (
                4 * step
            )
            is_increasing = np.where(np.isfinite(slope), slope > 0, mean_log_offset < 0)
            exponent += np.where(is_increasing, 1, -1) * EXPONENT_LIMIT / 2**iteration
        return exponent


def _summarize_logs(df: DataFrame, low: np.ndarray, high: np.ndarray) -> _LogSummary:
    """Bin each feature's signed logs and summarize each bin with two points matching its first three moments."""
    log = col("log")
    start, span = (
        constant_vector(v)[col("position")]
        for v in (low, np.where(high > low, high - low, 1.0))
    )
    bins = (
        explode_features(df)
        .filter(col("value").isNotNull())
        .withColumn("log", signum("value") * log1p(F.abs("value")))
        .groupBy("position", floor((log - start) / span * SUMMARY_BINS))
        .agg(count("*"), avg(log), stddev_pop(log), coalesce(skewness(log), lit(0.0)))
        .toArrow()
    )
    bins = bins.sort_by([(name, "ascending") for name in bins.column_names[:2]])
    position, _, n, mean, stddev, skew = (column.to_numpy() for column in bins.columns)
    bin_weight = n / np.bincount(position, n)[position]
    skew_factor = np.sqrt(1 + skew**2 / 4)
    logs = np.concatenate(
        [mean + stddev * (skew / 2 + sign * skew_factor) for sign in (1, -1)]
    )
    weights = np.concatenate(
        [bin_weight * (0.5 - sign * skew / (4 * skew_factor)) for sign in (1, -1)]
    )
    return _LogSummary(
        np.tile(position, 2), logs, weights, np.nan_to_num(np.clip(0, low, high))
    )


@stage
class YeoJohnson(Learner):
    """Fits the exponent in [-5, 5] that makes each feature closest to normally distributed, using two scans.

    The search runs on a fixed-size summary that approximates the likelihood to about nine digits.
    Constant features use an exponent of 1 and map to 0.
    """

    def _fit(self, df: DataFrame) -> PowerTransform:
        moments = vector_moments(df)
        summary = _summarize_logs(
            df, _signed_log(moments.low), _signed_log(moments.high)
        )
        with np.errstate(all="ignore"):
            exponent = np.where(moments.varies, summary.best_exponents(), 1.0)
        centre, variance = summary.moments(exponent)
        scale = np.where(moments.varies & (variance > 0), np.sqrt(variance), np.inf)
        return PowerTransform(exponent, summary.anchor, centre, scale, moments.varies)
