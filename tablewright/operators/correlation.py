"""Pearson correlations for all column pairs, using pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewright.functions.vectors import FEATURES, to_matrix, to_vector
from tablewright.operators.geometry import chunk_slices
from tablewright.operators.partials import Partials, sum_partials
from tablewright.runtime import spread

# A centred sum of squares below this fraction of the raw sum of squares indicates catastrophic cancellation.
CANCELLATION_THRESHOLD = 1e-4
ORIGIN_ROWS = 100


@dataclass(frozen=True)
class Correlations:
    """Pairwise statistics: `n` counts rows where both columns are non-null, `r` is the correlation (NaN if undefined)."""

    columns: Sequence[str]
    n: np.ndarray
    r: np.ndarray

    def pairs(self) -> list[tuple[str, str, int, float | None]]:
        """Return (first column, second column, n, r) for each unique pair, in column order."""
        return [
            (
                self.columns[a],
                self.columns[b],
                int(self.n[a, b]),
                None if np.isnan(self.r[a, b]) else self.r[a, b],
            )
            for a, b in zip(*np.triu_indices(len(self.columns), 1))
        ]

    def prune(
        self, threshold: float
    ) -> list[tuple[str, str | None, float | None, bool]]:
        """Greedily prune columns in order, returning (name, most correlated column kept so far, |r|, keep) for each."""
        selected, decisions = [], []
        for index, name in enumerate(self.columns):
            abs_corrs = {
                other: abs(self.r[index, other])
                for other in selected
                if not np.isnan(self.r[index, other])
            }
            closest = max(
                abs_corrs, key=lambda other: round(abs_corrs[other], 9), default=None
            )
            keep = bool(closest is None or abs_corrs[closest] <= threshold)
            decisions.append(
                (
                    name,
                    None if closest is None else self.columns[closest],
                    abs_corrs.get(closest),
                    keep,
                )
            )
            if keep:
                selected.append(index)
        return decisions


def _to_column_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert a batch to a matrix with one row per input column and NaN for nulls."""
    return to_matrix(batch[FEATURES]).T.copy()


def _shifted_sums(df: DataFrame, origin: np.ndarray) -> np.ndarray:
    """Compute the count and the sums of x, x^2 and xy for all pairs, after subtracting each column's origin."""

    def compute_partials(batch: pa.RecordBatch) -> Partials:
        values = _to_column_matrix(batch) - origin[:, None]
        not_null = (~np.isnan(values)).astype(float)
        values = np.nan_to_num(values, copy=False)
        yield 0, np.stack(
            [
                not_null @ not_null.T,
                values @ not_null.T,
                values**2 @ not_null.T,
                values @ values.T,
            ]
        )

    return sum_partials(df, compute_partials).get(
        0, np.zeros((4, len(origin), len(origin)))
    )


def _centred_sums(
    df: DataFrame, a: np.ndarray, b: np.ndarray, means: np.ndarray
) -> np.ndarray:
    """Compute the sums of x, y, x^2, y^2 and xy for the given pairs, each centred on its pairwise means."""

    def compute_partials(batch: pa.RecordBatch) -> Partials:
        values = _to_column_matrix(batch)
        totals = np.empty((5, len(a)))
        for chunk in chunk_slices(len(a), batch.num_rows):
            left, right = a[chunk], b[chunk]
            x, y = (
                values[left] - means[left, right, None],
                values[right] - means[right, left, None],
            )
            missing = np.isnan(x) | np.isnan(y)
            x[missing] = y[missing] = 0
            totals[:, chunk] = [
                term.sum(axis=1) for term in (x, y, x * x, y * y, x * y)
            ]
        yield 0, totals

    return sum_partials(df, compute_partials)[0]


def correlations(df: DataFrame, columns: Sequence[str]) -> Correlations:
    """Compute all pairwise correlations with four matrix products per batch. Tasks return only partial sums.

    For numerical stability, each column is shifted by a value from its first rows. Pairs whose means remain large
    relative to their variance are centred and summed in a second pass, so the result is shift-invariant.
    """
    vectors_df = df.select(to_vector(columns).alias(FEATURES))
    first_rows = np.array(
        [row[0] for row in vectors_df.take(ORIGIN_ROWS)], dtype=float
    ).reshape(-1, len(columns))
    origin = np.nan_to_num(np.fmin.reduce(first_rows, initial=np.nan))
    partitioned_df = spread(vectors_df)
    n, sums, squares, products = _shifted_sums(partitioned_df, origin)
    with np.errstate(all="ignore"):
        means = sums / n
        centred_xx = squares - sums * means
        centred_xy = products - sums * means.T
        unstable = (centred_xx < CANCELLATION_THRESHOLD * squares) & (n > 1)
        a, b = np.nonzero(np.triu(unstable | unstable.T, 1))
        if len(a):
            x, y, xx, yy, xy = _centred_sums(
                partitioned_df, a, b, means + origin[:, None]
            )
            squares[a, b], squares[b, a] = xx, yy
            centred_xx[a, b], centred_xx[b, a] = (
                xx - x * x / n[a, b],
                yy - y * y / n[a, b],
            )
            centred_xy[a, b] = centred_xy[b, a] = xy - x * y / n[a, b]
        has_variance = (centred_xx > 1e-9 * squares) & (n > 1)
        r = np.where(
            has_variance & has_variance.T,
            np.clip(centred_xy / np.sqrt(centred_xx) / np.sqrt(centred_xx.T), -1, 1),
            np.nan,
        )
    return Correlations(list(columns), n, r)
