"""Missing value imputation. `columns` defaults to all columns of the type the imputer handles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tablewright.functions.text import quoted
from tablewright.functions.vectors import FEATURES, KEY, LABEL, to_vector
from tablewright.operators.moments import vector_moments
from tablewright.operators.ordering import QUARTILES, exact_quantiles
from tablewright.operators.profile import category_counts
from tablewright.operators.shape import (
    count_missing,
    melt,
    numeric_columns,
    text_columns,
)
from tablewright.stages import Learner, Step, stage

NUMERIC_STRATEGIES = ("mean", "median", "spread", "zero")
MISSING_TEXT = "missing"


def compute_fill_values(
    df: DataFrame, columns: Sequence[str], strategies: Sequence[str]
) -> dict[str, dict[str, float]]:
    """Return fill values by strategy and column, skipping columns with no values.

    'spread' uses the median if any value is outside the 1.5 * IQR fences, and the mean otherwise.
    'zero' uses 0 if that is the column's minimum (as is typical for counts), and the mean otherwise.
    """
    if set(strategies) - set(NUMERIC_STRATEGIES):
        raise ValueError(
            f"fill rules must be among {NUMERIC_STRATEGIES}, not {strategies}"
        )
    moments = vector_moments(df.select(to_vector(columns).alias(FEATURES)))
    fill_values = {strategy: {} for strategy in NUMERIC_STRATEGIES}
    for name, n, mean, min_value in zip(
        columns, moments.n, moments.mean.tolist(), moments.low
    ):
        if n:
            fill_values["mean"][name] = mean
            fill_values["zero"][name] = 0.0 if min_value == 0 else mean
    if {"median", "spread"} & set(strategies):
        for row in exact_quantiles(
            melt(df, columns), "value", QUARTILES, ["feature"]
        ).collect():
            iqr_margin = 1.5 * (row.q75 - row.q25)
            has_outliers = (
                row.min_value < row.q25 - iqr_margin
                or row.max_value > row.q75 + iqr_margin
            )
            fill_values["median"][row.feature] = row.median
            fill_values["spread"][row.feature] = (
                row.median if has_outliers else fill_values["mean"][row.feature]
            )
    return {strategy: fill_values[strategy] for strategy in strategies}


def require_no_nulls(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ValueError if any of the columns contains a null."""
    invalid_row = (
        df.filter(count_missing(columns) > 0).select(*map(quoted, columns)).first()
    )
    if invalid_row is not None:
        raise ValueError(
            f"nulls are left in {[name for name, value in zip(columns, invalid_row) if value is None]}"
        )


@stage
class ImputerModel(Step):
    """Replaces nulls with each column's fill value. Imputed numeric columns are cast to double."""

    values: dict[str, float | str]

    def _transform(self, df: DataFrame) -> DataFrame:
        if not self.values:
            return df
        numeric_cols = {
            name for name, value in self.values.items() if not isinstance(value, str)
        }
        select_exprs = [
            f"double({quoted(c)}) AS {quoted(c)}" if c in numeric_cols else quoted(c)
            for c in df.columns
        ]
        return df.selectExpr(*select_exprs).fillna(
            {quoted(name): value for name, value in self.values.items()}
        )


@stage
class NumericImputer(Learner):
    """Imputes numeric columns with a constant or one of `NUMERIC_STRATEGIES`.

    Strategies fall back to 0 for columns with no training values.
    """

    rule: str | float = "mean"
    columns: Sequence[str] | None = None

    def _fit(self, df: DataFrame) -> ImputerModel:
        columns = (
            numeric_columns(df, [KEY, LABEL]) if self.columns is None else self.columns
        )
        if not isinstance(self.rule, str):
            return ImputerModel(dict.fromkeys(columns, float(self.rule)))
        return ImputerModel(
            dict.fromkeys(columns, 0.0)
            | compute_fill_values(df, columns, [self.rule])[self.rule]
        )


@stage
class TextImputer(Learner):
    """Imputes string columns with `marker` if set, otherwise with the training mode (smallest value on ties)."""

    marker: str | None = None
    columns: Sequence[str] | None = None

    def _fit(self, df: DataFrame) -> ImputerModel:
        columns = text_columns(df) if self.columns is None else self.columns
        if self.marker is not None:
            return ImputerModel(dict.fromkeys(columns, self.marker))
        mode = F.min(struct(-col("n"), "category"))["category"]
        return ImputerModel(
            dict(category_counts(df, columns).groupBy("feature").agg(mode).collect())
        )


@stage
class NotNullValidator(Learner):
    """Raises at fit time if the training data contains nulls. The fitted stage is a no-op."""

    def _fit(self, df: DataFrame) -> ImputerModel:
        require_no_nulls(df, df.columns)
        return ImputerModel({})
