"""Arithmetic expressions with consistent handling of nulls and division by zero."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, exp, floor, lit, try_divide, when


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or 0 if there are none."""
    return reduce(operator.add, columns, lit(0))


def zero_to_null(column: str) -> Column:
    """Replace 0 with null, for columns where 0 means "not measured"."""
    return when(col(column) != 0, col(column))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip `value` to [low, high], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 where it is undefined, as is conventional for classification metrics."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def relative_error(predicted: Column, actual: Column) -> Column:
    """Return predicted / actual - 1 clipped to [-1, 1], or null where `actual` is 0."""
    return clip(try_divide(predicted, actual) - 1, -1.0, 1.0)


def sigmoid(value: Column) -> Column:
    """Apply the logistic function."""
    return 1 / (1 + exp(-value))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true in each row, treating null as false."""
    return sum_columns(when(condition, 1).otherwise(0) for condition in conditions)


def row_mean(values: Sequence[Column]) -> Column:
    """Return the row-wise mean of the non-null values, or null if there are none."""
    total = sum_columns(coalesce(value, lit(0.0)) for value in values)
    return try_divide(total, count_true(value.isNotNull() for value in values))


def floor_to(value: Column, step: int) -> Column:
    """Round `value` down to a multiple of `step`, such as a year to its decade."""
    return floor(value / step) * step


def interval_label(value: Column, edges: Sequence[float]) -> Column:
    """Label `value` with its right-closed bin, such as "(0, 18]", or null if it is outside all bins."""
    return coalesce(
        *[
            when((value > low) & (value <= high), f"({low}, {high}]")
            for low, high in zip(edges, edges[1:])
        ]
    )
