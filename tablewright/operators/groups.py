"""Per-group transformations.

A window partitioned by the group key would put the largest group in one task. Where the logic can be expressed with
aggregates, these operators aggregate first and join the small result back, so a group never has to share a partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, sqrt, try_divide, when

from tablewright.operators.joins import lookup_join


def with_group_summary(
    df: DataFrame, by: Sequence[str], aggs: Mapping[str, Column]
) -> DataFrame:
    """Add the named group aggregates to each row. Rows with a null group key get nulls."""
    summary_df = (
        df.dropna(subset=list(by))
        .groupBy(*by)
        .agg(*[expr.alias(name) for name, expr in aggs.items()])
    )
    return lookup_join(df, summary_df, by)


def apply_to_group_chunks(
    df: DataFrame,
    by: Sequence[str],
    aggs: Mapping[str, Column],
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply a pandas function to each group in chunks.

    `func` receives one chunk of a single group per call and may return any number of rows. Declare any
    whole-group aggregates it needs in `aggs`; they are added to each chunk as columns.
    """
    keys = list(by)

    def process_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, chunk in batch.groupby(keys, dropna=False, sort=False):
                yield func(chunk)

    return (
        with_group_summary(df, by, aggs)
        .sortWithinPartitions(*by)
        .mapInPandas(process_batches, schema)
    )


def apply_to_whole_groups(
    df: DataFrame,
    by: Sequence[str],
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply a pandas function to each complete group. It may return any number of rows matching `schema`.

    Rows with a null group key are dropped. The largest group must fit in a task's memory, so select only the
    columns that `func` reads, and prefer `apply_to_group_chunks` when group aggregates are sufficient.
    """
    return (
        df.dropna(subset=list(by))
        .groupBy(*by)
        .applyInPandas(lambda pdf: func(pdf), schema)
    )


def fit_group_curves(df: DataFrame, by: Sequence[str], x: str, y: str) -> DataFrame:
    """Fit a least-squares line (`intercept`, `slope`, `r`) and quadratic (`c0`, `c1`, `c2`) of y on x per group.

    Both use power sums centred on the group means for numerical stability far from the origin. Coefficients
    are null when the group has too few distinct x values to determine them.
    """
    xy_df = df.select(*by, col(x).alias("x"), col(y).alias("y")).dropna()
    aggs = {
        "mean_x": avg("x"),
        "mean_y": avg("y"),
        "low": F.min("x"),
        "high": F.max("x"),
    }
    dx = col("x") - col("mean_x")
    dy = col("y") - col("mean_y")
    powers = {
        "xx": dx**2,
        "xxx": dx**3,
        "xxxx": dx**4,
        "xy": dx * dy,
        "xxy": dx**2 * dy,
        "yy": dy**2,
    }
    sums_df = (
        with_group_summary(xy_df, by, aggs)
        .groupBy(*by, *aggs)
        .agg(
            count("*").alias("n"),
            bool_or((col("x") > col("low")) & (col("x") < col("high"))).alias(
                "has_third_x"
            ),
            (F.min("y") < F.max("y")).alias("y_varies"),
            *[F.sum(term).alias(name) for name, term in powers.items()],
        )
    )
    xx, xxx, xxxx, xy, xxy, yy = map(col, powers)
    mean_x = col("mean_x")
    mean_y = col("mean_y")
    x_varies = col("low") < col("high")
    slope = when(x_varies, try_divide(xy, xx))
    # dx^2 - proj_coef * dx - variance is the component of dx^2 orthogonal to the constant and linear terms.
    proj_coef = try_divide(xxx, xx)
    variance = xx / col("n")
    quad_coef = when(
        col("has_third_x"),
        try_divide(xxy - proj_coef * xy, xxxx - proj_coef * xxx - variance * xx),
    )
    linear_coef = slope - quad_coef * proj_coef
    return sums_df.select(
        *by,
        "n",
        (mean_y - slope * mean_x).alias("intercept"),
        slope.alias("slope"),
        when(x_varies & col("y_varies"), try_divide(xy, sqrt(xx * yy))).alias("r"),
        (
            mean_y - quad_coef * variance - linear_coef * mean_x + quad_coef * mean_x**2
        ).alias("c0"),
        (linear_coef - 2 * quad_coef * mean_x).alias("c1"),
        quad_coef.alias("c2"),
    )
