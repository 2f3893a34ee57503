"""Multi-column profiling. Tables are unpivoted to long format so that one aggregation covers all columns."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    exp,
    explode,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    percentile_approx,
    row_number,
    sequence,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tablewright.functions.text import quoted
from tablewright.functions.vectors import constant_vector
from tablewright.operators.joins import null_safe_left_join
from tablewright.operators.ordering import (
    QUARTILES,
    prepare_quantile_counts,
    exact_quantiles,
    quantile,
    running_totals,
)
from tablewright.operators.shape import (
    melt,
    name_at,
    numeric_columns,
    pivot_table,
    union_by_name,
)
from tablewright.runtime import run_concurrently, create_local_df, materialize

# Spark's sketch aggregates fall back to sort-based aggregation beyond 128 groups per task.
SKETCHES_PER_SCAN = 120
# With many more columns than this, the generated code grows too long for the JVM to compile.
COUNTS_PER_SCAN = 24


def null_shares(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the fraction of nulls in each column, or 1 if the table is empty.

    Wide tables are counted in batches of columns. With Parquet, this reads no more data than a single scan.
    """

    def compute_batch_shares(start: int) -> list[float]:
        count_exprs = ", ".join(
            f"count({quoted(name)})"
            for name in columns[start : start + COUNTS_PER_SCAN]
        )
        n_rows, *non_null_counts = df.selectExpr(
            f"array(count(*), {count_exprs})"
        ).first()[0]
        return [
            (n_rows - count) / n_rows if n_rows else 1.0 for count in non_null_counts
        ]

    batch_shares = run_concurrently(
        df.sparkSession, compute_batch_shares, range(0, len(columns), COUNTS_PER_SCAN)
    )
    return dict(zip(columns, chain.from_iterable(batch_shares)))


def null_counts(df: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Return `n_rows` and `n_null` per group and feature. Also supports streaming DataFrames."""
    null_aggs = [
        F.expr(f"count_if({quoted(name)} IS NULL)").alias(name) for name in columns
    ]
    wide_df = df.groupBy(*by).agg(F.count("*").alias("n_rows"), *null_aggs)
    long_df = melt(wide_df, columns, [*by, "n_rows"], "bigint")
    return long_df.select(*by, "feature", "n_rows", col("value").alias("n_null"))


def null_shares_by_group(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return `n_rows`, the group's `null_share` and the table's `overall_share` per group and feature."""
    counts = materialize(null_counts(df, columns, by))
    overall_shares = counts.groupBy("feature").agg(
        (F.sum("n_null") / F.sum("n_rows")).alias("overall_share")
    )
    null_share = (col("n_null") / col("n_rows")).alias("null_share")
    # Safe to broadcast: one row per profiled column.
    return counts.join(broadcast(overall_shares), "feature").select(
        *by, "feature", "n_rows", null_share, "overall_share"
    )


def _fill_missing_features(
    summary: DataFrame, columns: Sequence[str], defaults: Mapping[str, object]
) -> DataFrame:
    """Ensure a summary row per `feature`, even for an empty table. The broadcast side has one row per column."""
    positions = summary.sparkSession.range(len(columns), numPartitions=1)
    features = positions.select(
        name_at(columns, col("id").cast("int")).alias("feature")
    )
    return features.join(broadcast(summary), "feature", "left").fillna(dict(defaults))


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute count, sum, mean, sample stddev, exact quartiles and skewness per group and numeric feature."""
    group_keys = [*by, "position"]
    value, frequency = col("value"), col("copies")
    # Keep nulls with a frequency of zero so that an all-null feature still gets a row.
    counts = (
        melt(df, columns, by)
        .groupBy(*group_keys, "value")
        .agg(F.count("value").alias("copies"))
    )
    quantile_counts = prepare_quantile_counts(counts, QUARTILES.values(), group_keys)
    deviation = value - try_divide("amount_all", "upto_all")
    n = F.sum(frequency)
    has_variance = F.min(value) < F.max(value)
    sum_squares = F.sum(frequency * deviation**2)
    sum_cubes = F.sum(frequency * deviation**3)
    skew = when(has_variance, try_divide(sum_cubes * sqrt(n), sum_squares**1.5))
    summary = quantile_counts.groupBy(*group_keys).agg(
        n.alias("n"),
        coalesce(F.max("amount_all"), lit(0.0)).alias("total"),
        when(has_variance, try_divide(F.max("amount_all"), n))
        .otherwise(F.min(value))
        .alias("mean"),
        when(has_variance, sqrt(try_divide(sum_squares, n - 1)))
        .when(n > 1, 0.0)
        .alias("std"),
        F.min(value).alias("min_value"),
        *[
            quantile("value", probability).alias(name)
            for name, probability in QUARTILES.items()
        ],
        F.max(value).alias("max_value"),
        skew.alias("skew"),
        when(n > 2, try_divide(skew * sqrt(n * (n - 1.0)), n - 2)).alias(
            "skew_adjusted"
        ),
    )
    result = summary.withColumn(
        "position", name_at(columns, col("position"))
    ).withColumnRenamed("position", "feature")
    return (
        result
        if by
        else _fill_missing_features(result, columns, {"n": 0, "total": 0.0})
    )


def group_medians(df: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Return the row count `n` and each column's exact `median_<column>` per group, such as a cluster."""
    medians = exact_quantiles(
        melt(df, columns, [group_col]), "value", {"median": 0.5}, [group_col, "feature"]
    )
    pivot_col = concat(lit("median_"), "feature")
    pivot_values = [f"median_{name}" for name in columns]
    group_sizes = df.groupBy(group_col).agg(F.count("*").alias("n"))
    return null_safe_left_join(
        group_sizes,
        pivot_table(medians, [group_col], pivot_col, pivot_values, F.max("median")),
        [group_col],
    )


def category_counts(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str] = (),
    **extra_aggs: Column,
) -> DataFrame:
    """Return the count `n` per feature and non-null `category`, plus any extra aggregates over `id_cols`."""
    long_df = melt(df, columns, id_cols, "string").filter(col("value").isNotNull())
    aggregates = [
        expr.alias(name) for name, expr in {"n": F.count("*"), **extra_aggs}.items()
    ]
    return long_df.groupBy("feature", col("value").alias("category")).agg(*aggregates)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each category's count, `share` of the feature's non-null values and rank (`place`, 1 for the mode)."""
    increments = {"place": lit(1), "upto": col("n")}
    ranked = running_totals(
        category_counts(df, columns), [desc("n"), "category"], increments, ["feature"]
    )
    return ranked.select(
        "feature", "category", "n", (col("n") / col("upto_all")).alias("share"), "place"
    )


def preview_categories(
    df: DataFrame, columns: Sequence[str], key: str, max_categories: int = 5
) -> DataFrame:
    """Return each feature's `n_distinct` and `first_levels`, the first categories to appear in key order."""
    categories = materialize(category_counts(df, columns, [key], first_key=F.min(key)))
    distinct_counts = categories.groupBy("feature").agg(
        F.count("*").alias("n_distinct")
    )
    previews = (
        categories.withColumn(
            "place",
            row_number().over(Window.partitionBy("feature").orderBy("first_key")),
        )
        .filter(col("place") <= max_categories)
        .groupBy("feature")
        .agg(
            sort_array(collect_list(struct("place", "category")))["category"].alias(
                "first_levels"
            )
        )
    )
    features = create_local_df(
        df.sparkSession, [(name,) for name in columns], "feature string"
    )
    return features.join(
        distinct_counts.join(previews, "feature"), "feature", "left"
    ).select(
        "feature",
        coalesce("n_distinct", lit(0)).alias("n_distinct"),
        coalesce("first_levels", array()).alias("first_levels"),
    )


def _profile_columns(df: DataFrame, columns: Sequence[str], numeric: bool) -> DataFrame:
    long_df = melt(df, columns, as_type="string")
    counts = long_df.groupBy("feature", "value").agg(F.count("*").alias("n"))
    is_not_null = col("value").isNotNull()
    n = col("n")
    tiebreaker = col("value").cast("double") if numeric else lit(0.0)
    mode = F.min(
        when(is_not_null, struct((-n).alias("rank"), tiebreaker.alias("size"), "value"))
    )
    n_null = F.sum(when(is_not_null, 0).otherwise(n))
    kind = "numeric" if numeric else "text"
    summary = counts.groupBy("feature").agg(
        lit(kind).alias("kind"),
        n_null.alias("n_null"),
        (n_null / F.sum(n)).alias("null_share"),
        F.count("value").alias("n_distinct"),
        mode["value"].alias("top_value"),
        coalesce(-mode["rank"], lit(0)).alias("top_count"),
    )
    return _fill_missing_features(
        summary, columns, {"kind": kind, "n_null": 0, "n_distinct": 0, "top_count": 0}
    )


def table_profile(df: DataFrame) -> DataFrame:
    """Compute each column's null count, distinct count and mode, plus range and moments for numeric columns."""
    numeric_cols = numeric_columns(df)
    non_numeric_cols = [name for name in df.columns if name not in numeric_cols]
    moments = (
        melt(df, numeric_cols)
        .groupBy("feature")
        .agg(
            count_if(col("value") == 0).alias("n_zero"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean"),
            stddev_samp("value").alias("std"),
        )
    )
    profiles = union_by_name(
        [
            _profile_columns(df, numeric_cols, numeric=True),
            _profile_columns(df, non_numeric_cols, numeric=False),
        ]
    )
    moments = _fill_missing_features(moments, numeric_cols, {"n_zero": 0})
    return profiles.join(moments, "feature", "left").withColumnRenamed(
        "feature", "column_name"
    )


def _sketch_columns(df: DataFrame, columns: Sequence[str], numeric: bool) -> DataFrame:
    value = col("value")
    approx_distinct = hll_sketch_estimate(
        hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), 14)
    )
    probabilities = list(QUARTILES.values())
    quartiles = (
        percentile_approx(value, probabilities, 1000)
        if numeric
        else lit(None).cast("array<double>")
    )
    return (
        melt(df, columns, as_type="double" if numeric else "string")
        .groupBy("feature")
        .agg(
            F.count(value).alias("n_values"),
            (count_if(value.isNull()) / F.count("*")).alias("null_share"),
            approx_distinct.alias("approx_distinct"),
            *[quartiles[index].alias(name) for index, name in enumerate(QUARTILES)],
        )
    )


def sketch_profile(df: DataFrame) -> DataFrame:
    """Compute exact null shares and approximate distinct counts and quartiles, shuffling only fixed-size sketches."""
    numeric_cols = numeric_columns(df)
    non_numeric_cols = [name for name in df.columns if name not in numeric_cols]
    summary = union_by_name(
        [
            _sketch_columns(df, columns[start : start + SKETCHES_PER_SCAN], numeric)
            for columns, numeric in ((numeric_cols, True), (non_numeric_cols, False))
            for start in range(0, len(columns), SKETCHES_PER_SCAN)
        ]
    )
    return _fill_missing_features(
        summary, df.columns, {"n_values": 0, "approx_distinct": 0}
    )


def _column_ranges(df: DataFrame, columns: Sequence[str]) -> list[Row]:
    summaries = [
        struct(
            F.count(v).alias("n"),
            F.min(v).alias("low"),
            F.max(v).alias("high"),
            stddev_samp(v).alias("std"),
        )
        for v in (col(quoted(name)).cast("double") for name in columns)
    ]
    return df.agg(array(*summaries)).first()[0]


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 20) -> DataFrame:
    """Count values in equal-width, left-closed bins over each column's range, including empty bins."""
    ranges = {
        name: (
            (stats.low, stats.high)
            if stats.low < stats.high
            else (stats.low - 0.5, stats.high + 0.5)
        )
        for name, stats in zip(columns, _column_ranges(df, columns))
        if stats.n
    }
    low, high = (
        constant_vector(bounds[side] for bounds in ranges.values())[col("position")]
        for side in (0, 1)
    )
    # The epsilon stops floating-point error from putting a value on a bin edge into the previous bin.
    bin_index = least(
        floor(bins * (col("value") - low) / (high - low) + 1e-9), lit(bins - 1)
    )
    counts = (
        melt(df, list(ranges))
        .dropna()
        .groupBy("feature", bin_index.cast("int").alias("bin"))
        .count()
    )
    bin_edges = {
        name: np.linspace(*bounds, bins + 1) for name, bounds in ranges.items()
    }
    bins_df = create_local_df(
        df.sparkSession,
        [
            (name, index, edges[index], edges[index + 1])
            for name, edges in bin_edges.items()
            for index in range(bins)
        ],
        "feature string, bin int, bin_start double, bin_end double",
    )
    return (
        null_safe_left_join(bins_df, counts, ["feature", "bin"])
        .withColumnRenamed("count", "n")
        .fillna({"n": 0})
    )


def density_curves(
    df: DataFrame, columns: Sequence[str], grid_points: int = 200
) -> DataFrame:
    """Evaluate a Gaussian KDE with Scott's bandwidth on a grid around each non-constant column's range.

    Values are pre-aggregated into bins of 1/32 bandwidth, and each bin contributes only to grid points within
    eight bandwidths, so the cost after the scan is nearly independent of the row count.
    """
    ranges = {
        name: r
        for name, r in zip(columns, _column_ranges(df, columns))
        if r.n and r.low < r.high
    }
    bandwidths = [r.std * r.n**-0.2 for r in ranges.values()]
    grids = [
        np.linspace(r.low - 3 * bw, r.high + 3 * bw, grid_points)
        for r, bw in zip(ranges.values(), bandwidths)
    ]
    bandwidth, start, step, n = (
        constant_vector(values)[col("position")]
        for values in (
            bandwidths,
            [grid[0] for grid in grids],
            [(grid[-1] - grid[0]) / (grid_points - 1) for grid in grids],
            [r.n for r in ranges.values()],
        )
    )
    offset = col("offset")
    first_point = greatest(floor((offset - 8 * bandwidth) / step), lit(0))
    last_point = least(ceil((offset + 8 * bandwidth) / step), lit(grid_points - 1))
    kernel = exp(-0.5 * ((col("point") * step - offset) / bandwidth) ** 2) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    densities = (
        melt(df, list(ranges))
        .dropna()
        .withColumn("offset", col("value") - start)
        .groupBy("position", floor(32 * offset / bandwidth).alias("sliver"))
        .agg(F.count("*").alias("copies"), avg("offset").alias("offset"))
        .withColumn("point", explode(sequence(first_point, last_point)))
        .groupBy("position", "point")
        .agg(F.sum(col("copies") / n * kernel).alias("density"))
    )
    grid_df = create_local_df(
        df.sparkSession,
        [
            (i, name, point, bandwidths[i], x)
            for i, name in enumerate(ranges)
            for point, x in enumerate(grids[i])
        ],
        "position int, curve string, point int, bandwidth double, x double",
    )
    return (
        null_safe_left_join(grid_df, densities, ["position", "point"])
        .drop("position")
        .fillna({"density": 0.0})
    )
