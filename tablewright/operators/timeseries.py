"""Operators for daily time series stored as rows of (`series_id`, `ds`, `log_y`).

`daily_observations` first deduplicates readings to one row per series and day. Each series' size is then
bounded by its date range, and all later steps are window functions that share one shuffle by series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    desc,
    explode,
    format_string,
    greatest,
    last,
    lead,
    least,
    lit,
    log,
    max_by,
    percentile,
    regr_slope,
    sequence,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    when,
)

from tablewright.functions.dates import parse_iso_date
from tablewright.functions.numeric import sum_columns
from tablewright.operators.joins import LookupTable
from tablewright.operators.metrics import TOLERANCE

DAYS_PER_WEEK = 7
# Below this standard deviation a series is effectively constant, so its z-scores are meaningless.
MIN_STDDEV = 1e-6


def _series_window() -> WindowSpec:
    return Window.partitionBy("series_id")


def _ordered_series_window() -> WindowSpec:
    return _series_window().orderBy("ds")


def valid_readings(readings: DataFrame) -> DataFrame:
    """Return `series_id`, `ds`, `reading_id` and `log_y` for readings with a valid date and a finite positive value."""
    filtered = readings.filter((col("y") > 0) & (col("y") < float("inf")))
    parsed = filtered.select(
        "series_id",
        parse_iso_date(col("ds")).alias("ds"),
        "reading_id",
        log("y").alias("log_y"),
    )
    return parsed.filter(col("ds").isNotNull())


def latest_per_day(valid_df: DataFrame) -> DataFrame:
    """Keep the valid reading with the highest id per series and day, so corrections supersede earlier readings."""
    latest_aggs = [
        F.max("reading_id").alias("reading_id"),
        max_by("log_y", "reading_id").alias("log_y"),
    ]
    return valid_df.groupBy("series_id", "ds").agg(*latest_aggs)


def daily_observations(readings: DataFrame) -> DataFrame:
    """Return one log value per series and observed day."""
    return latest_per_day(valid_readings(readings)).drop("reading_id")


def with_holdout(observations: DataFrame, holdout_size: int) -> DataFrame:
    """Add `is_holdout`, true for the last `holdout_size` observations of each series."""
    return observations.withColumn(
        "is_holdout", lead("ds", holdout_size).over(_ordered_series_window()).isNull()
    )


def filter_by_min_length(daily_df: DataFrame, min_rows: int) -> DataFrame:
    """Keep the series with at least `min_rows` rows."""
    return (
        daily_df.withColumn("_rows", count("*").over(_series_window()))
        .filter(col("_rows") >= min_rows)
        .drop("_rows")
    )


def fill_missing_days(observations: DataFrame) -> DataFrame:
    """Insert the missing days within each series, linearly interpolating `log_y`.

    Adds `observed`. Any other columns are forward-filled from the previous observation.
    """
    delta_cols = {
        "_gap": coalesce(
            datediff(lead("ds").over(_ordered_series_window()), "ds"), lit(1)
        ),
        "_rise": coalesce(
            lead("log_y").over(_ordered_series_window()) - col("log_y"), lit(0.0)
        ),
    }
    step = col("_step")
    filled_cols = {
        "ds": date_add("ds", step),
        "log_y": col("log_y") + col("_rise") * step / col("_gap"),
        "observed": step == 0,
    }
    daily_df = observations.withColumns(delta_cols).withColumn(
        "_step", explode(sequence(lit(0), col("_gap") - 1))
    )
    return daily_df.withColumns(filled_cols).drop("_step", *delta_cols)


def interpolate(daily_df: DataFrame, column: str) -> DataFrame:
    """Linearly interpolate the column's nulls over time. Trailing nulls are forward-filled; leading nulls remain."""
    observation = when(
        col(column).isNotNull(), struct("ds", col(column).alias("value"))
    )
    # A backward frame in descending order runs in linear time, whereas Spark rescans an unbounded following frame.
    endpoint_cols = {
        name: last(observation, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        for name, window in (
            ("_before", _ordered_series_window()),
            ("_after", _series_window().orderBy(desc("ds"))),
        )
    }
    fraction = try_divide(
        datediff("ds", "_before.ds"), datediff("_after.ds", "_before.ds")
    )
    interpolated = col("_before.value") + fraction * (
        col("_after.value") - col("_before.value")
    )
    return (
        daily_df.withColumns(endpoint_cols)
        .withColumn(column, coalesce(column, interpolated, "_before.value"))
        .drop(*endpoint_cols)
    )


def detrend(daily_df: DataFrame) -> DataFrame:
    """Add each series' least-squares `slope` per day, its `trend`, and `detrended`, which preserves the mean."""
    day, value = unix_date("ds"), col("log_y")
    slope = coalesce(regr_slope(value, day).over(_series_window()), lit(0.0))
    drift = slope * (day - avg(day).over(_series_window()))
    return daily_df.withColumns(
        {
            "slope": slope,
            "trend": avg(value).over(_series_window()) + drift,
            "detrended": value - drift,
        }
    )


def decompose(daily_df: DataFrame) -> DataFrame:
    """Decompose each series into `trend` (a centred weekly moving average), `seasonal` and `residual`.

    Series must have no gaps. Those shorter than two weeks are dropped.
    """
    week_window = _ordered_series_window().rowsBetween(
        -(DAYS_PER_WEEK // 2), DAYS_PER_WEEK // 2
    )
    with_trend = filter_by_min_length(daily_df, 2 * DAYS_PER_WEEK).withColumn(
        "trend",
        when(
            count("*").over(week_window) == DAYS_PER_WEEK,
            avg("log_y").over(week_window),
        ),
    )
    detrended = col("log_y") - col("trend")
    weekday = F.weekday("ds")
    weekday_effects = array(
        *[
            avg(when(weekday == day, detrended)).over(_series_window())
            for day in range(DAYS_PER_WEEK)
        ]
    )
    mean_effect = (
        sum_columns(col("_effects")[day] for day in range(DAYS_PER_WEEK))
        / DAYS_PER_WEEK
    )
    return (
        with_trend.withColumn("_effects", weekday_effects)
        .withColumn("seasonal", col("_effects")[weekday] - mean_effect)
        .withColumn("residual", detrended - col("seasonal"))
        .drop("_effects")
    )


def series_zscore(column: str) -> Column:
    """Return the column's z-score within its series, using the population standard deviation."""
    stddev = stddev_pop(column).over(_series_window())
    return when(
        stddev > MIN_STDDEV,
        try_divide(col(column) - avg(column).over(_series_window()), stddev),
    )


def with_lagged_zscore(
    daily_df: DataFrame, column: str, window_size: int = DAYS_PER_WEEK
) -> DataFrame:
    """Add the `baseline_mean` and `baseline_std` of the preceding `window_size` rows, and the resulting z-score `z`."""
    baseline_window = _ordered_series_window().rowsBetween(-window_size, -1)
    has_full_window = count(column).over(baseline_window) == window_size
    baseline_cols = {
        "baseline_mean": when(has_full_window, avg(column).over(baseline_window)),
        "baseline_std": when(has_full_window, stddev_pop(column).over(baseline_window)),
    }
    z = when(
        col("baseline_std") > MIN_STDDEV,
        try_divide(col(column) - col("baseline_mean"), "baseline_std"),
    )
    return daily_df.withColumns(baseline_cols).withColumn("z", z)


def event_calendar(events: DataFrame) -> LookupTable:
    """Build a lookup of `holidays`, `event_terms` (name and day offset) and `is_event_day` per day in an event window.

    Exploding the windows turns the range join with the series into an equi-join on the date.
    """
    exploded = events.select(
        "holiday",
        "ds",
        explode(sequence("lower_window", "upper_window")).alias("offset"),
    )
    calendar_df = exploded.groupBy(date_add("ds", col("offset")).alias("ds")).agg(
        bool_or(col("offset") == 0).alias("is_event_day"),
        sort_array(collect_set("holiday")).alias("holidays"),
        sort_array(collect_set(format_string("%s%+d", "holiday", "offset"))).alias(
            "event_terms"
        ),
    )
    return LookupTable.measure(calendar_df, ["ds"])


def with_events(daily_df: DataFrame, calendar: LookupTable) -> DataFrame:
    """Join the columns of an `event_calendar`, defaulting to false and empty arrays on days without events."""
    defaults = {"is_event_day": lit(False), "holidays": array(), "event_terms": array()}
    return calendar.attach(daily_df).withColumns(
        {name: coalesce(name, value) for name, value in defaults.items()}
    )


def is_spike(threshold: float = 3.0) -> Column:
    """Return a condition that is true when the absolute `z` exceeds `threshold` and `is_event_day` is false."""
    return coalesce(F.abs("z") > threshold, lit(False)) & ~col("is_event_day")


def repair_spikes(daily_df: DataFrame, calendar: LookupTable) -> DataFrame:
    """Add the weekly residual's z-score `z`, `is_outlier`, and `repaired`, which replaces outliers by interpolation."""
    scored = with_lagged_zscore(decompose(with_events(daily_df, calendar)), "residual")
    flagged = scored.withColumn("is_outlier", is_spike())
    return interpolate(
        flagged.withColumn("repaired", when(~col("is_outlier"), col("log_y"))),
        "repaired",
    )


def extend_calendar(observations: DataFrame, days_ahead: int) -> DataFrame:
    """Generate every date from each series' start to `days_ahead` past its end, flagging the extension `is_future`."""
    date_ranges = observations.groupBy("series_id").agg(
        F.min("ds").alias("first"), F.max("ds").alias("last")
    )
    date_spine = date_ranges.withColumn(
        "ds", explode(sequence(unix_date("first"), unix_date("last") + days_ahead))
    )
    day = date_from_unix_date("ds")
    return date_spine.select(
        "series_id", day.alias("ds"), (day > col("last")).alias("is_future")
    )


def monthly_box_stats(daily_df: DataFrame) -> DataFrame:
    """Compute box-plot statistics per series and calendar month, pooled across years."""
    month, value = F.month("ds"), col("log_y")
    quartiles = percentile(value, [0.25, 0.5, 0.75]).over(
        Window.partitionBy("series_id", month)
    )
    q25, median, q75 = (col("quartiles")[i] for i in range(3))
    fence_margin = 1.5 * (q75 - q25) + TOLERANCE
    is_inlier = value.between(q25 - fence_margin, q75 + fence_margin)
    return (
        daily_df.withColumn("quartiles", quartiles)
        .groupBy("series_id", month.alias("month_no"))
        .agg(
            count("*").alias("n_days"),
            F.min(least(when(is_inlier, value), q25)).alias("whisker_low"),
            F.min(q25).alias("q25"),
            F.min(median).alias("median"),
            F.min(q75).alias("q75"),
            F.max(greatest(when(is_inlier, value), q75)).alias("whisker_high"),
            count_if(~is_inlier).alias("n_outside"),
        )
    )
