"""Cleaning, decomposition and forecasting of daily page views, all on the log scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, median, when

from tablewright.functions.dates import fourier_terms
from tablewright.operators import timeseries
from tablewright.operators.forecast import DAYS_PER_YEAR, YEARLY_ORDER, forecast
from tablewright.operators.joins import LookupTable
from tablewright.operators.metrics import regression_leaderboard
from tablewright.runtime import materialize
from tablewright.sources.outputs import Outputs
from tablewright.sources.tables import read_table

SERIES_DAY_KEY = ["series_id", "ds"]


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_series", col("y") > 0)


def _load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.daily_observations(_load_readings(spark, data_dir))


def _load_gap_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.fill_missing_days(_load_observations(spark, data_dir)).drop(
        "observed"
    )


def _load_event_calendar(spark: SparkSession, data_dir: str) -> LookupTable:
    return timeseries.event_calendar(read_table(spark, data_dir, "holiday_events"))


def series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to daily frequency, interpolate missing days and flag the last year as holdout."""
    days = timeseries.fill_missing_days(
        timeseries.with_holdout(_load_observations(spark, data_dir), DAYS_PER_YEAR)
    )
    return days.select(*SERIES_DAY_KEY, "observed", "log_y", "is_holdout")


def series_linear_detrend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the linear trend from each series, preserving its level."""
    return timeseries.detrend(_load_gap_filled_series(spark, data_dir))


def series_monthly_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics per series and calendar month to show yearly seasonality."""
    return timeseries.monthly_box_stats(_load_gap_filled_series(spark, data_dir))


def series_seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series into trend, weekly seasonality and residual."""
    return timeseries.decompose(_load_gap_filled_series(spark, data_dir))


def series_outlier_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag non-holiday outliers in the weekly decomposition residual and replace them by interpolation."""
    repaired = timeseries.repair_spikes(
        _load_gap_filled_series(spark, data_dir), _load_event_calendar(spark, data_dir)
    )
    return repaired.select(*SERIES_DAY_KEY, "log_y", "z", "is_outlier", "repaired")


def series_residual_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores of the weekly decomposition residual against the full series and the preceding seven days."""
    days = timeseries.with_lagged_zscore(
        timeseries.decompose(_load_gap_filled_series(spark, data_dir)), "residual"
    )
    overall_z = timeseries.series_zscore("residual").alias("overall_z")
    return days.select(
        *SERIES_DAY_KEY, "residual", overall_z, col("z").alias("rolling_z")
    )


def series_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend each series by one year and add holiday features and yearly Fourier terms."""
    days = timeseries.extend_calendar(
        timeseries.valid_readings(_load_readings(spark, data_dir)), DAYS_PER_YEAR
    )
    days_with_events = timeseries.with_events(
        days, _load_event_calendar(spark, data_dir)
    ).drop("event_terms")
    return days_with_events.withColumns(
        fourier_terms(col("ds"), DAYS_PER_YEAR, YEARLY_ORDER)
    )


def series_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each series' last 365 observations from its cleaned history, with an 80% prediction interval."""
    outputs = Outputs.of(spark, "series_forecast", output_dir)
    calendar = _load_event_calendar(spark, data_dir)
    eligible_series = timeseries.filter_by_min_length(
        _load_observations(spark, data_dir),
        DAYS_PER_YEAR + 2 * timeseries.DAYS_PER_WEEK,
    )
    observations = materialize(timeseries.with_holdout(eligible_series, DAYS_PER_YEAR))
    holdout = observations.filter("is_holdout").select(
        *SERIES_DAY_KEY, col("log_y").alias("actual")
    )

    repaired = timeseries.repair_spikes(
        timeseries.fill_missing_days(observations.filter("NOT is_holdout")), calendar
    )
    history = outputs.table(
        "repaired_history",
        repaired.select(*SERIES_DAY_KEY, "observed", "log_y", "is_outlier", "repaired"),
    )
    days = history.select(
        *SERIES_DAY_KEY, col("repaired").alias("history")
    ).unionByName(holdout.select(*SERIES_DAY_KEY), True)
    predictions = outputs.table(
        "forecast", forecast(timeseries.with_events(days, calendar))
    )

    backtest = holdout.join(
        predictions.filter("is_future").select(
            *SERIES_DAY_KEY, "yhat", "yhat_lower", "yhat_upper"
        ),
        SERIES_DAY_KEY,
    )
    # An exact median is safe here because each series has only one year of errors.
    errors = backtest.groupBy("series_id").agg(
        median(F.abs(col("yhat") - col("actual"))).alias("medae")
    )
    outputs.table("errors", errors)
    return backtest


def series_holiday_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate forecasts separately for holidays and ordinary days to check whether holiday effects generalize."""
    forecasts = series_forecast(spark, data_dir, output_dir).withColumnRenamed(
        "yhat", "predicted"
    )
    forecasts_with_events = timeseries.with_events(
        forecasts, _load_event_calendar(spark, data_dir)
    )
    categorized = forecasts_with_events.withColumn(
        "day_kind", when(col("is_event_day"), "holiday").otherwise("ordinary")
    )
    backtest = materialize(categorized.select("day_kind", "actual", "predicted"))
    return regression_leaderboard(backtest, "day_kind").drop("place")
