"""Jobs that forecast next-day rain from raw weather reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, month

from tablewright.errors import InvalidTrainingDataError
from tablewright.features.assembly import NumericAssembler, SparseAssembler
from tablewright.features.encoders import OneHotEncoder
from tablewright.features.imputers import NumericImputer, NotNullValidator, TextImputer
from tablewright.features.scalers import StandardScaler
from tablewright.functions.dates import parse_iso_date
from tablewright.functions.text import yes_or_no
from tablewright.functions.vectors import KEY, LABEL, PREDICTION, PROBABILITY
from tablewright.models.mllib import SparseLogistic
from tablewright.models.pipeline import Pipeline
from tablewright.operators.metrics import class_report, confusion_matrix
from tablewright.operators.sampling import modulo_holdout
from tablewright.operators.shape import columns_between, to_examples
from tablewright.runtime import create_local_df, materialize
from tablewright.sources.outputs import Outputs
from tablewright.sources.tables import (
    WEATHER_NULL_THRESHOLD,
    read_table,
    read_weather_reports,
)


def build_rain_pipeline() -> Pipeline:
    """Build a pipeline of imputation, scaling, one-hot encoding and class-balanced logistic regression."""
    return Pipeline(
        {
            "fill_numbers": NumericImputer(),
            "fill_text": TextImputer(),
            "check": NotNullValidator(),
            "numbers": NumericAssembler(),
            "scale": StandardScaler(),
            "indicators": OneHotEncoder(),
            "assemble": SparseAssembler(),
            "model": SparseLogistic(balanced=True),
        }
    )


def _load_rain_examples(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> DataFrame:
    """Load labelled reports with valid dates, drop sparse columns, and add categorical `year` and `month`."""
    input_columns = columns_between(
        read_weather_reports(spark, data_dir), "location_name", "rain_today"
    )
    null_flags_df = read_weather_reports(
        spark, data_dir, *[isnull(name).alias(name) for name in input_columns]
    )
    null_fractions = (
        null_flags_df.selectExpr(
            *[f"coalesce(avg(int({name})), 1D) AS {name}" for name in input_columns]
        )
        .first()
        .asDict()
    )
    dropped_columns = {
        name: fraction
        for name, fraction in null_fractions.items()
        if fraction >= WEATHER_NULL_THRESHOLD
    }
    outputs.table(
        "dropped_columns",
        create_local_df(
            spark, dropped_columns.items(), "feature string, null_share double"
        ),
    )

    obs_date = parse_iso_date(col("obs_date"))
    date_features = {
        "year": F.year(obs_date).cast("string"),
        "month": month(obs_date).cast("string"),
    }
    feature_columns = [
        name
        for name in (*null_fractions, *date_features)
        if name not in dropped_columns
    ]
    reports_df = read_table(
        spark, data_dir, "weather_days", col("rain_tomorrow").isin("Yes", "No")
    )
    valid_df = reports_df.filter(obs_date.isNotNull()).withColumns(date_features)
    return materialize(
        to_examples(
            valid_df, "obs_id", feature_columns, col("rain_tomorrow") == "Yes"
        ).distinct()
    )


def _forecast_and_report(
    examples_df: DataFrame, is_holdout: Column, outputs: Outputs, *excluded_columns: str
) -> DataFrame:
    scored_df = (
        build_rain_pipeline()
        .fit(examples_df.filter(~is_holdout).drop(*excluded_columns))
        .transform(examples_df.filter(is_holdout))
    )
    forecasts_df = outputs.table(
        "forecasts",
        scored_df.select(
            col(KEY).alias("obs_id"),
            yes_or_no(col(LABEL) == 1).alias("actual"),
            PROBABILITY,
            yes_or_no(col(PREDICTION) == 1).alias("predicted"),
        ),
    )
    outputs.tables(
        confusion_matrix=confusion_matrix(forecasts_df, ["No", "Yes"]),
        class_report=class_report(forecasts_df),
    )
    return forecasts_df


def rain_forecast_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the rain model on 80% of the reports and score the 20% holdout set."""
    outputs = Outputs.of(spark, "rain_forecast_holdout", output_dir)
    return _forecast_and_report(
        _load_rain_examples(spark, data_dir, outputs), modulo_holdout(KEY, 5), outputs
    )


def rain_forecast_last_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest the rain model with a temporal split: train on earlier years and score the latest year."""
    outputs = Outputs.of(spark, "rain_forecast_last_year", output_dir)
    examples_df = _load_rain_examples(spark, data_dir, outputs)
    year = col("year").cast("int")
    counts_by_year = dict(examples_df.groupBy(year).count().collect())
    if len(counts_by_year) < 2:
        raise InvalidTrainingDataError(
            "a back-test needs reports from at least two years"
        )
    latest_year = max(counts_by_year)
    split_summary = [
        (
            latest_year,
            sum(counts_by_year.values()) - counts_by_year[latest_year],
            counts_by_year[latest_year],
        )
    ]
    outputs.table(
        "split",
        create_local_df(
            spark, split_summary, "held_out_year int, n_train bigint, n_test bigint"
        ),
    )
    return _forecast_and_report(examples_df, year == latest_year, outputs, "year")
