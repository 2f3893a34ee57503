"""Readers for the Parquet source tables and for derived views shared by several jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall, size, when

from tablewright.functions.vectors import FEATURES, KEY
from tablewright.operators.shape import columns_between, nullify_non_finite, points

WEATHER_SCHEMA = """
    obs_id bigint, obs_date string, location_name string,
    min_temp double, max_temp double, rainfall double, evaporation double, sunshine double,
    wind_gust_dir string, wind_gust_speed double, wind_dir_9am string, wind_dir_3pm string,
    wind_speed_9am double, wind_speed_3pm double, humidity_9am double, humidity_3pm double,
    pressure_9am double, pressure_3pm double, cloud_9am double, cloud_3pm double,
    temp_9am double, temp_3pm double, rain_today string, rain_tomorrow string, received_at timestamp_ntz
"""
READINGS_SCHEMA = "reading_id bigint, series_id bigint, ds string, y double, received_at timestamp_ntz"

# Null rate at or above which a weather measurement is too sparse to use as a feature.
WEATHER_NULL_THRESHOLD = 0.35

SALES = "item_outlet_sales"
NUM_TISSUE_FEATURES = 64
PATIENT_FEATURES = (
    "pregnancies",
    "glucose",
    "blood_pressure",
    "skin_thickness",
    "insulin",
    "bmi",
    "pedigree",
    "age",
)


def read_parquet(
    spark: SparkSession, path: str, predicate: Column | None = None
) -> DataFrame:
    """Read a Parquet table, replacing NaN and infinite values with null.

    `predicate` must reject nulls. It is also applied to the raw values so that it can be pushed down to the scan,
    which is not possible for a filter on the cleaned values.
    """
    raw_df = spark.read.parquet(path)
    return (
        nullify_non_finite(raw_df)
        if predicate is None
        else nullify_non_finite(raw_df.filter(predicate)).filter(predicate)
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, predicate: Column | None = None
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a directory, using `read_parquet`."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", predicate)


def has_sales() -> Column:
    """Return a predicate for outlet rows with known sales. These are used for training; the rest are scored."""
    return col(SALES).isNotNull()


def read_labelled_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled outlet rows used for training."""
    return read_table(spark, data_dir, "outlet_sales", has_sales())


def is_binary(label_col: str) -> Column:
    """Return true where the label is 0 or 1, and false (never null) otherwise."""
    return col(label_col).isNotNull() & col(label_col).isin(0, 1)


def binary(label_col: str) -> Column:
    """Return the label where it is 0 or 1, and null otherwise."""
    return when(is_binary(label_col), col(label_col))


def read_weather_reports(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Read deduplicated weather reports, selecting only `obs_id` and `columns` if any are given.

    Redelivered reports are exact duplicates, so a projection can use `distinct` (a hash aggregate) and avoid the
    sort needed to pick one row per ID.
    """
    reports = read_table(spark, data_dir, "weather_days")
    return (
        reports.select("obs_id", *columns).distinct()
        if columns
        else reports.dropDuplicates(["obs_id"])
    )


def read_tissue_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the key, features and both labels of tissue samples with a complete, finite feature vector."""
    samples = read_table(spark, data_dir, "tissue_samples")
    is_valid = (size("measures") == NUM_TISSUE_FEATURES) & forall(
        "measures", lambda value: F.abs(value) < float("inf")
    )
    return samples.filter(is_valid).withColumnsRenamed(
        {"sample_id": KEY, "measures": FEATURES}
    )


def read_patient_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the key, label and features of screenings with a known outcome and all eight measurements."""
    screenings = read_table(spark, data_dir, "patient_screenings").filter(
        col("outcome").isin(0, 1)
    )
    return points(screenings, "patient_id", PATIENT_FEATURES, "outcome")


def read_recipe_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the key and features of concrete mixes with values for all seven ingredients."""
    mixes = read_table(spark, data_dir, "concrete_mixes")
    return points(mixes, "mix_id", columns_between(mixes, "cement", "fine_aggregate"))
