"""Helpers that give all fitted models a consistent output format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.functions.numeric import sigmoid
from tablewright.functions.vectors import PREDICTION, PROBABILITY
from tablewright.runtime import create_local_df


def with_probability(df: DataFrame, probability: Column) -> DataFrame:
    """Add the class 1 probability and the prediction, which is 1 if the probability exceeds 0.5 and 0 otherwise."""
    return df.withColumn(PROBABILITY, probability).withColumn(
        PREDICTION, (col(PROBABILITY) > 0.5).cast("double")
    )


def with_probability_from_log_odds(df: DataFrame, log_odds: Column) -> DataFrame:
    """Add the probability and prediction columns from the log odds of class 1."""
    return with_probability(df, sigmoid(log_odds))


def importance_table(
    spark: SparkSession, feature_names: Sequence[str], importances: Sequence[float]
) -> DataFrame:
    """Return a DataFrame of feature importances in descending order."""
    ranked = sorted(
        zip(feature_names, importances, strict=True), key=lambda entry: -entry[1]
    )
    return create_local_df(spark, ranked, "feature string, importance double")
