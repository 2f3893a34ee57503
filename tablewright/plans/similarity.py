"""Exact and approximate k-nearest-neighbour self-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, lit

from tablewright.functions.vectors import FEATURES, KEY
from tablewright.operators.approximate_neighbors import approximate_nearest_others
from tablewright.operators.geometry import Metric
from tablewright.operators.neighbors import (
    EUCLIDEAN,
    MANHATTAN,
    knn_self_join,
    explode_neighbors,
    with_inverse_distance_weights,
)
from tablewright.operators.shape import union_by_name
from tablewright.runtime import run_concurrently
from tablewright.sources.tables import read_recipe_points, read_tissue_points

NUM_NEIGHBORS = 7


def nearest_neighbor_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each recipe's seven exact nearest neighbours (Euclidean and Manhattan), with inverse-distance weights."""
    recipes = read_recipe_points(spark, data_dir)

    def find_neighbors(metric: Metric) -> DataFrame:
        neighbors = with_inverse_distance_weights(
            knn_self_join(recipes, NUM_NEIGHBORS, metric)
        )
        weight = element_at("weights", col("place")) / col("weight_sum")
        return explode_neighbors(neighbors, "weights", "weight_sum").select(
            lit(metric.name).alias("metric"),
            col(KEY).alias("mix_id"),
            "place",
            "neighbor_id",
            "distance",
            weight.alias("weight"),
        )

    return union_by_name(
        run_concurrently(spark, find_neighbors, [EUCLIDEAN, MANHATTAN])
    )


def approximate_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find seven approximate nearest neighbours for each 64-dimensional tissue sample without comparing all pairs."""
    samples = read_tissue_points(spark, data_dir).select(KEY, FEATURES)
    return explode_neighbors(
        approximate_nearest_others(samples, NUM_NEIGHBORS)
    ).withColumnRenamed(KEY, "sample_id")
