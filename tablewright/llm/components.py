"""Distributed connected components using hooking and shortcutting (Liu and Tarjan, 2019)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from tablewright.runtime import materialize


def _orient_edges(df: DataFrame, partitions: int) -> DataFrame:
    edges_df = df.select(
        greatest("a", "b").alias("node"),
        least("a", "b").alias("lower"),
        *df.columns[2:],
    )
    return materialize(edges_df.coalesce(partitions))


def connected_components(df: DataFrame, partitions: int) -> DataFrame:
    """Map each `node` of the edge list (`a`, `b`) to the smallest node in its `component`, omitting those roots.

    In each iteration a node hooks to its smallest neighbour and shortcuts to that neighbour's parent. Its other edges
    are rewired to the parents of their endpoints. This preserves the components, never adds an edge, and converges to
    star graphs in a number of iterations logarithmic in component size. High-degree nodes are aggregated before the
    shuffle, and both sides of each join are materialized, with the partition count capped at `partitions`, so that
    adaptive query execution can split skewed joins.
    """
    oriented_df = _orient_edges(df.select("a", "b"), partitions)
    while True:
        edges_df = oriented_df.filter(col("node") > col("lower")).select(
            "node", "lower"
        )
        parents_df = materialize(
            edges_df.groupBy("node")
            .agg(F.min("lower").alias("hook"))
            .coalesce(partitions)
        )
        joined_df = edges_df.join(parents_df, "node").join(
            parents_df.toDF("lower", "next"), "lower", "left"
        )
        is_parent_edge = col("lower") == col("hook")
        oriented_df = _orient_edges(
            joined_df.select(
                when(is_parent_edge, col("node")).otherwise(col("hook")).alias("a"),
                coalesce("next", "lower").alias("b"),
                (is_parent_edge & col("next").isNull()).alias("settled"),
            ),
            partitions,
        )
        if oriented_df.filter(~col("settled")).isEmpty():
            return parents_df.toDF("node", "component")
