"""Clustering tissue samples, concrete recipes and subscriber accounts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, lit, struct

from tablewright.features.scalers import StandardScaler, YeoJohnson
from tablewright.features.selection import PrincipalComponents
from tablewright.functions.numeric import count_true
from tablewright.functions.vectors import (
    FEATURES,
    KEY,
    LABEL,
    constant_vector,
    to_vector,
)
from tablewright.models.recipes import filled_numbers
from tablewright.operators.clustering import (
    Clustering,
    select_by_elbow,
    fit_hierarchy,
    fit_kmeans,
)
from tablewright.operators.ordering import exact_quantiles
from tablewright.operators.profile import group_medians
from tablewright.operators.shape import columns_between, crosstab, to_examples, melt
from tablewright.plans.selection import principal_components, variance_curve
from tablewright.runtime import run_concurrently, create_local_df, materialize
from tablewright.sources.accounts import read_dense_numeric_accounts
from tablewright.sources.outputs import Outputs
from tablewright.sources.tables import (
    binary,
    read_table,
    read_recipe_points,
    read_tissue_points,
)

CLUSTER_COUNTS = range(2, 11)


def _standardize(points: DataFrame) -> DataFrame:
    return StandardScaler().fit(points).transform(points)


def _sweep_costs_to_df(spark: SparkSession, sweep: Sequence[Clustering]) -> DataFrame:
    return create_local_df(
        spark,
        [(len(clustering), clustering.cost) for clustering in sweep],
        "k int, cost double",
    )


def kmeans_elbow_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means on the recipes for k = 2 to 10 and flag the k at the elbow of the cost curve."""
    clusterings = fit_kmeans(
        _standardize(read_recipe_points(spark, data_dir)), CLUSTER_COUNTS
    )
    sweep = [
        clustering for clustering in clusterings if len(clustering) in CLUSTER_COUNTS
    ]
    rows = [
        (
            len(clustering),
            cluster_no,
            clustering.sizes.sum(),
            centroid,
            size,
            clustering.cost,
            clustering is select_by_elbow(sweep),
        )
        for clustering in sweep
        for cluster_no, (centroid, size) in enumerate(
            zip(clustering.centres, clustering.sizes)
        )
    ]
    schema = """
        k int, cluster_no int, n_mixes bigint, center array<double>, n_members bigint, cost double, is_elbow boolean
    """
    return create_local_df(spark, rows, schema)


def hierarchical_cluster_cuts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cut a dendrogram of the tissue samples into 2 to 10 clusters, each identified by its minimum sample ID."""
    samples = materialize(
        _standardize(read_tissue_points(spark, data_dir).select(KEY, FEATURES))
    )
    hierarchy = fit_hierarchy(samples)
    if hierarchy is None:
        return create_local_df(spark, [], "sample_id bigint, k int, cluster_id bigint")
    dendrogram = create_local_df(
        spark,
        hierarchy.merges,
        "node int, left int, right int, size bigint, height double",
    )
    Outputs.of(spark, "hierarchical_cluster_cuts", output_dir).table("tree", dendrogram)

    leaf_assignments = materialize(
        samples.select(
            col(KEY).alias("sample_id"), hierarchy.leaves.assignment().alias("leaf")
        )
    )
    min_ids = np.full(len(hierarchy.leaves), np.iinfo(np.int64).max)
    for leaf, min_id in (
        leaf_assignments.groupBy("leaf").agg(F.min("sample_id")).collect()
    ):
        min_ids[leaf] = min_id
    cuts = {k: hierarchy.cut(k) for k in CLUSTER_COUNTS if k <= len(min_ids)}
    lookup_rows = [
        (leaf, k, min_ids[labels == label].min())
        for k, labels in cuts.items()
        for leaf, label in enumerate(labels)
    ]
    cluster_lookup = create_local_df(
        spark, lookup_rows, "leaf int, k int, cluster_id bigint"
    )
    # Safe to broadcast: the number of leaves is fixed regardless of table size.
    return leaf_assignments.join(broadcast(cluster_lookup), "leaf").drop("leaf")


def expression_clustering(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run k-means on PCA-reduced samples and compare the result with hierarchical clusters and tissue labels."""
    samples = read_tissue_points(spark, data_dir)
    pca_pipeline = principal_components(samples, "knee")
    reduced = materialize(pca_pipeline.transform(samples))
    methods = [partial(fit_kmeans, cluster_counts=CLUSTER_COUNTS), fit_hierarchy]
    sweep, hierarchy = run_concurrently(spark, lambda fit: fit(reduced), methods)
    kmeans = select_by_elbow(sweep)
    clustered = materialize(
        reduced.select(
            col(KEY).alias("sample_id"),
            "tissue_label",
            lit(pca_pipeline["pca"].n_components).alias("n_components"),
            lit(len(kmeans)).alias("n_clusters"),
            kmeans.assignment().alias("flat_cluster"),
            constant_vector(hierarchy.cut(len(kmeans)))[hierarchy.leaves.assignment()]
            .cast("int")
            .alias("tree_cluster"),
        )
    )
    Outputs.of(spark, "expression_clustering", output_dir).tables(
        variance_curve=variance_curve(spark, pca_pipeline["pca"].shares),
        costs=_sweep_costs_to_df(spark, sweep),
        tree_against_flat=crosstab(
            clustered, "tree_cluster", "flat_cluster", range(len(kmeans))
        ),
        tissue_against_flat=crosstab(
            clustered, "tissue_label", "flat_cluster", range(len(kmeans))
        ),
    )
    return clustered.drop("tissue_label")


def concrete_mix_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Segment the concrete mixes with k-means and join each mix to its segment's size and medians."""
    mixes = read_table(spark, data_dir, "concrete_mixes").dropna()
    ingredient_count = count_true(
        col(name) > 0 for name in columns_between(mixes, "cement", "fine_aggregate")
    )
    mixes = mixes.withColumn("ingredients", ingredient_count)
    columns = columns_between(mixes, "cement", "ingredients")
    mixes = mixes.withColumns({KEY: col("mix_id"), FEATURES: to_vector(columns)})
    pca_pipeline = principal_components(mixes, "knee")
    reduced = materialize(pca_pipeline.transform(mixes))
    sweep = fit_kmeans(reduced, CLUSTER_COUNTS)
    segmented = materialize(
        reduced.select(
            "mix_id", *columns, select_by_elbow(sweep).assignment().alias("segment")
        )
    )

    outputs = Outputs.of(spark, "concrete_mix_segments", output_dir)
    outputs.table("costs", _sweep_costs_to_df(spark, sweep))
    segment_stats = outputs.table(
        "segments", group_medians(segmented, "segment", columns)
    )
    # Safe to broadcast: there are at most ten segments.
    return segmented.join(broadcast(segment_stats), "segment").select(
        "mix_id",
        "ingredients",
        lit(pca_pipeline["pca"].n_components).alias("n_components"),
        "segment",
        col("n").alias("segment_size"),
        "median_cement",
        col("median_compressive_strength").alias("median_strength"),
    )


def churn_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment all accounts by their numeric attributes and return each segment's size, churn rate and medians."""
    accounts, columns = read_dense_numeric_accounts(spark, data_dir)
    examples = materialize(to_examples(accounts, "account_id", columns, binary("y")))
    preprocessor = (
        filled_numbers()
        .then(power=YeoJohnson(), pca=PrincipalComponents("knee"))
        .fit(examples)
    )
    reduced = materialize(
        preprocessor.transform(examples.withColumn("raw", struct(*columns)))
    )
    segment = select_by_elbow(fit_kmeans(reduced, CLUSTER_COUNTS)).assignment()
    segmented = materialize(reduced.select(segment.alias("segment"), LABEL, "raw.*"))
    segment_stats = segmented.groupBy("segment").agg(
        count("*").alias("n_accounts"), avg(LABEL).alias("churn_rate")
    )
    medians = exact_quantiles(
        melt(segmented, columns, ["segment"]),
        "value",
        {"median": 0.5},
        ["segment", "feature"],
    )
    return segment_stats.join(medians.select("segment", "feature", "median"), "segment")
