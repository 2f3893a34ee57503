import numpy as np
import pytest
from tablewright.functions.vectors import FEATURES, KEY, LABEL
from tablewright.operators import resampling
from tablewright.operators.clustering import fit_kmeans
from tablewright.operators.geometry import Metric, nearest_centres
from tablewright.operators.resampling import ClassBalance
from tests.support import (
    assert_same_rows,
    collect_to_pandas,
    nearest_by_brute_force,
    make_points_df,
)

POINTS = np.random.default_rng(6).normal(size=(240, 2)).round(1)
LABELS = (POINTS[:, 0] + np.random.default_rng(7).normal(size=240) > 1).astype(float)


def test_smote_matches_across_join_strategies_and_uses_nearest_neighbors(
    spark, tight_spark
):
    broadcast_result, shuffle_result = (
        collect_to_pandas(
            resampling.smote(ClassBalance.of(make_points_df(s, POINTS, LABELS)), 3)
        )
        for s in (spark, tight_spark)
    )
    assert_same_rows(broadcast_result, shuffle_result)
    minority = np.flatnonzero(LABELS)
    neighbors_by_parent = dict(
        zip(
            minority,
            minority[
                nearest_by_brute_force(
                    POINTS[minority], POINTS[minority], 3, others=True
                )[0]
            ],
        )
    )
    assert len(broadcast_result) == len(POINTS) - 2 * len(minority)
    assert all(
        neighbor in neighbors_by_parent[parent]
        for parent, neighbor in zip(
            broadcast_result.parent_id, broadcast_result.neighbor_id
        )
    )


@pytest.mark.parametrize("categories", [0, 2])
def test_smote_with_approximate_neighbors_has_high_recall(
    spark, monkeypatch, categories
):
    monkeypatch.setattr(resampling, "LIST_POINTS", 20)
    rng = np.random.default_rng(18)
    numeric_features = rng.normal(size=(1500, 12))
    codes = rng.integers(0, 3, (1500, categories))
    balance = ClassBalance.of(
        make_points_df(
            spark, np.hstack([numeric_features, codes]), np.arange(1500) < 500
        )
    )
    synthetic = collect_to_pandas(
        resampling.smote(balance, metric=Metric(categories=categories), recall=0.9)
    )
    one_hot = np.hstack([numeric_features, np.eye(3)[codes].reshape(1500, -1)])[:500]
    exact_neighbors = nearest_by_brute_force(one_hot, one_hot, 5, others=True)[0]
    assert len(synthetic) == 500 and synthetic.neighbor_id.max() < 500
    assert (
        exact_neighbors[synthetic.parent_id]
        == synthetic.neighbor_id.to_numpy()[:, None]
    ).any(axis=1).mean() > 0.85


def test_kmeans_smote_keeps_parent_neighbor_and_sample_in_same_eligible_cluster(spark):
    points_df = make_points_df(spark, POINTS, LABELS)
    synthetic = collect_to_pandas(resampling.kmeans_smote(ClassBalance.of(points_df)))
    (model,) = fit_kmeans(points_df, [16], restarts=1)
    clusters, synthetic_clusters = (
        nearest_centres(vectors, model.centres)[0]
        for vectors in (POINTS, np.stack(synthetic[FEATURES]))
    )
    assert len(synthetic) == len(POINTS) - 2 * LABELS.sum() and set(
        synthetic[LABEL]
    ) == {1}
    assert (synthetic_clusters == clusters[synthetic.parent_id]).all() and (
        synthetic_clusters == clusters[synthetic.neighbor_id]
    ).all()
    assert (np.bincount(clusters, LABELS) / np.bincount(clusters))[
        synthetic_clusters
    ].min() >= LABELS.mean()
    for parent, neighbor in zip(synthetic.parent_id, synthetic.neighbor_id):
        distances = np.linalg.norm(POINTS - POINTS[parent], axis=1)
        assert (
            distances[(LABELS == 1) & (clusters == clusters[parent])]
            < distances[neighbor] - 1e-9
        ).sum() <= 5


@pytest.mark.parametrize("labels", [[0, 0, 0, 0], [0, 0, 0, 1], [0, 1, 0, 1]])
def test_smote_returns_no_rows_for_too_few_minority_points_or_balanced_classes(
    spark, labels
):
    assert resampling.smote(
        ClassBalance.of(make_points_df(spark, POINTS[:4], labels))
    ).isEmpty()


def test_cluster_centroids_are_allocated_across_blocks(tight_spark):
    centroids = collect_to_pandas(
        resampling.cluster_centroids(
            ClassBalance.of(make_points_df(tight_spark, POINTS, LABELS))
        )
    )
    assert len(np.unique(np.stack(centroids[FEATURES]), axis=0)) == LABELS.sum()


def test_cluster_centroids_repeat_when_majority_has_too_few_distinct_points(spark):
    points_df = make_points_df(
        spark, [[5.0]] * 4 + [[0.0], [1.0], [2.0]], [0, 0, 0, 0, 1, 1, 1]
    )
    assert (
        resampling.cluster_centroids(ClassBalance.of(points_df)).collect()
        == [([5.0],)] * 3
    )


def test_near_miss_keeps_closest_points_and_excludes_features_from_sort(
    either_spark, monkeypatch
):
    original_number_rows = resampling.number_rows
    sorted_columns = []

    def spy_number_rows(df, *args):
        sorted_columns.extend(df.columns)
        return original_number_rows(df, *args)

    monkeypatch.setattr(resampling, "number_rows", spy_number_rows)
    result = collect_to_pandas(
        resampling.near_miss(
            ClassBalance.of(make_points_df(either_spark, POINTS, LABELS))
        ),
        KEY,
    )
    minority = np.flatnonzero(LABELS)
    majority = np.flatnonzero(LABELS == 0)
    distances = np.sort(
        np.linalg.norm(POINTS[majority, None] - POINTS[minority], axis=2)
    )[:, :3].mean(axis=1)
    closest = majority[np.argsort(distances.round(9), kind="stable")[: len(minority)]]
    assert result[KEY].to_list() == sorted([*minority, *closest])
    assert sorted_columns and FEATURES not in sorted_columns


def test_smote_does_not_recompute_neighbors_for_shuffle_lookup(
    tight_spark, monkeypatch
):
    original_attach = resampling.LookupTable.attach
    plans = []

    def spy_attach(lookup, df):
        if "parent_id" in df.columns:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_attach(lookup, df)

    monkeypatch.setattr(resampling.LookupTable, "attach", spy_attach)
    resampling.smote(ClassBalance.of(make_points_df(tight_spark, POINTS, LABELS)), 3)
    assert len(plans) == 1 and "Exchange" not in plans[0]
