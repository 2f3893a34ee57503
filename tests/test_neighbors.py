import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tablewright.functions.vectors import KEY
from tablewright.operators.clustering import fit_hierarchy, fit_kmeans, knee
from tablewright.operators.geometry import Metric, PointBlock
from tablewright.operators.neighbors import (
    NeighborIndex,
    knn_self_join,
    explode_neighbors,
    search_blocks,
)
from tablewright.operators.outliers import isolation_scores, local_outlier_factors
from tests.support import (
    collect_to_pandas,
    make_df,
    nearest_by_brute_force,
    make_points_df,
)

MINKOWSKI_POWERS = {"euclidean": 2, "manhattan": 1, "chebyshev": np.inf}


def make_skewed_points(n: int = 300) -> np.ndarray:
    """Generate points on a coarse grid to force distance ties, with about a third duplicates and one outlier."""
    rng = np.random.default_rng(3)
    points = rng.integers(0, 12, (n, 3)) / 10
    points[rng.random(n) < 1 / 3] = points[0]
    points[-1] = 1e4
    return points


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.integers(1, 500),
    st.integers(1, 6),
    st.integers(1, 12),
    st.sampled_from(list(MINKOWSKI_POWERS)),
    st.integers(0, 99),
)
def test_point_block_search_matches_brute_force(size, width, k, name, seed):
    rng = np.random.default_rng(seed)
    points = 1000 + rng.integers(0, 8, (size, width)) / 10
    queries = 1000 + rng.integers(-3, 11, (40, width)) / 10
    _, neighbor_ids, _ = PointBlock(np.arange(size), points, k, Metric(name)).nearest(
        queries
    )
    assert (
        neighbor_ids.tolist()
        == nearest_by_brute_force(queries, points, k, MINKOWSKI_POWERS[name])[0]
        .ravel()
        .tolist()
    )


@pytest.mark.parametrize("name", ["euclidean", "manhattan"])
def test_category_codes_give_same_neighbors_as_one_hot_encoding(name):
    rng = np.random.default_rng(4)
    numeric_features = rng.normal(size=(900, 1)).round(1)
    codes = rng.integers(0, 5, (900, 2))
    label_encoded = np.hstack([numeric_features, codes * 1e9])
    one_hot = np.hstack([numeric_features, np.eye(5)[codes].reshape(900, -1)])
    _, neighbor_ids, _ = PointBlock(
        np.arange(900), label_encoded, 50, Metric(name, categories=2)
    ).nearest(label_encoded[:60])
    assert (
        neighbor_ids.tolist()
        == nearest_by_brute_force(one_hot[:60], one_hot, 50, MINKOWSKI_POWERS[name])[0]
        .ravel()
        .tolist()
    )


def test_knn_self_join_is_exact_for_broadcast_and_block_search(either_spark):
    points = make_skewed_points()
    result = collect_to_pandas(
        explode_neighbors(knn_self_join(make_points_df(either_spark, points), 4)),
        KEY,
        "place",
    )
    expected_ids, expected_distances = nearest_by_brute_force(
        points, points, 4, others=True
    )
    assert result.neighbor_id.to_list() == expected_ids.ravel().tolist()
    np.testing.assert_allclose(result.distance, expected_distances.ravel(), atol=1e-12)


def test_neighbor_index_handles_out_of_bounds_queries_and_k_above_block_size(
    tight_spark,
):
    points = make_skewed_points(200)
    queries = np.random.default_rng(5).integers(-30, 30, (150, 3)) / 10
    result = NeighborIndex(
        make_points_df(tight_spark, points), 45, Metric("manhattan")
    ).attach(make_points_df(tight_spark, queries))
    expected = nearest_by_brute_force(queries, points, 45, power=1)[0]
    assert (
        collect_to_pandas(explode_neighbors(result), KEY, "place").neighbor_id.to_list()
        == expected.ravel().tolist()
    )


def test_probing_empty_block_returns_no_rows(spark):
    points_df = make_points_df(spark, [[0.0]], [0]).withColumn(
        "block", lit(0).cast("long")
    )
    probes_df = make_df(spark, block=[0, 1], features=[[1.0], [2.0]], limit=[9.0, 9.0])
    assert [
        row.neighbors[0].distance
        for row in search_blocks(points_df, probes_df, 1, Metric()).collect()
    ] == [1.0]


def test_isolation_scores_are_highest_for_outlier_and_equal_for_duplicates(spark):
    points = make_skewed_points()
    scores = collect_to_pandas(
        isolation_scores(make_points_df(spark, points), trees=20), KEY
    ).score
    assert scores.idxmax() == len(points) - 1
    assert scores[(points == points[0]).all(axis=1)].nunique() == 1


def test_kmeans_caps_cluster_count_at_distinct_points(spark):
    k2_model, k3_model = fit_kmeans(
        make_points_df(spark, [[0.0]] * 5 + [[1.0]] + [[10.0]] * 2), range(2, 6)
    )
    assert sorted(k2_model.sizes) == [2, 6] and k2_model.cost == pytest.approx(5 / 6)
    assert sorted(k3_model.sizes) == [1, 2, 5] and k3_model.cost == 0


def test_hierarchical_clustering_merges_closest_clusters_first(spark):
    hierarchy = fit_hierarchy(
        make_points_df(spark, [[0.0], [0.0], [1.0], [10.0], [12.0]])
    )
    assert [merge.size for merge in hierarchy.merges] == [3, 2, 5]
    assert hierarchy.merges[1].height == pytest.approx(2)
    assert sorted(np.bincount(hierarchy.cut(2), hierarchy.leaves.sizes)) == [2, 3]


def test_knee_returns_first_point_farthest_below_chord():
    assert (knee([10, 3, 2, 1]), knee([3, 2, 1]), knee([5])) == (1, 0, 0)
