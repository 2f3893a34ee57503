"""Tests that the block-partitioned kNN search limits shuffle size, broadcast size and per-task memory."""

import numpy as np
from pyspark.sql.functions import array, coalesce, col, lit

from tablewright.functions.vectors import FEATURES, KEY
from tablewright.operators import neighbors
from tablewright.operators.neighbors import knn_self_join, explode_neighbors
from tablewright.runtime import BROADCAST_SETTING
from tests.support import collect_to_pandas, nearest_by_brute_force, make_points_df


def test_block_search_does_not_broadcast_queries(spark, monkeypatch):
    session, plans = spark.newSession(), []
    session.conf.set(BROADCAST_SETTING, "0")
    values = np.random.default_rng(1).integers(0, 9, (200, 2)) / 10
    non_null_features = array(*[coalesce(col(FEATURES)[i], lit(0.0)) for i in range(2)])
    points_df = make_points_df(session, values).withColumn(FEATURES, non_null_features)
    original_checkpoint = type(points_df).checkpoint

    def spy_checkpoint(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df, *args)

    monkeypatch.setattr(type(points_df), "checkpoint", spy_checkpoint)
    result = collect_to_pandas(
        explode_neighbors(knn_self_join(points_df, 3)).checkpoint(), KEY, "place"
    )
    assert (
        result.neighbor_id.to_list()
        == nearest_by_brute_force(values, values, 3, others=True)[0].ravel().tolist()
    )
    assert not [
        line
        for plan in plans
        for line in plan.splitlines()
        if "BroadcastHash" in line and "_query" in line
    ]


def test_knn_self_join_skips_block_search_with_few_distinct_points(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "2000")
    monkeypatch.delattr(neighbors, "SpatialBlocks")
    values = np.random.default_rng(2).integers(0, 3, (400, 2)) / 2
    result = collect_to_pandas(
        explode_neighbors(knn_self_join(make_points_df(session, values), 3)),
        KEY,
        "place",
    )
    assert (
        result.neighbor_id.to_list()
        == nearest_by_brute_force(values, values, 3, others=True)[0].ravel().tolist()
    )


def test_queries_resolved_in_own_block_store_only_id_and_hits(spark, monkeypatch):
    session = spark.newSession()
    original_attach_hits = neighbors.attach_hits
    hit_dfs = []
    session.conf.set(BROADCAST_SETTING, "0")

    def spy_attach_hits(queries_df, search_results, *args):
        hit_dfs.append(search_results[0])
        return original_attach_hits(queries_df, search_results, *args)

    monkeypatch.setattr(neighbors, "attach_hits", spy_attach_hits)
    values = np.random.default_rng(3).normal(size=(1200, 2)).round(2)
    result = collect_to_pandas(
        explode_neighbors(knn_self_join(make_points_df(session, values), 3)),
        KEY,
        "place",
    )
    assert (
        result.neighbor_id.to_list()
        == nearest_by_brute_force(values, values, 3, others=True)[0].ravel().tolist()
    )
    assert dict(hit_dfs[0].dtypes)[neighbors.QUERY] == "bigint"
    assert 0 < hit_dfs[0].where(col(FEATURES).isNotNull()).count() < len(values) / 4
