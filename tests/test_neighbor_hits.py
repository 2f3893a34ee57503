"""Tests for per-task processing of nearest-neighbor search results."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tablewright.functions.vectors import FEATURES, KEY, LABEL, from_matrix
from tablewright.operators.geometry import Metric, PointBlock, top_k_per_query
from tablewright.operators.neighbors import (
    LIST,
    LISTS,
    _search_probed_lists,
    _BlockSearcher,
)
from tests.support import nearest_by_brute_force


def test_block_search_peak_memory_is_bounded_relative_to_result_size():
    values = np.random.default_rng(2).normal(size=(30_000, 4))
    points = pa.table(
        {
            KEY: np.arange(len(values)),
            LABEL: np.zeros(len(values)),
            FEATURES: from_matrix(values),
        }
    )
    searcher = _BlockSearcher(points, 51, Metric())
    tracemalloc.start()
    try:
        result = searcher(values)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 3 * result.nbytes


def test_candidates_are_ordered_by_query_score_and_key():
    rng = np.random.default_rng(3)
    query_ids = rng.integers(0, 30, 900)
    scores = rng.integers(0, 20, 900) / 10
    keys = rng.permutation(900)
    sorted_indices = sorted(range(900), key=lambda i: (scores[i], keys[i]))
    expected = [
        i
        for query_id in range(30)
        for i in [i for i in sorted_indices if query_ids[i] == query_id][:7]
    ]
    assert top_k_per_query(query_ids, scores, keys, 7).tolist() == expected
    assert not len(top_k_per_query(query_ids[:0], scores[:0], keys[:0], 7))


def test_block_search_deduplicates_queries(monkeypatch):
    values = np.random.default_rng(4).integers(0, 3, (500, 2)) / 2
    original_nearest = PointBlock.nearest
    query_counts = []

    def spy_nearest(block, queries, limit):
        query_counts.append(len(queries))
        return original_nearest(block, queries, limit)

    monkeypatch.setattr(PointBlock, "nearest", spy_nearest)
    points = pa.table(
        {
            KEY: np.arange(len(values)),
            LABEL: np.zeros(len(values)),
            FEATURES: from_matrix(values),
        }
    )
    neighbor_ids = _BlockSearcher(points, 3, Metric())(values).flatten().field("key")
    assert (
        neighbor_ids.to_pylist()
        == nearest_by_brute_force(values, values, 3)[0].ravel().tolist()
    )
    assert query_counts == [9]


def test_probed_list_search_peak_memory_is_bounded_relative_to_result_size():
    values = np.random.default_rng(5).normal(size=(30_000, 2))
    keys = np.arange(240)
    candidates = pa.table(
        {
            KEY: keys,
            LABEL: keys * 0.0,
            FEATURES: from_matrix(values[keys]),
            LIST: keys % 4,
        }
    )
    probed_lists = from_matrix(np.tile(np.arange(4), (len(values), 1)))
    queries = pa.table(
        {
            "query": from_matrix(values),
            LISTS: probed_lists,
            "limit": np.full(len(values), np.inf),
        }
    )
    tracemalloc.start()
    try:
        query_ids, hits = _search_probed_lists(queries, candidates, 51, Metric())
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 4 * (query_ids.nbytes + hits.nbytes)
    expected = nearest_by_brute_force(values[::1000], values[keys], 51)[0]
    assert hits["key"][query_ids % 1000 == 0].tolist() == expected.ravel().tolist()
