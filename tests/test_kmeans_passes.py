import numpy as np

from tablewright.operators import clustering
from tests.support import make_points_df


def test_lloyd_iterations_read_all_points_from_cached_blocks(spark, monkeypatch):
    original_lloyd_pass = clustering._lloyd_pass
    block_checks = []

    def spy_lloyd_pass(blocks, moving):
        block_checks.append((blocks.is_cached, blocks.count() < 10))
        return original_lloyd_pass(blocks, moving)

    monkeypatch.setattr(clustering, "_lloyd_pass", spy_lloyd_pass)
    values = (
        np.random.default_rng(1).normal(size=(300, 2))
        + 50 * (np.arange(300) % 3)[:, None]
    )
    (model,) = clustering.fit_kmeans(make_points_df(spark, values), [3])
    assert set(block_checks) == {(True, True)}
    np.testing.assert_allclose(
        np.sort(model.means, axis=0), [values[i::3].mean(axis=0) for i in range(3)]
    )
