"""Binary class balancing by oversampling the minority or undersampling the majority.

Inputs are points: rows with a key, a 0/1 label and a feature vector.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    zip_with,
)

from tablewright.functions.draws import (
    DEFAULT_SEED,
    random_int,
    random_bits,
    random_uniform,
)
from tablewright.functions.vectors import (
    FEATURES,
    KEY,
    LABEL,
    constant_vector,
    from_matrix,
    to_matrix,
    vector_mean,
    vector_width,
)
from tablewright.operators.approximate_neighbors import approximate_nearest_others
from tablewright.operators.clustering import (
    deduplicate_points,
    fit_kmeans,
    init_centres,
)
from tablewright.operators.geometry import KDTree, Metric
from tablewright.operators.groups import with_group_summary
from tablewright.operators.joins import LookupTable, lookup_join
from tablewright.operators.moments import vector_moments
from tablewright.operators.neighbors import (
    EUCLIDEAN,
    NEIGHBORS,
    NeighborIndex,
    SpatialBlocks,
    knn_self_join,
    estimate_point_bytes,
    exclude_self_matches,
)
from tablewright.operators.ordering import allocate_proportionally, number_rows
from tablewright.operators.sampling import exact_sample_condition
from tablewright.runtime import (
    broadcast_limit,
    materialize,
    task_count,
    max_rows_per_task,
)

# A parent whose quota exceeds this many points is split across several tasks.
POINTS_PER_CHUNK = 1000
# Centroids are fitted separately in cells of this many points, which keeps the cost linear in the row count.
CENTROID_CELL_POINTS = 512
# Minimum inverted list size: searching this many points costs about as much as routing a query to the list.
LIST_POINTS = 2048


@dataclass(frozen=True)
class ClassBalance:
    """A set of points and its binary class counts. The minority is the less frequent label, or 1 on a tie."""

    points: DataFrame
    minority_label: int
    n_minority: int
    n_majority: int

    @classmethod
    def of(cls, points: DataFrame) -> ClassBalance:
        n_negative, n_positive = points.agg(
            count_if(col(LABEL) == 0), count_if(col(LABEL) == 1)
        ).first()
        return cls(
            points,
            int(n_positive <= n_negative),
            min(n_negative, n_positive),
            max(n_negative, n_positive),
        )

    @property
    def in_minority(self) -> Column:
        return col(LABEL) == self.minority_label

    @property
    def minority(self) -> DataFrame:
        return self.points.filter(self.in_minority)

    @property
    def majority(self) -> DataFrame:
        return self.points.filter(~self.in_minority)

    def shortfall(self, ratio: float = 1.0) -> int:
        """Return the number of extra minority points needed to reach `ratio` times the majority count."""
        return max(0, int(self.n_majority * ratio) - self.n_minority)

    def draw_from_majority(self, size: int, seed: int) -> Column:
        return exact_sample_condition(
            self.majority, KEY, size, self.n_majority, "undersample", seed
        )

    def minority_index(self, k: int, metric: Metric = EUCLIDEAN) -> NeighborIndex:
        return NeighborIndex(self.minority, k, metric, self.n_minority)


def with_class_weights(df: DataFrame, label: str) -> DataFrame:
    """Add `class_size`, `class_share` and a balanced `weight` that gives every class the same total weight."""
    class_sizes = LookupTable.measure(
        df.groupBy(label).agg(count("*").alias("class_size")), [label]
    )
    n_classes, n_rows = class_sizes.table.agg(count("*"), F.sum("class_size")).first()
    size = col("class_size")
    return class_sizes.attach(df).withColumns(
        {
            "class_share": size / lit(n_rows),
            "weight": lit(n_rows) / (size * float(n_classes)),
        }
    )


def _assign_uniform_quotas(
    parents: DataFrame, n_parents: int, total: int, seed: int
) -> DataFrame:
    """Split `total` evenly into a `quota` per parent, assigning the remainder to randomly sampled parents."""
    base_quota, remainder = divmod(total, n_parents) if n_parents else (0, 0)
    gets_extra = exact_sample_condition(
        parents, KEY, remainder, n_parents, "parents", seed
    )
    return parents.withColumn("quota", gets_extra.cast("long") + base_quota)


def _explode_by_quota(parents: DataFrame, few_parents: bool) -> DataFrame:
    """Explode each parent into `quota` rows, numbered by `child`. Quotas must be positive."""
    # Catalyst evaluates a constant sequence even on empty input, so it must be valid for a quota of 0.
    quota = greatest("quota", lit(1))
    chunks = parents.withColumn(
        "start", explode(sequence(lit(1), quota, lit(POINTS_PER_CHUNK)))
    )
    if few_parents:
        chunks = chunks.repartition(
            parents.sparkSession.sparkContext.defaultParallelism, KEY, "start"
        )
    child_indices = sequence("start", least(col("start") + POINTS_PER_CHUNK - 1, quota))
    return chunks.withColumn("child", explode(child_indices))


def _with_minority_neighbors(
    balance: ClassBalance, parents: DataFrame, k: int, metric: Metric = EUCLIDEAN
) -> DataFrame:
    """Return parents with a positive quota, adding their k nearest other minority points as `neighbors`."""
    active_parents = parents.filter(col("quota") > 0).select(
        KEY, LABEL, FEATURES, "quota"
    )
    return exclude_self_matches(
        balance.minority_index(k + 1, metric).attach(active_parents), k
    )


def _generate_synthetic_points(
    balance: ClassBalance, parents: DataFrame, seed: int
) -> DataFrame:
    """Generate `quota` points per parent, each interpolated a random fraction (`gap`) towards a random neighbour."""
    with_neighbor_ids = parents.withColumn(NEIGHBORS, col(NEIGHBORS)["key"])
    children = _explode_by_quota(
        with_neighbor_ids.filter(F.size(NEIGHBORS) > 0),
        few_parents=balance.n_majority > POINTS_PER_CHUNK * balance.n_minority,
    )
    neighbor_position = random_int(F.size(NEIGHBORS), "mate", KEY, "child", seed=seed)
    pairs = children.select(
        random_bits("synthetic", KEY, "child", seed=seed).alias(KEY),
        LABEL,
        col(KEY).alias("parent_id"),
        col(NEIGHBORS)[neighbor_position].alias("neighbor_id"),
        random_uniform("gap", KEY, "child", seed=seed).alias("gap"),
        col(FEATURES).alias("parent"),
    )
    neighbor_vectors = balance.minority.select(
        col(KEY).alias("neighbor_id"), col(FEATURES).alias("neighbor")
    )
    interpolated = zip_with(
        "parent", "neighbor", lambda start, end: start + col("gap") * (end - start)
    )
    size_bytes = estimate_point_bytes(
        balance.n_minority, vector_width(balance.minority)
    )
    if size_bytes > broadcast_limit(parents.sparkSession):
        # The shuffle-based lookup reads its input twice, which would rerun the neighbour search and its shuffles.
        pairs = materialize(pairs)
    return (
        LookupTable(neighbor_vectors, ["neighbor_id"], size_bytes)
        .attach(pairs)
        .withColumn(FEATURES, interpolated)
    )


def smote(
    balance: ClassBalance,
    k: int = 5,
    ratio: float = 1.0,
    metric: Metric = EUCLIDEAN,
    recall: float | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate synthetic points, each between a minority `parent` and one of its k nearest minority neighbours.

    Rows have a new random key, the label, the features and lineage columns: `parent_id`, `neighbor_id`,
    both source vectors and the interpolation fraction `gap`. The neighbour search is exact unless `recall`
    is given, which suits a very large, high-dimensional minority class. A minority class that fits in a
    single inverted list is always searched exactly.
    """
    parents = _assign_uniform_quotas(
        balance.minority, balance.n_minority, balance.shortfall(ratio), seed
    )
    if recall is None or balance.n_minority < 2 * LIST_POINTS:
        return _generate_synthetic_points(
            balance, _with_minority_neighbors(balance, parents, k, metric), seed
        )
    with_neighbors = approximate_nearest_others(parents, k, recall, metric, LIST_POINTS)
    return _generate_synthetic_points(
        balance, with_neighbors.filter(col("quota") > 0), seed
    )


def _with_majority_neighbor_counts(balance: ClassBalance, k: int) -> DataFrame:
    """Return the minority points with `rivals`, the number of majority points among their k nearest neighbours."""
    with_neighbors = exclude_self_matches(
        NeighborIndex(balance.points, k + 1).attach(balance.minority), k
    )
    n_majority_neighbors = F.size(
        F.filter(NEIGHBORS, lambda neighbor: neighbor[LABEL] != balance.minority_label)
    )
    return with_neighbors.withColumn("rivals", n_majority_neighbors).drop(NEIGHBORS)


def borderline_smote(
    balance: ClassBalance, k: int = 5, m_neighbors: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Apply `smote` to borderline minority points only, and add their count as `n_borderline`.

    A point is borderline if at least half, but not all, of its `m_neighbors` nearest neighbours are majority points.
    """
    n_majority_neighbors = col("rivals")
    is_borderline = (2 * n_majority_neighbors >= m_neighbors) & (
        n_majority_neighbors < m_neighbors
    )
    borderline = materialize(
        _with_majority_neighbor_counts(balance, m_neighbors).filter(is_borderline)
    )
    n_borderline = borderline.count()
    parents = _assign_uniform_quotas(
        borderline, n_borderline, balance.shortfall(), seed
    )
    synthetic = _generate_synthetic_points(
        balance, _with_minority_neighbors(balance, parents, k), seed
    )
    return synthetic.withColumn("n_borderline", lit(n_borderline).cast("long"))


def adasyn(balance: ClassBalance, k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Apply ADASYN: `smote` with quotas proportional to the majority count among each parent's k nearest neighbours."""
    candidates = materialize(
        _with_majority_neighbor_counts(balance, k).filter(col("rivals") > 0)
    )
    sort_keys = [random_bits("parents", KEY, seed=seed)]
    parents = allocate_proportionally(
        candidates, sort_keys, col("rivals"), balance.shortfall(), "quota"
    )
    return _generate_synthetic_points(
        balance, _with_minority_neighbors(balance, parents, k), seed
    )


def kmeans_smote(
    balance: ClassBalance, k: int = 5, n_clusters: int = 16, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Apply k-means SMOTE: `smote` within each cluster whose minority share is at least the overall share.

    This keeps new points out of regions where a minority row is more likely noise than signal. Clusters are
    convex, so a point interpolated between two members stays in the cluster.
    """
    if balance.n_minority < 2:
        return smote(balance, k, seed=seed)
    (clustering,) = fit_kmeans(balance.points, [n_clusters], restarts=1, seed=seed)
    clustered = materialize(
        balance.minority.withColumn("cluster", clustering.assignment())
    )
    minority_share = balance.n_minority / (balance.n_minority + balance.n_majority)
    min_count = constant_vector(
        np.maximum(clustering.sizes * minority_share - 1e-9, 2)
    )[col("cluster")]
    candidates = materialize(
        with_group_summary(clustered, ["cluster"], {"kin": count("*")}).filter(
            col("kin") >= min_count
        )
    )
    parents = _assign_uniform_quotas(
        candidates, candidates.count(), balance.shortfall(), seed
    )

    # An extra dimension separates clusters by more than any pairwise distance, so one k-NN search covers them all.
    moments = vector_moments(candidates)
    augmented_features = array_append(
        FEATURES, col("cluster") * float(1 + np.linalg.norm(moments.high - moments.low))
    )
    with_neighbors = knn_self_join(
        parents.withColumns({FEATURES: augmented_features, LABEL: col("cluster")}), k
    )
    restored_cols = {
        FEATURES: F.slice(FEATURES, 1, F.size(FEATURES) - 1),
        LABEL: lit(float(balance.minority_label)),
        NEIGHBORS: F.filter(
            NEIGHBORS, lambda neighbor: neighbor[LABEL] == col("cluster")
        ),
    }
    return _generate_synthetic_points(
        balance,
        with_neighbors.withColumns(restored_cols).filter(col("quota") > 0),
        seed,
    )


def union_synthetic(points: DataFrame, synthetic: DataFrame) -> DataFrame:
    """Union the original and synthetic points, adding an `is_synthetic` flag."""
    original_df, synthetic_df = (
        df.select(KEY, LABEL, FEATURES) for df in (points, synthetic)
    )
    return original_df.withColumn("is_synthetic", lit(False)).unionByName(
        synthetic_df.withColumn("is_synthetic", lit(True))
    )


def random_undersample(balance: ClassBalance, seed: int = DEFAULT_SEED) -> Column:
    """Return a filter condition that keeps all minority rows and an equal number of random majority rows."""
    return balance.in_minority | balance.draw_from_majority(balance.n_minority, seed)


def near_miss(balance: ClassBalance, k: int = 3) -> DataFrame:
    """Undersample with NearMiss, keeping all minority points and an equal number of majority points.

    Selects the majority points with the smallest `mean_distance` to their k nearest minority neighbours.
    """
    with_neighbors = balance.minority_index(k, Metric(decimals=12)).attach(
        balance.majority
    )
    columns = {
        "mean_distance": vector_mean(col(NEIGHBORS)["distance"]),
        "_row": monotonically_increasing_id(),
    }
    with_distances = materialize(
        with_neighbors.withColumns(columns).drop(NEIGHBORS)
    ).withColumn("_mean", F.round("mean_distance", 9))
    # Only the sort keys are shuffled. The broadcast side is one row: the sort keys of the last point to keep.
    sort_keys = ["_mean", KEY, "_row"]
    cutoff_row = number_rows(with_distances.select(*sort_keys), sort_keys).filter(
        col("place") == balance.n_minority
    )
    cutoff = broadcast(cutoff_row.select(struct(*sort_keys).alias("_last")))
    closest = with_distances.join(cutoff, struct(*sort_keys) <= col("_last"), "semi")
    return balance.minority.unionByName(
        closest.drop("_mean", "_row"), allowMissingColumns=True
    )


def tomek_links(balance: ClassBalance) -> DataFrame:
    """Flag Tomek links: pairs of mutual nearest neighbours from different classes.

    Adds `nearest_id`, `in_link` and `kept`, which is false only for majority points in a link.
    """
    nearest = get(NEIGHBORS, 0)
    columns = {"nearest_id": nearest["key"], "across": nearest[LABEL] != col(LABEL)}
    with_nearest = materialize(
        knn_self_join(balance.points, 1).withColumns(columns).drop(NEIGHBORS)
    )
    # Joining on both ids keeps every join key unique, avoiding skew when many points share a nearest neighbour.
    reversed_pairs = with_nearest.filter("across").select(
        col("nearest_id").alias(KEY),
        col(KEY).alias("nearest_id"),
        lit(True).alias("in_link"),
    )
    flagged = with_nearest.join(reversed_pairs, [KEY, "nearest_id"], "left").fillna(
        {"in_link": False}
    )
    return flagged.withColumn("kept", balance.in_minority | ~col("in_link")).drop(
        "across"
    )


def _fit_block_centroids(block: pa.Table, seed: int) -> pa.Table:
    """Compute the block's quota of k-means centroids, allocated proportionally across small k-d tree cells."""
    block = block.sort_by(KEY)
    points = to_matrix(block[FEATURES])
    weights = block["weight"].to_numpy()
    cells = KDTree.split(points, CENTROID_CELL_POINTS)[1]
    quotas = np.diff(
        np.cumsum([0, *map(len, cells)]) * block["quota"][0].as_py() // len(points)
    )
    rng = np.random.default_rng([seed, block["block"][0].as_py()])
    centroids = [
        init_centres(points[indices], weights[indices], k, rng)[0]
        for indices, k in zip(cells, quotas)
        if k
    ]
    return pa.table({FEATURES: from_matrix(np.vstack(centroids))})


def cluster_centroids(balance: ClassBalance, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return the feature vectors of `n_minority` k-means centroids of the majority class.

    The number of centroids grows with the table, so they are never collected to the driver. Instead, the
    feature space is partitioned into blocks, and each block computes its proportional share.
    """
    distinct_points = materialize(deduplicate_points(balance.majority))
    n_distinct = distinct_points.count()
    n_centroids = balance.n_minority
    if n_distinct <= n_centroids:
        duplicates = balance.majority.filter(
            balance.draw_from_majority(n_centroids - n_distinct, seed)
        )
        return distinct_points.select(FEATURES).unionByName(duplicates.select(FEATURES))
    with_blocks = SpatialBlocks(distinct_points, n_distinct).points
    quotas = allocate_proportionally(
        with_blocks.groupBy("block").count(),
        ["block"],
        col("count"),
        n_centroids,
        "quota",
    ).drop("count")
    n_partitions = task_count(
        distinct_points.sparkSession,
        n_distinct,
        CENTROID_CELL_POINTS,
        max_rows_per_task(distinct_points.sparkSession),
    )
    return (
        lookup_join(with_blocks, quotas, ["block"])
        .filter(col("quota") > 0)
        .repartition(n_partitions, "block")
        .groupBy("block")
        .applyInArrow(
            lambda block: _fit_block_centroids(block, seed), f"{FEATURES} array<double>"
        )
    )
