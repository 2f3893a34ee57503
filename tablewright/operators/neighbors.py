"""Exact k-nearest-neighbour join.

Small point sets are broadcast and searched within the query partitions. Larger ones are partitioned into
spatial blocks: each query first searches its home block, which gives an upper bound on its k-th distance,
and then only the other blocks whose bounding boxes are within that bound. In both cases the number of points
per task is bounded, and among duplicate points only the k with the lowest keys are searched, since the
rest can never be selected. A query's hits from each block are serialized as one binary value and decoded into
an array of neighbours only after the last shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tablewright.functions.arrays import distinct_rows, concat_ranges
from tablewright.functions.draws import random_int, random_uniform
from tablewright.functions.vectors import (
    FEATURES,
    KEY,
    LABEL,
    from_matrix,
    map_vectors,
    to_matrix,
    explode_features,
    vector_hash,
    vector_sum,
    vector_width,
)
from tablewright.operators.geometry import (
    BoundingBoxes,
    KDTree,
    Metric,
    PointBlock,
    top_k_per_query,
)
from tablewright.operators.joins import LookupTable, lookup_join
from tablewright.operators.shape import union_by_name
from tablewright.runtime import (
    broadcast_limit,
    fixed_task_count,
    materialize,
    freeze_worker_gc,
    spread,
    task_count,
    max_rows_per_task,
)

NEIGHBORS = "neighbors"
NEIGHBORS_TYPE = (
    "array<struct<score: double, key: bigint, distance: double, label: double>>"
)
# Query ID column: either a unique row ID or the `vector_hash` shared by all rows with the same features.
QUERY = "_query"
# Points in a block may be assigned to an inverted `list`; a probe then searches only those in its `lists`.
LIST, LISTS = "list", "lists"
# Serialized `_HIT` records for one query from one block.
_HITS = "_hits"
_HIT = np.dtype([("score", "<f8"), ("key", "<i8"), ("label", "<f8")])
_FOUND_SCHEMA = f"{QUERY} string, {NEIGHBORS} {NEIGHBORS_TYPE}"
# Maps queries and their score limits to the remaining blocks each query must search.
_CellRouter = Callable[[np.ndarray, np.ndarray], pa.ListArray]
EUCLIDEAN = Metric("euclidean")
MANHATTAN = Metric("manhattan")

# Sample used to build the k-d tree: maximum number of scalar values, and target points per cell within that cap.
SAMPLE_VALUES = 8_000_000
SAMPLE_PER_CELL = 256
# Below this many points, a search is too cheap to justify repartitioning the queries.
QUICK_SEARCH_POINTS = 4000
# Target bytes of queries and hits per task, and the number of hits a task processes per chunk.
TASK_BYTES = 48 * 2**20
HITS_PER_CHUNK = 2**18


def _pack_hits(query: np.ndarray, hits: np.ndarray, n_queries: int) -> pa.Array:
    """Serialize hits into one binary value per query. The hits must be sorted by query index."""
    offsets = (np.searchsorted(query, np.arange(n_queries + 1)) * _HIT.itemsize).astype(
        np.int32
    )
    return pa.Array.from_buffers(
        pa.binary(),
        n_queries,
        [None, pa.py_buffer(offsets), pa.py_buffer(hits.tobytes())],
    )


def _hits_to_list_array(
    query: np.ndarray, hits: np.ndarray, n_queries: int, metric: Metric
) -> pa.ListArray:
    """Convert hits sorted by query index to an Arrow array of `NEIGHBORS_TYPE`, with one list per query."""
    fields = {
        "score": hits["score"].round(metric.decimals),
        "key": hits["key"],
        "distance": metric.distance(hits["score"]),
        "label": hits["label"],
    }
    offsets = np.searchsorted(query, np.arange(n_queries + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def _nearest_hits(
    partials: Sequence[tuple[np.ndarray, np.ndarray]], k: int, metric: Metric
) -> tuple[np.ndarray, ...]:
    """Merge (query indices, hits) pairs into the top k hits per query, sorted by query, score and key."""
    query_idx, hits = map(np.concatenate, zip(*partials))
    top_k = top_k_per_query(
        query_idx, hits["score"].round(metric.decimals), hits["key"], k
    )
    return query_idx[top_k], hits[top_k]


def _tighten_bounds(
    query: np.ndarray, hits: np.ndarray, limit: np.ndarray, k: int, metric: Metric
) -> np.ndarray:
    """Lower the limit of each query with k hits to the highest score that could still tie with its k-th hit."""
    counts = np.bincount(query, minlength=len(limit))
    tightened = limit.copy()
    has_k_hits = counts == k
    tightened[has_k_hits] = metric.widen(
        hits["score"][np.cumsum(counts)[has_k_hits] - 1].round(metric.decimals)
    )
    return np.minimum(limit, tightened)


class _BlockSearcher:
    """Runs k-nearest-neighbour queries against a single block of points."""

    def __init__(self, points: pa.Table, k: int, metric: Metric) -> None:
        self.labels = points[LABEL].to_numpy()
        self.block = PointBlock(
            points[KEY].to_numpy(), to_matrix(points[FEATURES]), k, metric
        )

    def hits(
        self, queries: np.ndarray, limit: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return query indices and their hits, sorted by query, score and key.

        Queries are deduplicated before the search and batched by spatial locality.
        """
        unique_idx, inverse = distinct_rows(np.column_stack([queries, limit]))
        order = np.argsort(self.block.cells.locate(queries[unique_idx]))
        step = max(1, HITS_PER_CHUNK // self.block.k)

        def search_chunk(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            query_idx, point_idx, scores = self.block.nearest(
                queries[rows], limit[rows]
            )
            hits = np.empty(len(query_idx), _HIT)
            hits["score"], hits["key"], hits["label"] = (
                scores,
                self.block.keys[point_idx],
                self.labels[point_idx],
            )
            return np.bincount(query_idx, minlength=len(rows)), hits

        counts, hits = map(
            np.concatenate,
            zip(
                *map(
                    search_chunk,
                    np.split(unique_idx[order], range(step, len(order), step)),
                )
            ),
        )
        result_idx = np.argsort(order)[inverse]
        expanded_hits = hits[
            concat_ranges((np.cumsum(counts) - counts)[result_idx], counts[result_idx])
        ]
        return np.repeat(np.arange(len(queries)), counts[result_idx]), expanded_hits

    def __call__(self, queries: np.ndarray) -> pa.ListArray:
        return _hits_to_list_array(
            *self.hits(queries, np.full(len(queries), np.inf)),
            len(queries),
            self.block.metric,
        )


def _search_probed_lists(
    probes: pa.Table, points: pa.Table, k: int, metric: Metric
) -> tuple[np.ndarray, ...]:
    """Search each probe's inverted lists within this block, processing the probes in bounded chunks."""
    queries = to_matrix(probes["query"])
    probed_lists = to_matrix(probes[LISTS])
    point_lists = points[LIST].to_numpy()
    limits, points = probes["limit"].to_numpy(), points.combine_chunks()
    searchers = {
        list_id: _BlockSearcher(points.filter(point_lists == list_id), k, metric)
        for list_id in np.intersect1d(point_lists, probed_lists)
    }

    def search_chunk(chunk: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        limit, lists, partials = (
            limits[chunk],
            probed_lists[chunk],
            [(np.empty(0, np.int64), np.empty(0, _HIT))],
        )
        for list_id in np.intersect1d(list(searchers), lists):
            rows = np.flatnonzero(lists == list_id) // lists.shape[1]
            query_idx, hits = searchers[list_id].hits(queries[chunk[rows]], limit[rows])
            limit[rows] = _tighten_bounds(query_idx, hits, limit[rows], k, metric)
            partials.append((rows[query_idx], hits))
            if sum(len(partial_hits) for _, partial_hits in partials) > 2 * k * len(
                chunk
            ):
                partials = [_nearest_hits(partials, k, metric)]
                limit = _tighten_bounds(*partials[0], limit, k, metric)
        query_idx, hits = _nearest_hits(partials, k, metric)
        return chunk[query_idx], hits

    chunks = np.array_split(
        np.arange(len(queries)), math.ceil(len(queries) * k / HITS_PER_CHUNK)
    )
    return tuple(map(np.concatenate, zip(*map(search_chunk, chunks))))


def select_candidate_points(points: DataFrame, k: int) -> DataFrame:
    """Select key, label and features, keeping only the k lowest keys for each distinct feature vector."""
    label = col(LABEL) if LABEL in points.columns else lit(0)
    # Put the hash first so that the sort compares full vectors only among duplicates.
    duplicate_rank = row_number().over(
        Window.partitionBy(xxhash64(FEATURES), FEATURES).orderBy(KEY)
    )
    projected = points.select(
        col(KEY).cast("long"), label.cast("double").alias(LABEL), FEATURES
    )
    # Spark also applies this limit before the shuffle, so a large group of duplicates never lands in one task.
    return (
        projected.withColumn("copy", duplicate_rank)
        .filter(col("copy") <= k)
        .drop("copy")
    )


def _estimate_query_bytes(hits: int) -> Column:
    """Estimate the size in bytes of a query row with the given number of hits."""
    return F.size(FEATURES) * 8 + hits * _HIT.itemsize + 128


def _merge_top_k_hits(hit_lists: pa.ListArray, k: int, metric: Metric) -> pa.ListArray:
    """Merge each list of serialized hits into its k nearest neighbours, sorting in bounded chunks."""
    packed_hits = hit_lists.flatten()
    counts = pc.binary_length(packed_hits).to_numpy() // _HIT.itemsize
    if len(hit_lists) > 1 and counts.sum() > HITS_PER_CHUNK:
        halves = hit_lists[: len(hit_lists) // 2], hit_lists[len(hit_lists) // 2 :]
        return pa.concat_arrays([_merge_top_k_hits(half, k, metric) for half in halves])
    query_idx = np.repeat(
        np.arange(len(hit_lists)), hit_lists.value_lengths().fill_null(0).to_numpy()
    )
    hits = np.frombuffer(b"".join(packed_hits.to_pylist()), _HIT)
    return _hits_to_list_array(
        *_nearest_hits([(np.repeat(query_idx, counts), hits)], k, metric),
        len(hit_lists),
        metric,
    )


def _merge_hits_column(packed_hits: Column, k: int, metric: Metric) -> Column:
    """Return a column that merges an array of serialized hits into the k nearest neighbours."""

    def merge_hits(hit_lists: pa.Array) -> pa.Array:
        freeze_worker_gc()
        return _merge_top_k_hits(hit_lists, k, metric)

    # Mark the UDF nondeterministic so that Catalyst does not re-evaluate it for each filter on its result.
    return arrow_udf(merge_hits, NEIGHBORS_TYPE).asNondeterministic()(packed_hits)


def search_blocks(
    points: DataFrame, probes: DataFrame, k: int, metric: Metric
) -> DataFrame:
    """For each probe (`block`, features, score `limit`), return its `vector_hash` and nearest points in that block."""
    keyed_probes = materialize(
        probes.select("block", vector_hash().alias(QUERY), FEATURES, "limit")
    )
    return find_block_neighbors(points, keyed_probes, k, metric).select(
        QUERY, _merge_hits_column(array(_HITS), k, metric).alias(NEIGHBORS)
    )


def find_block_neighbors(
    points: DataFrame,
    probes: DataFrame,
    k: int,
    metric: Metric,
    router: _CellRouter | None = None,
) -> DataFrame:
    """Return each probe's query ID and the hits in its block. `probes` is read twice, so it should be cheap to compute.

    Skew is handled by salting: a block with many probes is replicated and its probes are distributed across the
    replicas. With `router`, the result also includes `others`, the blocks still to be searched, along with the
    features and tightened `limit`, which are null if no blocks remain.
    """
    spark = points.sparkSession
    weight = F.sum(_estimate_query_bytes(k)) / TASK_BYTES
    n_replicas = ceil(greatest(weight, count("*") / max_rows_per_task(spark))).cast(
        "int"
    )
    block_stats = LookupTable.measure(
        probes.groupBy("block").agg(n_replicas.alias("copies"), weight.alias("weight")),
        ["block"],
    )
    salted_probes = block_stats.attach(probes).withColumn(
        "copy", random_int(col("copies"), "probes", QUERY)
    )
    replicated_points = block_stats.attach(points).withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )

    def search_block(block_probes: pa.Table, block_points: pa.Table) -> pa.Table:
        freeze_worker_gc()
        if not block_points.num_rows or not block_probes.num_rows:
            return pa.table({})
        queries = to_matrix(block_probes["query"])
        limit = block_probes["limit"].to_numpy()
        if LISTS in block_probes.column_names:
            query_idx, hits = _search_probed_lists(
                block_probes, block_points, k, metric
            )
        else:
            query_idx, hits = _BlockSearcher(block_points, k, metric).hits(
                queries, limit
            )
        routing_columns = {}
        if router:
            limit = _tighten_bounds(query_idx, hits, limit, k, metric)
            remaining_blocks = router(queries, limit)
            pending_idx = pa.array(
                np.arange(len(queries)),
                mask=remaining_blocks.value_lengths().to_numpy() == 0,
            )
            vectors = from_matrix(queries).take(pending_idx)
            routing_columns = {
                FEATURES: vectors,
                "limit": pc.take(limit, pending_idx),
                "others": remaining_blocks,
            }
        return pa.table(
            {
                QUERY: block_probes[QUERY],
                _HITS: _pack_hits(query_idx, hits, block_probes.num_rows),
                **routing_columns,
            }
        )

    # The search is CPU-bound on little data, so AQE must not coalesce its partitions.
    total_weight = block_stats.table.agg(F.sum("weight")).first()[0] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(2 * total_weight)
    )
    grouped_probes, grouped_points = (
        side.drop("copies", "weight")
        .repartition(n_partitions, "block", "copy")
        .groupBy("block", "copy")
        for side in (
            salted_probes.withColumnRenamed(FEATURES, "query"),
            replicated_points,
        )
    )
    routing_ddl = (
        f", {FEATURES} array<double>, limit double, others array<bigint>"
        if router
        else ""
    )
    schema = f"{probes.select(QUERY).schema.toDDL()}, {_HITS} binary{routing_ddl}"
    return grouped_probes.cogroup(grouped_points).applyInArrow(search_block, schema)


def materialize_with_query_ids(queries: DataFrame) -> DataFrame:
    """Add a unique query ID to each row and materialize the result."""
    return materialize(queries.withColumn(QUERY, monotonically_increasing_id()))


def attach_hits(
    named: DataFrame, found: Sequence[DataFrame], k: int, metric: Metric
) -> DataFrame:
    """Add `neighbors` to the output of `materialize_with_query_ids` by merging the `find_block_neighbors` results."""
    total_bytes = named.agg(F.sum(_estimate_query_bytes(2 * k))).first()[0] or 0
    n_partitions = task_count(
        named.sparkSession, total_bytes, TASK_BYTES / 16, TASK_BYTES
    )
    hits = union_by_name([df.select(QUERY, _HITS) for df in found]).filter(
        length(_HITS) > 0
    )
    hits_by_query = (
        hits.repartition(n_partitions, QUERY)
        .groupBy(QUERY)
        .agg(collect_list(_HITS).alias(_HITS))
    )
    # Force a sort-merge join: Spark estimates sizes from the compressed source and might broadcast all the rows.
    joined = named.repartition(n_partitions, QUERY).join(
        hits_by_query.hint("merge"), QUERY, "left"
    )
    return joined.withColumn(NEIGHBORS, _merge_hits_column(col(_HITS), k, metric)).drop(
        QUERY, _HITS
    )


def merge_neighbors(found: DataFrame, k: int) -> DataFrame:
    """Merge per-block results, each with at most k neighbours, into the k nearest per query.

    Spark also applies the limit before the shuffle, so list sizes do not grow with the number of blocks.
    """
    rank = row_number().over(
        Window.partitionBy(QUERY).orderBy("neighbor.score", "neighbor.key")
    )
    return (
        found.select(QUERY, explode(NEIGHBORS).alias("neighbor"))
        .withColumn("place", rank)
        .filter(col("place") <= k)
        .groupBy(QUERY)
        .agg(sort_array(collect_list("neighbor")).alias(NEIGHBORS))
    )


def join_merged_neighbors(queries: DataFrame, found: DataFrame, k: int) -> DataFrame:
    """Merge the per-block neighbours and join them to the queries on the feature vector hash."""
    return lookup_join(
        queries.withColumn(QUERY, vector_hash()), merge_neighbors(found, k), [QUERY]
    ).drop(QUERY)


def brute_force_neighbors(
    points: DataFrame, queries: pa.Table, k: int, metric: Metric
) -> DataFrame:
    """Find exact neighbours for a few queries (ID and features) in one scan of the `select_candidate_points` output."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            neighbors = _BlockSearcher(pa.table(batch), k, metric)(
                to_matrix(queries[FEATURES])
            )
            yield pa.record_batch(
                {QUERY: queries[QUERY].combine_chunks(), NEIGHBORS: neighbors}
            )

    return merge_neighbors(points.mapInArrow(search_partition, _FOUND_SCHEMA), k)


class SpatialBlocks:
    """Materialized points partitioned into blocks by k-d tree cell; oversized cells are split randomly."""

    def __init__(self, points: DataFrame, size: int, categories: int = 0) -> None:
        spark = points.sparkSession
        width = vector_width(points)
        max_sample_size = SAMPLE_VALUES // width
        target_cells = min(
            fixed_task_count(size, smallest=500, largest=max_rows_per_task(spark) / 2),
            max_sample_size // 8,
        )
        sample_size = min(target_cells * SAMPLE_PER_CELL, max_sample_size)
        sample_table = (
            points.filter(random_uniform("cells", KEY) < sample_size / size)
            .select(FEATURES)
            .toArrow()
        )
        sample = np.unique(to_matrix(sample_table[FEATURES]), axis=0)
        cells = self.cells = KDTree.split(
            sample, len(sample) / target_cells, categories
        )[0]
        with_cells = materialize(
            points.withColumn("cell", map_vectors(cells.locate, "bigint"))
        )

        grouped = explode_features(with_cells, "cell").groupBy("cell", "position")
        cell_stats = grouped.agg(F.min("value"), F.max("value"), count("*")).toArrow()
        cell, position, mins, maxs, counts = (
            column.to_numpy() for column in cell_stats.columns
        )
        low, high = (
            np.full((len(cells.cut) + 1, width), fill_value)
            for fill_value in (np.inf, -np.inf)
        )
        low[cell, position], high[cell, position] = mins, maxs
        blocks_per_cell = np.zeros(len(low), dtype=np.int64)
        blocks_per_cell[cell] = np.ceil(counts / max_rows_per_task(spark))
        self.boxes = BoundingBoxes.around(low, high)
        # Cell c contains the blocks in the range [first_block[c], first_block[c + 1]).
        first_block = self.first_block = np.append(0, np.cumsum(blocks_per_cell))

        def assign_blocks(point_cells: pa.Array, salt: pa.Array) -> pa.Array:
            cell_ids = point_cells.to_numpy()
            return pa.array(
                first_block[cell_ids]
                + (salt.to_numpy() * blocks_per_cell[cell_ids]).astype(np.int64)
            )

        block = arrow_udf(assign_blocks, "bigint")(
            "cell", random_uniform("blocks", KEY)
        )
        self.points = with_cells.withColumn("block", block).drop("cell")

    def home_block(self) -> Column:
        """Return a column with the block that each query searches first."""
        cells, first_block = self.cells, self.first_block
        return map_vectors(
            lambda queries: _assign_query_blocks(cells, first_block, queries), "bigint"
        )

    def other_blocks(self, metric: Metric) -> _CellRouter:
        """Return a function that routes each query to the other blocks that may hold a point within its score limit."""
        cells = self.cells
        boxes = self.boxes
        first_block = self.first_block

        def route_queries(queries: np.ndarray, limits: np.ndarray) -> pa.ListArray:
            home_blocks = _assign_query_blocks(cells, first_block, queries)
            pairs = [np.empty((2, 0), dtype=np.int64)]
            for cell, rows in boxes.within(queries, limits, metric):
                for block in range(first_block[cell], first_block[cell + 1]):
                    routed_rows = rows[home_blocks[rows] != block]
                    pairs.append(
                        np.stack([routed_rows, np.full(len(routed_rows), block)])
                    )
            query_idx, block = np.hstack(pairs)
            offsets = np.append(
                0, np.cumsum(np.bincount(query_idx, minlength=len(queries)))
            ).astype(np.int32)
            return pa.ListArray.from_arrays(
                offsets, block[np.argsort(query_idx, kind="stable")]
            )

        return route_queries


def _assign_query_blocks(
    cells: KDTree, first_block: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Return the first block of each query's cell, falling back to the next non-empty cell."""
    return np.minimum(first_block[cells.locate(queries)], first_block[-1] - 1)


def estimate_point_bytes(size: int, width: int) -> int:
    """Estimate the bytes needed for `size` points, each with a key, a label and `width` coordinates."""
    return size * (width + 2) * 8


class NeighborIndex:
    """A reusable k-nearest-neighbour index over points (key, features, optional label).

    Pass the row count as `size` if it is already known.
    """

    def __init__(
        self,
        points: DataFrame,
        k: int,
        metric: Metric = EUCLIDEAN,
        size: int | None = None,
    ) -> None:
        self.k, self.metric = k, metric
        self.size = points.count() if size is None else size
        self.width = vector_width(points)
        self.points = select_candidate_points(points, k)

    def attach(self, queries: DataFrame) -> DataFrame:
        """Add `neighbors`: the k points nearest to each row's features, sorted by ascending score and then key."""
        if not self.size:
            return queries.withColumn(NEIGHBORS, array().cast(NEIGHBORS_TYPE))
        if not self._fit_a_broadcast(self._measured[1]):
            return self._attach_by_blocks(queries)
        if self.size > QUICK_SEARCH_POINTS:
            queries = spread(queries)
        return queries.withColumn(NEIGHBORS, self._broadcast_search(FEATURES))

    def _fit_a_broadcast(self, size: int) -> bool:
        return estimate_point_bytes(size, self.width) <= broadcast_limit(
            self.points.sparkSession
        )

    @cached_property
    def _measured(self) -> tuple[DataFrame, int]:
        """The candidate points and an upper bound on their count, which can be small if most rows are duplicates."""
        if self._fit_a_broadcast(self.size):
            return self.points, self.size
        points = materialize(self.points)
        return points, points.count()

    @cached_property
    def _broadcast_search(self):
        broadcast_points = self.points.sparkSession.sparkContext.broadcast(
            self._measured[0].toArrow()
        )
        k, metric = self.k, self.metric

        def search_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            searcher = _BlockSearcher(broadcast_points.value, k, metric)
            for vectors in batches:
                yield searcher(to_matrix(vectors))

        # Mark the UDF nondeterministic so that Catalyst does not re-evaluate it for each filter on its result.
        return arrow_udf(search_partition, NEIGHBORS_TYPE).asNondeterministic()

    @cached_property
    def _blocks(self) -> SpatialBlocks:
        return SpatialBlocks(*self._measured, self.metric.categories)

    def _attach_by_blocks(self, queries: DataFrame) -> DataFrame:
        blocks = self._blocks
        k = self.k
        metric = self.metric
        keyed_queries = materialize_with_query_ids(
            queries.withColumn("_home", blocks.home_block())
        )
        home_probes = keyed_queries.select(
            QUERY, col(FEATURES).cast("array<double>"), col("_home").alias("block")
        )
        home_probes = home_probes.withColumn("limit", lit(math.inf))
        home_hits = materialize(
            find_block_neighbors(
                blocks.points, home_probes, k, metric, blocks.other_blocks(metric)
            )
        )
        other_probes = home_hits.select(
            QUERY, FEATURES, "limit", explode("others").alias("block")
        )
        return attach_hits(
            keyed_queries.drop("_home"),
            [home_hits, find_block_neighbors(blocks.points, other_probes, k, metric)],
            k,
            metric,
        )


def exclude_self_matches(rows: DataFrame, k: int) -> DataFrame:
    """Remove each row from its own k + 1 self-join neighbours and keep the k nearest."""
    other_neighbors = F.filter(NEIGHBORS, lambda neighbor: neighbor["key"] != col(KEY))
    return rows.withColumn(NEIGHBORS, F.slice(other_neighbors, 1, k))


def knn_self_join(points: DataFrame, k: int, metric: Metric = EUCLIDEAN) -> DataFrame:
    """Add `neighbors`: each point's k nearest other points. Duplicates count as neighbours at distance 0."""
    return exclude_self_matches(NeighborIndex(points, k + 1, metric).attach(points), k)


def with_inverse_distance_weights(rows: DataFrame) -> DataFrame:
    """Add inverse-distance `weights` and their `weight_sum`. Neighbours at distance 0, if any, get all the weight."""
    distances = col(NEIGHBORS)["distance"]
    exact_matches = transform(
        distances, lambda distance: (distance == 0).cast("double")
    )
    inverses = transform(distances, lambda distance: try_divide(lit(1.0), distance))
    weighted = rows.withColumn(
        "weights", when(array_min(distances) == 0, exact_matches).otherwise(inverses)
    )
    return weighted.withColumn("weight_sum", vector_sum(col("weights")))


def explode_neighbors(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per neighbour: the key, `extra_cols`, the 1-based rank `place`, `neighbor_id` and `distance`."""
    pairs = rows.select(
        KEY, *extra_cols, posexplode(NEIGHBORS).alias("position", "neighbor")
    )
    rank = (col("position") + 1).alias("place")
    return pairs.select(
        KEY,
        *extra_cols,
        rank,
        col("neighbor.key").alias("neighbor_id"),
        "neighbor.distance",
    )
