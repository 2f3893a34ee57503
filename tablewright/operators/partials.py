"""Tree aggregation of fixed-size NumPy arrays over all rows, used for Gram matrices, gradients and histograms."""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tablewright.runtime import freeze_worker_gc

# Maximum number of tasks whose partial sums are sent to any one task or to the driver.
FAN_IN = 16
# Partial sums whose combined size exceeds this many bytes are merged on the executors.
MAX_COLLECT_BYTES = 2**19

Partials = Iterable[tuple[int, np.ndarray]]
SummarizeFn = Callable[[pa.RecordBatch], Partials]
MergeFn = Callable[[np.ndarray, np.ndarray], np.ndarray]

_SCHEMA = StructType(
    [StructField("slot", LongType()), StructField("total", BinaryType())]
)
_MAX_INLINE_BYTES = 100_000


def pack(array: np.ndarray) -> bytes:
    """Serialize an array, including its shape and dtype, for storage in a binary column."""
    buffer = io.BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def unpack(data: bytes) -> np.ndarray:
    """Deserialize an array written by `pack`."""
    return np.load(io.BytesIO(data), allow_pickle=False)


def _merge_by_slot(partials: Partials, merge: MergeFn) -> dict[int, np.ndarray]:
    sums: dict[int, np.ndarray] = {}
    for slot, array in partials:
        sums[slot] = merge(sums[slot], array) if slot in sums else array
    return sums


def _sum_in_partitions(
    df: DataFrame, summarize: SummarizeFn, merge: MergeFn
) -> DataFrame:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        freeze_worker_gc()
        sums = _merge_by_slot(
            (
                partial
                for batch in batches
                if batch.num_rows
                for partial in summarize(batch)
            ),
            merge,
        )
        if sums:
            yield pa.record_batch(
                {
                    "slot": [int(slot) for slot in sums],
                    "total": [pack(a) for a in sums.values()],
                }
            )

    return df.mapInArrow(aggregate_partition, _SCHEMA)


def _broadcast_if_large(spark: SparkSession, summarize: SummarizeFn) -> SummarizeFn:
    """Broadcast a function if its closure holds large model state, which Catalyst would otherwise hash repeatedly."""
    pickled = cloudpickle.dumps(summarize)
    if len(pickled) < _MAX_INLINE_BYTES:
        return summarize
    broadcast_fn = spark.sparkContext.broadcast(pickled)
    cache = []

    def summarize_from_broadcast(batch: pa.RecordBatch) -> Partials:
        if not cache:
            cache.append(cloudpickle.loads(broadcast_fn.value))
        return cache[0](batch)

    return summarize_from_broadcast


def _unpack_partials(batch: pa.RecordBatch | pa.Table) -> Partials:
    return zip(batch["slot"].to_pylist(), map(unpack, batch["total"].to_pylist()))


def sum_partials(
    df: DataFrame, summarize: SummarizeFn, merge: MergeFn = np.add, size: int = 0
) -> dict[int, np.ndarray]:
    """Aggregate by slot the `(slot, array)` pairs that `summarize` yields for each record batch.

    Slots let multiple models share one scan. `df` should be a scan or a materialized DataFrame; its per-partition
    sums are combined by tree aggregation. Sketches supply their own `merge` function. Callers that scan repeatedly
    should pass the `size` in bytes of one task's sums; if it is large, only the totals are collected to the driver.
    """
    n_partitions = df.rdd.getNumPartitions()
    sums = _sum_in_partitions(
        df, _broadcast_if_large(df.sparkSession, summarize), merge
    )
    while n_partitions > FAN_IN:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        shuffled = sums.withColumn(
            "target", spark_partition_id() % n_partitions
        ).repartitionById(n_partitions, "target")
        sums = _sum_in_partitions(shuffled, _unpack_partials, merge)
    if n_partitions > 1 and n_partitions * size > MAX_COLLECT_BYTES:
        n_reducers = min(n_partitions, math.ceil(size / MAX_COLLECT_BYTES))
        by_slot = sums.withColumn("source", spark_partition_id()).repartition(
            n_reducers, "slot"
        )
        sums = _sum_in_partitions(
            by_slot.sortWithinPartitions("source"), _unpack_partials, merge
        )
    return _merge_by_slot(_unpack_partials(sums.toArrow()), merge)
