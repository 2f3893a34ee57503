"""Count hashed n-grams across a corpus and join the totals back to the documents that contain them.

The counts table grows with the corpus, so it is never broadcast, and a join with one row per occurrence would
shuffle many times the size of the text. Instead, documents are hash-partitioned into blocks of bounded size. Each
block sends its distinct keys and local counts to the reducers for their key ranges, and receives the totals in the
same order. Sorted keys are shuffled as small delta-encoded Parquet buffers, at a few bytes per key.

Each reducer has a bounded fan-in. When there are more blocks than that, they are tree-aggregated: groups of blocks
are summed first and then act as one sender. Each reducer thus holds about one block's worth of keys, even under skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from tablewright.llm.tokens import changes, counts_to_offsets, chunk_batches
from tablewright.runtime import freeze_worker_gc, task_count

BLOCK_SETTING = "spark.tablewright.llm.blockBytes"
FAN_IN_SETTING = "spark.tablewright.llm.fanIn"
# A cell holds the serialized key counts for one (kind, range, sender), or the totals returned for those keys.
CELL_SCHEMA = "kind long, range long, sender long, content binary"
CELL_FIELDS = pa.schema(
    {
        "kind": pa.int64(),
        "range": pa.int64(),
        "sender": pa.int64(),
        "content": pa.binary(),
    }
)

KeyCounts = tuple[np.ndarray, np.ndarray]


def _serialize_table(table: pa.Table | pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = {
        "use_dictionary": ["count"],
        "column_encoding": {"key": "DELTA_BINARY_PACKED"},
    }
    pq.write_table(
        pa.table(table),
        sink,
        compression="zstd",
        write_statistics=False,
        store_schema=False,
        **options,
    )
    return sink.getvalue().to_pybytes()


def _deserialize_tables(serialized: pa.Table) -> list[pa.Table]:
    return [
        pq.ParquetFile(payload.as_buffer()).read(use_threads=False)
        for payload in serialized["content"]
    ]


def count_keys(
    hashes: np.ndarray, bits: int, mask: np.ndarray | bool = True
) -> KeyCounts:
    """Return the sorted distinct keys and their counts, counting only occurrences where `mask` is true.

    A key is the upper `bits` (32 to 63) of a hash.
    """
    flagged_keys = hashes >> np.uint64(64 - bits) << np.uint64(1) | mask
    flagged_keys.sort()
    keys = (flagged_keys >> np.uint64(1)).view(np.int64)
    starts = np.flatnonzero(changes(keys))
    return keys[starts], np.add.reduceat(
        (flagged_keys & np.uint64(1)).view(np.int64), starts
    )


def lookup_totals(totals: np.ndarray, hashes: np.ndarray, bits: int) -> np.ndarray:
    """Look up each hash's total. `totals` must align with the keys that `count_keys` returns for the same hashes."""
    keys = hashes >> np.uint64(64 - bits)
    order = np.argsort(keys)
    result = np.empty(len(keys), totals.dtype)
    result[order] = totals[np.cumsum(changes(keys[order]), dtype=np.int32) - 1]
    return result


def _cells(
    kind: int, sender: int, key_counts: KeyCounts, bits: int, num_ranges: int
) -> pa.Table:
    """Partition sorted keys and their counts into equal-width ranges, with one cell per non-empty range."""
    table = pa.table(list(key_counts), names=["key", "count"])
    range_ids = ((key_counts[0] >> (bits - 32)) * num_ranges) >> 32
    starts = np.flatnonzero(changes(range_ids))
    payloads = list(
        map(
            _serialize_table,
            map(table.slice, starts, np.diff(starts, append=len(table))),
        )
    )
    return pa.table(
        [[kind] * len(starts), range_ids[starts], [sender] * len(starts), payloads],
        schema=CELL_FIELDS,
    )


class _MergedCounts:
    """Per-key counts summed over the cells received by one reducer."""

    def __init__(self, cells: pa.Table) -> None:
        freeze_worker_gc()
        tables = _deserialize_tables(cells)
        merged = pa.concat_tables(tables)
        self._cells = cells.select(CELL_FIELDS.names)
        self._offsets = counts_to_offsets(list(map(len, tables)))
        self.keys, self._index = np.unique(
            merged["key"].to_numpy(), return_inverse=True
        )
        self.counts = np.bincount(self._index, merged["count"].to_numpy()).astype(
            np.int64
        )

    def answers(self, totals: np.ndarray) -> pa.Table:
        """Return the input cells with each payload replaced by the totals for its keys."""
        payloads = [
            _serialize_table(pa.table({"count": totals[idx]}))
            for idx in np.split(self._index, self._offsets[1:-1])
        ]
        return self._cells.set_column(3, "content", pa.array(payloads, pa.binary()))


def _grouped(df: DataFrame, id_expr: str, num_groups: int, *keys: str) -> GroupedData:
    """Group by `id_expr`, which numbers `num_groups` similarly sized groups, and by any additional `keys`.

    Groups are assigned to tasks round-robin, which balances them better than hash partitioning.
    """
    num_tasks = min(
        num_groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    keyed_df = df.withColumn("number", expr(id_expr)).withColumn(
        "task", (col("number") % num_tasks).cast("int")
    )
    return keyed_df.repartitionById(num_tasks, "task").groupBy("task", "number", *keys)


def _aggregate_cell_totals(
    cells_df: DataFrame,
    key_bits: Sequence[int],
    num_senders: int,
    num_ranges: int,
    fan_in: int,
) -> DataFrame:
    """Tree-aggregate the counts and replace each cell's content with its keys' totals across all senders."""
    num_groups = math.ceil(num_senders / fan_in)
    num_splits = min(num_groups, fan_in)

    def group_cells() -> GroupedData:
        return _grouped(
            cells_df,
            f"(sender DIV {fan_in}) * {num_ranges} + range",
            num_groups * num_ranges,
            "kind",
        )

    def aggregate_final(cells: pa.Table) -> pa.Table:
        merged = _MergedCounts(cells)
        return merged.answers(merged.counts)

    def aggregate_partial(cells: pa.Table) -> pa.Table:
        merged = _MergedCounts(cells)
        kind = cells["kind"][0].as_py()
        group_id = cells["sender"][0].as_py() // fan_in
        return _cells(
            kind,
            group_id,
            (merged.keys, merged.counts),
            key_bits[kind],
            num_ranges * num_splits,
        )

    def propagate_totals(cells: pa.Table, totals: pa.Table) -> pa.Table:
        return _MergedCounts(cells).answers(_extract_totals(totals))

    if num_groups == 1:
        return group_cells().applyInArrow(aggregate_final, CELL_SCHEMA)
    totals_df = _aggregate_cell_totals(
        group_cells().applyInArrow(aggregate_partial, CELL_SCHEMA),
        key_bits,
        num_groups,
        num_ranges * num_splits,
        fan_in,
    )
    totals = _grouped(
        totals_df,
        f"sender * {num_ranges} + range DIV {num_splits}",
        num_groups * num_ranges,
        "kind",
    )
    return group_cells().cogroup(totals).applyInArrow(propagate_totals, CELL_SCHEMA)


def _extract_totals(cells: pa.Table) -> np.ndarray:
    range_totals = [
        table["count"].to_numpy()
        for table in _deserialize_tables(cells.sort_by("range"))
    ]
    return np.concatenate([np.zeros(0, np.int64), *range_totals])


@dataclass(frozen=True)
class DocumentBlocks:
    """Rows with a `doc_id` and a non-null `text`, hash-partitioned by id into `count` compressed blocks."""

    packed: DataFrame
    count: int

    @classmethod
    def deal(cls, df: DataFrame, total_bytes: int) -> DocumentBlocks:
        """Partition `total_bytes` of rows into blocks that each take a small fraction of a task's memory."""
        block_bytes = int(df.sparkSession.conf.get(BLOCK_SETTING, str(10 * 2**20)))
        num_blocks = task_count(
            df.sparkSession, total_bytes, block_bytes / 16, block_bytes
        )

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in chunk_batches(batches, block_bytes):
                sorted_batch = batch.sort_by("block")
                block_ids, starts, sizes = np.unique(
                    sorted_batch["block"], return_index=True, return_counts=True
                )
                payloads = map(
                    _serialize_table,
                    map(sorted_batch.drop_columns("block").slice, starts, sizes),
                )
                yield pa.record_batch({"block": block_ids, "content": list(payloads)})

        keyed_df = df.withColumn("block", pmod(xxhash64("doc_id"), lit(num_blocks)))
        return cls(
            keyed_df.mapInArrow(serialize_blocks, "block long, content binary"),
            num_blocks,
        )

    def with_counts(
        self,
        key_bits: Sequence[int],
        count_fn: Callable[[pa.Table], Iterable[KeyCounts]],
        finalize_fn: Callable[[pa.Table, Iterator[np.ndarray]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `finalize_fn` to each block's rows and the corpus-wide totals of the keys `count_fn` finds in them.

        `count_fn` returns a `count_keys` result for each kind of key, with widths given by `key_bits`. `finalize_fn`
        receives one totals array per kind. Neither may depend on row order, so that tasks can be retried safely.
        """
        fan_in = int(self.packed.sparkSession.conf.get(FAN_IN_SETTING, "1024"))
        num_ranges = min(self.count, fan_in)

        def count_block(block: pa.Table) -> pa.Table:
            block_id = block["block"][0].as_py()
            counts_by_kind = enumerate(
                count_fn(pa.concat_tables(_deserialize_tables(block)))
            )
            return pa.concat_tables(
                _cells(kind, block_id, counts, key_bits[kind], num_ranges)
                for kind, counts in counts_by_kind
            )

        def finalize_block(block: pa.Table, cells: pa.Table) -> pa.Table:
            totals = (
                _extract_totals(cells.filter(pc.equal(cells["kind"], kind)))
                for kind in range(len(key_bits))
            )
            return finalize_fn(pa.concat_tables(_deserialize_tables(block)), totals)

        # Both passes over the blocks reuse the same shuffle.
        first_pass, second_pass = (
            _grouped(self.packed, "block", self.count) for _ in range(2)
        )
        totals_df = _aggregate_cell_totals(
            first_pass.applyInArrow(count_block, CELL_SCHEMA),
            key_bits,
            self.count,
            num_ranges,
            fan_in,
        )
        return second_pass.cogroup(
            _grouped(totals_df, "sender", self.count)
        ).applyInArrow(finalize_block, schema)
