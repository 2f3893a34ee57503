"""Look up the values of linked rows without shuffling one row per link.

Rows are batched into pages, and values are hash-partitioned into buckets by key. Each page sends one request per
bucket with the distinct keys it needs and receives their values as one array. A hot key is therefore requested
once per page, however many rows link to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    size,
)

from tablewright.functions.draws import mix64
from tablewright.runtime import (
    materialize,
    freeze_worker_gc,
    task_count,
    max_rows_per_task,
)

TARGETS = "targets"
PAGE_ROWS = 10_000


def _bucket_ids(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return (mix64(keys.view(np.uint64)) % np.uint64(n_buckets)).astype(np.int32)


def _flatten_to_numpy(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy()


def _lookup_values(
    key_lists: pa.ChunkedArray, keys: np.ndarray, values: np.ndarray
) -> pa.ListArray:
    """Map each array of requested keys to an array of their values."""
    order = np.argsort(keys)
    lengths = key_lists.combine_chunks().value_lengths().to_numpy()
    matched_values = values[
        order[np.searchsorted(keys[order], _flatten_to_numpy(key_lists))]
    ]
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), matched_values
    )


class Links:
    """Adjacency lists (a bigint array column `targets`), materialized as `rows` with an added `page` ID."""

    def __init__(self, rows: DataFrame) -> None:
        self.rows = materialize(
            rows.withColumn("page", floor(monotonically_increasing_id() / PAGE_ROWS))
        )
        n_links = self.rows.agg(F.sum(size(TARGETS))).first()[0]
        per_task = 8 * max_rows_per_task(rows.sparkSession)
        self.tasks = task_count(rows.sparkSession, n_links or 0, per_task / 8, per_task)

    def _grouped(self, df: DataFrame, column: str) -> GroupedData:
        # Assign fresh column IDs, since both sides of a cogroup may derive from the same DataFrame.
        return df.toDF(*df.columns).repartition(self.tasks, column).groupBy(column)

    def with_target_values(
        self, rows: DataFrame, lookup_df: DataFrame, output_col: str
    ) -> DataFrame:
        """Add `output_col`, an array containing the values of each row's targets.

        `rows` must retain its `page` and `targets` columns. `lookup_df` must cover every target and have
        two columns: the key and a double value.
        """
        n_buckets = self.tasks

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            freeze_worker_gc()
            for batch in batches:
                pages = batch["page"].to_numpy()
                for page in np.unique(pages):
                    keys = np.sort(
                        batch[TARGETS]
                        .filter(pages == page)
                        .flatten()
                        .unique()
                        .to_numpy()
                    )
                    bucket_ids = _bucket_ids(keys, n_buckets)
                    order = np.argsort(bucket_ids, kind="stable")
                    buckets, offsets = np.unique(bucket_ids[order], return_index=True)
                    key_lists = pa.ListArray.from_arrays(
                        np.append(offsets, len(keys)).astype(np.int32), keys[order]
                    )
                    yield pa.record_batch(
                        {
                            "bucket": buckets,
                            "page": np.full(len(buckets), page),
                            "wanted": key_lists,
                        }
                    )

        def resolve_requests(requests: pa.Table, lookup: pa.Table) -> pa.Table:
            values = _lookup_values(
                requests["wanted"], lookup["key"].to_numpy(), lookup["value"].to_numpy()
            )
            return requests.drop_columns("bucket").append_column("found", values)

        def append_values(page: pa.Table, results: pa.Table) -> pa.Table:
            values = _lookup_values(
                page[TARGETS],
                _flatten_to_numpy(results["wanted"]),
                _flatten_to_numpy(results["found"]),
            )
            return page.append_column(output_col, values)

        def assign_buckets(keys: pa.Array) -> pa.Array:
            return pa.array(_bucket_ids(keys.to_numpy(), n_buckets))

        requests_df = rows.select("page", TARGETS).mapInArrow(
            build_requests, "bucket int, page long, wanted array<long>"
        )
        values_df = lookup_df.toDF("key", "value").withColumn(
            "key", col("key").cast("long")
        )
        bucketed_df = values_df.withColumn(
            "bucket", arrow_udf(assign_buckets, "int")("key")
        )
        by_bucket = self._grouped(requests_df, "bucket").cogroup(
            self._grouped(bucketed_df, "bucket")
        )
        results_df = by_bucket.applyInArrow(
            resolve_requests, "page long, wanted array<long>, found array<double>"
        )
        by_page = self._grouped(rows, "page").cogroup(self._grouped(results_df, "page"))
        return by_page.applyInArrow(
            append_values,
            rows.withColumn(output_col, lit(None).cast("array<double>")).schema,
        )
