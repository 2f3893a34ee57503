"""Helpers for reading file streams and upserting the results into a table."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablewright.operators.shape import nullify_non_finite
from tablewright.runtime import create_local_df
from tablewright.sources.outputs import is_complete, list_folder

TOMBSTONE = "withdrawn"


def read_feed(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of Parquet files as a stream, replacing NaN and infinite values with null."""
    options = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return nullify_non_finite(
        spark.readStream.schema(schema).options(**options).parquet(path)
    )


def start(
    writer: DataStreamWriter, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that resumes from its checkpoint under `output_dir`.

    By default it processes all available data and stops. With `trigger_interval` (e.g. "1 minute") it keeps running.
    """
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    return (
        writer.option("checkpointLocation", f"{output_dir}/progress")
        .trigger(**trigger)
        .start()
    )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one Parquet directory of changes per batch. Reads use the latest change per key.

    Each batch writes only its changed rows. Replaying a batch after a failure is idempotent: it appends the same
    changes again, and they are deduplicated on read. A full snapshot is written every `snapshot_every` batches,
    which bounds how much of the change log a read has to scan.
    """

    path: str
    schema: str
    keys: Sequence[str]
    snapshot_every: int = 50

    def merge(self, changes: DataFrame, batch: int) -> None:
        """Upsert rows by key. Rows whose `withdrawn` column is true are tombstones and delete the key instead."""
        spark = changes.sparkSession
        flagged_df = (
            changes
            if TOMBSTONE in changes.columns
            else changes.withColumn(TOMBSTONE, lit(False))
        )
        versioned_df = flagged_df.withColumn("batch", lit(batch).cast("long"))
        versioned_df.hint("rebalance").write.mode("append").parquet(
            f"{self.path}/changes/{batch}"
        )
        if (batch + 1) % self.snapshot_every == 0:
            snapshot_df = self.read(spark).withColumns(
                {TOMBSTONE: lit(False), "batch": lit(batch).cast("long")}
            )
            snapshot_df.write.mode("append").parquet(f"{self.path}/snapshots/{batch}")

    def _folders(self, spark: SparkSession, before: float) -> list[str]:
        """Return the paths of the latest complete snapshot and later changes, up to but excluding batch `before`."""
        snapshot_ids, change_ids = (
            sorted(
                batch
                for batch in map(int, list_folder(spark, f"{self.path}/{subdir}"))
                if batch < before
            )
            for subdir in ("snapshots", "changes")
        )
        snapshot_id = next(
            (
                n
                for n in reversed(snapshot_ids)
                if is_complete(spark, f"{self.path}/snapshots/{n}")
            ),
            -1,
        )
        change_paths = [
            f"{self.path}/changes/{batch}"
            for batch in change_ids
            if batch > snapshot_id
        ]
        return (
            change_paths
            if snapshot_id < 0
            else [f"{self.path}/snapshots/{snapshot_id}", *change_paths]
        )

    def read(
        self,
        spark: SparkSession,
        before: float = math.inf,
        narrow: Callable[[DataFrame], DataFrame] = lambda changes: changes,
    ) -> DataFrame:
        """Read the current rows, or the state prior to batch `before`. `narrow` may filter by key before aggregation."""
        paths = self._folders(spark, before)
        if not paths:
            return create_local_df(spark, [], self.schema)
        changes = spark.read.schema(
            f"{self.schema}, {TOMBSTONE} boolean, batch bigint"
        ).parquet(*paths)
        value_cols = changes.drop(*self.keys, "batch").columns
        latest_df = (
            narrow(changes)
            .groupBy(*self.keys)
            .agg(*[max_by(name, "batch").alias(name) for name in value_cols])
        )
        return latest_df.filter(~col(TOMBSTONE)).drop(TOMBSTONE)
