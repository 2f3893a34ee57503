"""Spark session configuration and execution helpers shared by all operators."""

from __future__ import annotations

import gc
import getpass
import math
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_SETTING = "spark.tablewright.broadcastBytes"
TASK_ROWS_SETTING = "spark.tablewright.taskRows"
CONCURRENCY_SETTING = "spark.tablewright.concurrentJobs"
# Core count assumed when partitioning affects results, so that they do not depend on cluster size.
NOMINAL_CORES = 8

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library defaults. The library also works with any other session."""
    builder = SparkSession.builder.appName("tablewright").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes, above which operators fall back to a shuffle."""
    return int(spark.conf.get(BROADCAST_SETTING, str(32 * 2**20)))


def max_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a group is split across tasks."""
    return int(spark.conf.get(TASK_ROWS_SETTING, "200000"))


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def default_local_dir() -> str:
    """Return the default per-user directory for local mode, which is stable across sessions."""
    return f"{tempfile.gettempdir()}/tablewright-{getpass.getuser()}"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it on the SparkContext if none is set.

    A cluster must configure a directory that all executors can access. Local mode defaults to a per-user temp directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = f"{default_local_dir()}/checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a materialized DataFrame for repeated scans and unpersist it on exit. Lost partitions are reread."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scanned or materialized DataFrame across all cores before CPU-heavy work.

    The shuffle is skipped for streams and for inputs with at least one partition per core, as large ones already have.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if not df.isStreaming and df.rdd.getNumPartitions() < cores
        else df
    )


def task_count(
    spark: SparkSession, work_units: float, smallest: float, largest: float
) -> int:
    """Return the task count: one per core, adjusted to target between `smallest` and `largest` work units per task."""
    return fixed_task_count(
        work_units, smallest, largest, spark.sparkContext.defaultParallelism
    )


def fixed_task_count(
    work_units: float, smallest: float, largest: float, cores: int = NOMINAL_CORES
) -> int:
    """Return the task count for a fixed number of cores, for partitioning that must not depend on cluster size."""
    return max(
        1, min(cores, math.ceil(work_units / smallest)), math.ceil(work_units / largest)
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(int(spark.conf.get(CONCURRENCY_SETTING, "8"))) as pool:
        # Wrapping per item gives each thread its own copy of the job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def freeze_worker_gc() -> None:
    """Exclude loaded libraries from the garbage collection that a Python worker runs after every task.

    That collection can otherwise take longer than a short task. Call this from inside the task.
    """
    if not gc.get_freeze_count():
        gc.freeze()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from driver-side rows, for results that do not grow with the input row count."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    columns = list(zip(*rows)) or [()] * len(arrow_schema)
    table = pa.table(
        [pa.array(values, field.type) for values, field in zip(columns, arrow_schema)],
        schema=arrow_schema,
    )
    return spark.createDataFrame(table, spark_schema).coalesce(1)
