"""Versioned storage for the tables, files and models that jobs produce.

Each write goes to a new version directory and is committed once its `_SUCCESS` marker exists. Readers use the
latest committed version, so a rerun replaces an output atomically and an interrupted run leaves the previous
version current. Nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from tablewright.runtime import run_concurrently, is_local, default_local_dir
from tablewright.sources.delimited import write_delimited

OUTPUT_SETTING = "spark.tablewright.outputDir"
SUCCESS_MARKER = "_SUCCESS"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path` so that non-Spark readers resolve it to the same location."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in `folder` on any Hadoop-compatible file system, or return [] if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [entry.getPath().getName() for entry in entries]


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains a `_SUCCESS` marker."""
    fs, marker_path = _get_fs_and_path(spark, f"{folder}/{SUCCESS_MARKER}")
    return fs.exists(marker_path)


def new_version_path(folder: str) -> str:
    """Return a unique, timestamped path in `folder` that sorts after earlier versions."""
    return (
        f"{folder}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    )


def latest_version_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed version in `folder`, or None if there is none."""
    paths = [
        f"{folder}/{name}" for name in sorted(list_folder(spark, folder), reverse=True)
    ]
    return next((path for path in paths if is_complete(spark, path)), None)


@dataclass(frozen=True)
class Outputs:
    """The named, versioned outputs of a job, stored under `folder`."""

    spark: SparkSession
    folder: str

    @classmethod
    def of(
        cls, spark: SparkSession, job_name: str, output_dir: str | None = None
    ) -> Outputs:
        """Return a job's outputs, rooted at `output_dir` or the session's configured output directory.

        If neither is set, use the warehouse directory on a cluster or a per-user temp directory in local mode.
        Both are stable across sessions, so reruns can find earlier outputs.
        """
        base_dir = (
            default_local_dir()
            if is_local(spark)
            else f"{spark.conf.get('spark.sql.warehouse.dir')}/tablewright"
        )
        return cls(
            spark,
            f"{output_dir or spark.conf.get(OUTPUT_SETTING, None) or f'{base_dir}/outputs'}/{job_name}",
        )

    def latest(self, name: str) -> str:
        """Return the path of the output's latest committed version."""
        path = latest_version_path(self.spark, f"{self.folder}/{name}")
        if path is None:
            raise FileNotFoundError(
                f"{self.folder} holds no complete output named {name!r}"
            )
        return path

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.spark.read.parquet(self.latest(name))

    def table(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write `df` as Snappy-compressed Parquet and return a DataFrame backed by the written files."""
        path = new_version_path(f"{self.folder}/{name}")
        df.write.parquet(
            path, partitionBy=list(partition_by) or None, compression="snappy"
        )
        return self.spark.read.schema(df.schema).parquet(path)

    def tables(self, **dfs: DataFrame) -> None:
        """Write multiple tables concurrently."""
        run_concurrently(self.spark, lambda item: self.table(*item), dfs.items())

    def csv(self, name: str, df: DataFrame, **options: str) -> str:
        """Write delimited files with a header and return their directory."""
        path = new_version_path(f"{self.folder}/{name}")
        write_delimited(df, path, **options)
        return path

    def model(self, name: str, stage: MLWritable) -> str:
        """Save a fitted or unfitted stage and return its path."""
        path = new_version_path(f"{self.folder}/{name}")
        stage.write().session(self.spark).save(path)
        fs, marker_path = _get_fs_and_path(self.spark, f"{path}/{SUCCESS_MARKER}")
        fs.createNewFile(marker_path)
        return path
