"""Ingestion of delimited files into typed tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tablewright.functions.dates import parse_iso_date
from tablewright.operators.shape import nullify_non_finite
from tablewright.runtime import create_local_df
from tablewright.sources.delimited import read_delimited, read_inferring_types
from tablewright.sources.outputs import Outputs
from tablewright.sources.tables import WEATHER_SCHEMA


def ingest_weather_files(
    source_path: str, outputs: Outputs, multi_line: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Ingest weather CSV files, optionally compressed, and return the loaded and quarantined reports as written.

    Reports are deduplicated by `obs_id` and given an `obs_day` and a `status`: 'loaded' or the rejection reason.
    Both results are partitions of one output, so a rerun overwrites both and an interrupted run overwrites neither.
    Uncompressed files are split across tasks unless `multi_line` is set to allow line breaks in quoted fields.
    """
    raw_df = read_delimited(
        outputs.spark, source_path, WEATHER_SCHEMA, multiLine=multi_line
    )
    reports_df = nullify_non_finite(raw_df).dropDuplicates(["obs_id"])
    label = col("rain_tomorrow")
    status = (
        when(col("obs_day").isNull(), "bad_date")
        .when(label.isNull(), "no_label")
        .when(~label.isin("Yes", "No"), "bad_label")
        .otherwise("loaded")
    )
    validated_df = (
        reports_df.withColumn("obs_day", parse_iso_date(col("obs_date")))
        .withColumn("status", status)
        .withColumn(
            "part", when(col("status") == "loaded", "loaded").otherwise("quarantine")
        )
    )
    written_df = outputs.table("reports", validated_df, "part")
    return tuple(
        written_df.filter(col("part") == partition).drop("part")
        for partition in ("loaded", "quarantine")
    )


def snapshot_files(
    source_path: str,
    outputs: Outputs,
    sep: str = ",",
    min_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read delimited files with schema inference, then write the inferred column types and a typed snapshot."""
    typed_df = read_inferring_types(outputs.spark, source_path, min_types, sep=sep)
    outputs.table(
        "column_types",
        create_local_df(
            outputs.spark, typed_df.dtypes, "column_name string, type string"
        ),
    )
    return outputs.table("snapshot", typed_df)
