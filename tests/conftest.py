from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tablewright.runtime import (
    BROADCAST_SETTING,
    CHECKPOINT_SETTING,
    TASK_ROWS_SETTING,
    build_session,
)

FEED_TABLES = ("weather_days", "daily_series")
FILE_TABLES = (
    "outlet_sales",
    "churn_accounts",
    "bank_calls",
    "pet_listings",
    "staff_records",
    "housing_blocks",
    "patient_screenings",
    "tissue_samples",
    "concrete_mixes",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        # Thousands of tiny queries do not benefit from the C2 JIT compiler or a large young generation.
        "spark.driver.extraJavaOptions": "-Xmn400m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def _inject_dirty_data(
    table: pa.Table, reassign_ids: bool, rng: np.random.Generator
) -> pa.Table:
    """Inject random nulls, NaNs and infinities, and duplicate one record until it makes up a third of the rows."""
    # Rows that share an ID are exact duplicates and must be corrupted identically to remain so.
    record_indices = np.unique(table.column(0).to_numpy(), return_inverse=True)[1]
    columns = []
    for field, column in zip(table.schema, table.columns):
        if not field.name.endswith("_id") and field.name not in (
            "received_at",
            "source_file",
        ):
            for invalid_value in (
                [None, math.nan, -math.inf]
                if pa.types.is_floating(field.type)
                else [None]
            ):
                corrupt_mask = (rng.random(len(table))[record_indices] < 0.01) & (
                    record_indices != record_indices[0]
                )
                column = pc.if_else(
                    corrupt_mask, pa.scalar(invalid_value, field.type), column
                )
        columns.append(column)
    row_indices = rng.permutation(
        np.append(np.arange(len(table)), np.zeros(len(table) // 2, dtype=int))
    )
    dirty_table = pa.table(columns, schema=table.schema).take(row_indices)
    return (
        dirty_table.set_column(
            0, table.field(0), pa.array(7 * np.arange(len(dirty_table)) - 20)
        )
        if reassign_ids
        else dirty_table
    )


@pytest.fixture(scope="session")
def rough_tables(small_tables, tmp_path_factory) -> str:
    """Write a deliberately corrupted test copy of the smallest tables and return its directory."""
    data_dir = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(16)
    for name in (*FILE_TABLES, *FEED_TABLES, "holiday_events"):
        table = pq.read_table(f"{small_tables}/{name}.parquet")
        dirty_table = (
            table
            if name == "holiday_events"
            else _inject_dirty_data(table, name in FILE_TABLES, rng)
        )
        pq.write_table(dirty_table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="session")
def tight_spark(spark):
    """Return a session with thresholds low enough that even tiny tables take the large-table code paths."""
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "0")
    session.conf.set(TASK_ROWS_SETTING, "40")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(params=["broadcasting", "shuffling"])
def either_spark(request, spark, tight_spark):
    return spark if request.param == "broadcasting" else tight_spark
