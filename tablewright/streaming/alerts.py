"""Rolling z-score alerts on daily time series, with support for late-arriving data and corrections."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_sub,
    lit,
    size,
    struct,
    trunc,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tablewright.operators import timeseries
from tablewright.operators.joins import LookupTable
from tablewright.runtime import materialize
from tablewright.streaming.feeds import TOMBSTONE, UpsertTable, start

SERIES_DAY_KEY = ["series_id", "ds"]
ALERT_VALUE_COLUMNS = ["log_y", "baseline_mean", "baseline_std", "z"]
LOOKBACK_DAYS = 21


def _relevant_history(history: DataFrame, updated_series: LookupTable) -> DataFrame:
    """Return the stored readings needed to recompute each updated series from its `since` date onward.

    The lookback window almost always contains a full baseline. Older readings are loaded only for series where it
    does not, such as after an outage. The history is partitioned by month and sorted by series, so the first scan
    prunes partitions before the earliest lookback window and the second skips series outside the required ID range.
    """
    earliest_date = lit(updated_series.table.agg(F.min("since")).first()[0]).cast(
        "date"
    )
    pruned_history = history.filter(
        col("month") >= trunc(date_sub(earliest_date, LOOKBACK_DAYS), "month")
    )
    is_recent = col("ds") >= date_sub("since", LOOKBACK_DAYS)
    recent_df = materialize(updated_series.attach(pruned_history).filter(is_recent))
    baseline_days = size(collect_set(when(col("ds") < col("since"), col("ds"))))
    sparse_df = (
        recent_df.groupBy("series_id")
        .agg((baseline_days < timeseries.DAYS_PER_WEEK).alias("short"))
        .filter("short")
    )
    sparse_series = LookupTable.measure(sparse_df, ["series_id"])
    if not sparse_series.size:
        return recent_df
    in_range_df = history.filter(
        col("series_id").between(
            *sparse_series.table.agg(F.min("series_id"), F.max("series_id")).first()
        )
    )
    older_df = sparse_series.attach(
        updated_series.attach(in_range_df).filter(~is_recent)
    ).filter("short")
    return recent_df.unionByName(older_df.drop("short"))


@dataclass(frozen=True)
class SeriesAlerts:
    """Maintains a table under `folder` of non-holiday days that deviate sharply from the previous seven readings.

    A reading can affect the alert for its own day and for later days. Each micro-batch therefore stores its
    readings, rescores the updated series from their earliest updated day, and upserts the changes.
    """

    folder: str
    calendar: LookupTable

    @property
    def table(self) -> UpsertTable:
        value_schema = ", ".join(f"{name} double" for name in ALERT_VALUE_COLUMNS)
        return UpsertTable(
            f"{self.folder}/alerts",
            f"series_id bigint, ds date, {value_schema}",
            SERIES_DAY_KEY,
        )

    def start(
        self, readings: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start(
            timeseries.valid_readings(readings).writeStream.foreachBatch(self.absorb),
            self.folder,
            trigger_interval,
        )

    def absorb(self, valid_df: DataFrame, batch: int) -> None:
        """Process one micro-batch of valid readings. This is idempotent, so a batch can safely be replayed."""
        spark = valid_df.sparkSession
        history_path = f"{self.folder}/readings"
        new_readings = materialize(timeseries.latest_per_day(valid_df))
        with_month_df = new_readings.withColumn("month", trunc("ds", "month"))
        sorted_df = with_month_df.repartitionByRange(
            "month", "series_id"
        ).sortWithinPartitions("month", *SERIES_DAY_KEY)
        sorted_df.write.mode("append").parquet(history_path, partitionBy="month")
        updated_series = LookupTable.measure(
            new_readings.groupBy("series_id").agg(F.min("ds").alias("since")),
            ["series_id"],
        )

        def filter_affected_days(df: DataFrame) -> DataFrame:
            return updated_series.attach(df).filter(col("ds") >= col("since"))

        history = _relevant_history(
            spark.read.schema(with_month_df.schema).parquet(history_path),
            updated_series,
        )
        scored_df = filter_affected_days(
            timeseries.with_lagged_zscore(timeseries.latest_per_day(history), "log_y")
        )
        new_alerts = timeseries.with_events(scored_df, self.calendar).filter(
            timeseries.is_spike()
        )
        existing_alerts = self.table.read(
            spark, before=batch, narrow=filter_affected_days
        )
        changes = (
            new_alerts.select(
                *SERIES_DAY_KEY, struct(*ALERT_VALUE_COLUMNS).alias("new")
            )
            .join(
                existing_alerts.select(
                    *SERIES_DAY_KEY, struct(*ALERT_VALUE_COLUMNS).alias("old")
                ),
                SERIES_DAY_KEY,
                "full",
            )
            .filter(~col("new").eqNullSafe(col("old")))
        )
        self.table.merge(
            changes.select(
                *SERIES_DAY_KEY, "new.*", col("new").isNull().alias(TOMBSTONE)
            ),
            batch,
        )

    def result(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)
