"""Streaming scoring and monitoring jobs for the weather report feed.

Both new and duplicate reports can arrive arbitrarily late, so there is no watermark and the state store
retains every `obs_id`. Use the RocksDB state store, as `build_session` does, to keep that state on disk.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring, when
from pyspark.sql.streaming import StreamingQuery

from tablewright.functions.dates import parse_iso_date
from tablewright.functions.text import binary_label, yes_or_no
from tablewright.functions.vectors import PREDICTION, PROBABILITY
from tablewright.models.pipeline import FittedPipeline
from tablewright.models.recipes import balanced_logistic
from tablewright.operators.metrics import binary_scores
from tablewright.operators.profile import null_counts
from tablewright.operators.resampling import ClassBalance
from tablewright.operators.shape import columns_between, to_examples, filter_labelled
from tablewright.runtime import materialize
from tablewright.sources.tables import WEATHER_NULL_THRESHOLD
from tablewright.stages import load_stage
from tablewright.streaming.feeds import UpsertTable, start

LIVE_FEATURES = (
    "rainfall",
    "wind_gust_speed",
    "humidity_3pm",
    "pressure_3pm",
    "temp_3pm",
)
SCORE_SCHEMA = "obs_id bigint, probability double, predicted string"
OUTCOME_SCHEMA = "obs_id bigint, obs_date string, location_name string, actual string, predicted string"


def fit_live_rain_model(reports: DataFrame) -> FittedPipeline | None:
    """Fit the lightweight rain model used for streaming inference. Return None unless both classes are present."""
    label = binary_label(col("rain_tomorrow"), "Yes", "No")
    train_df = materialize(
        filter_labelled(to_examples(reports, "obs_id", LIVE_FEATURES, label))
    )
    return (
        balanced_logistic().fit(train_df)
        if ClassBalance.of(train_df).n_minority
        else None
    )


@dataclass(frozen=True)
class RainScorer:
    """Appends one score per report to a table under `folder`. The file sink's log guarantees exactly-once output."""

    folder: str
    model_path: str

    def start(
        self, reports: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        deduped_df = reports.select("obs_id", *LIVE_FEATURES).dropDuplicates(["obs_id"])
        scored_df = load_stage(reports.sparkSession, self.model_path).transform(
            deduped_df
        )
        scores = scored_df.select(
            "obs_id", PROBABILITY, yes_or_no(col(PREDICTION) == 1).alias("predicted")
        )
        return start(
            scores.writeStream.format("parquet").option(
                "path", f"{self.folder}/scores"
            ),
            self.folder,
            trigger_interval,
        )

    def result(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(SCORE_SCHEMA).parquet(f"{self.folder}/scores")


@dataclass(frozen=True)
class NullShareMonitor:
    """Maintains the null rate per month and feature in a table under `folder`."""

    folder: str

    @property
    def table(self) -> UpsertTable:
        schema = """
            obs_month string, feature string, n_reports bigint, n_null bigint, null_share double, too_sparse boolean
        """
        return UpsertTable(f"{self.folder}/shares", schema, ["obs_month", "feature"])

    def start(
        self, reports: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        month = when(
            parse_iso_date(col("obs_date")).isNotNull(), substring("obs_date", 1, 7)
        ).otherwise("unknown")
        deduped_df = reports.dropDuplicates(["obs_id"]).withColumn("obs_month", month)
        null_rates = (
            null_counts(
                deduped_df,
                columns_between(reports, "min_temp", "rain_tomorrow"),
                ["obs_month"],
            )
            .withColumnRenamed("n_rows", "n_reports")
            .withColumn("null_share", col("n_null") / col("n_reports"))
            .withColumn("too_sparse", col("null_share") >= WEATHER_NULL_THRESHOLD)
        )
        return start(
            null_rates.writeStream.outputMode("update").foreachBatch(self.table.merge),
            self.folder,
            trigger_interval,
        )

    def result(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)


@dataclass(frozen=True)
class AccuracyMonitor:
    """Maintains confusion matrix counts and accuracy metrics per location and year in a table under `folder`."""

    folder: str

    @property
    def table(self) -> UpsertTable:
        schema = """
            location_name string, obs_year int, tp bigint, fp bigint, fn bigint, tn bigint,
            accuracy double, balanced_accuracy double
        """
        return UpsertTable(
            f"{self.folder}/accuracy", schema, ["location_name", "obs_year"]
        )

    def start(
        self, outcomes: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. `outcomes` must match `OUTCOME_SCHEMA`, with `actual` and `predicted` as 'Yes' or 'No'."""
        has_valid_labels = col("actual").isin("Yes", "No") & col("predicted").isin(
            "Yes", "No"
        )
        year = F.year(parse_iso_date(col("obs_date"))).alias("obs_year")
        valid_df = (
            outcomes.filter(has_valid_labels)
            .select("obs_id", "location_name", year, "actual", "predicted")
            .dropna()
        )
        deduped_df = valid_df.dropDuplicates(["obs_id"])
        metrics = binary_scores(deduped_df, self.table.keys, "Yes").drop(
            "precision", "recall", "f1"
        )
        return start(
            metrics.writeStream.outputMode("update").foreachBatch(self.table.merge),
            self.folder,
            trigger_interval,
        )

    def result(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)
