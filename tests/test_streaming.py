from datetime import date

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tablewright.operators.timeseries import event_calendar, valid_readings
from tablewright.runtime import create_local_df
from tablewright.sources.outputs import Outputs
from tablewright.sources.tables import READINGS_SCHEMA, WEATHER_SCHEMA
from tablewright.streaming.alerts import SeriesAlerts
from tablewright.streaming.feeds import UpsertTable, read_feed
from tablewright.streaming.weather import (
    OUTCOME_SCHEMA,
    AccuracyMonitor,
    NullShareMonitor,
    RainScorer,
    fit_live_rain_model,
)
from tests.support import make_df


def records_to_df(spark, schema, records):
    columns = StructType.fromDDL(schema).names
    return create_local_df(
        spark, [[record.get(name) for name in columns] for record in records], schema
    )


def ingest_and_process(spark, job, schema, records):
    """Append records to the job's input, restart it from its checkpoint and return the result once it finishes."""
    records_to_df(spark, schema, records).write.mode("append").parquet(
        f"{job.folder}/inbox"
    )
    job.start(read_feed(spark, f"{job.folder}/inbox", schema)).awaitTermination()
    return job.result(spark)


def test_upsert_keeps_latest_change_and_is_idempotent(spark, tmp_path):
    table = UpsertTable(
        f"{tmp_path}/table", "id bigint, value string", ["id"], snapshot_every=2
    )
    assert table.read(spark).isEmpty()
    table.merge(make_df(spark, id=[1, 2, 3], value=["a", "b", "c"]), 0)
    for _ in range(2):
        table.merge(
            make_df(spark, id=[1, 2], value=[None, "x"], withdrawn=[False, True]), 1
        )
    assert sorted(table.read(spark).collect()) == [(1, None), (3, "c")]
    assert table.read(spark, before=1).count() == 3
    table.merge(
        make_df(spark, id=[2, 3], value=["back", "gone"], withdrawn=[False, True]), 2
    )
    assert sorted(table.read(spark).collect()) == [(1, None), (2, "back")]


def test_streaming_scores_are_deduplicated_and_match_batch_scores(spark, tmp_path):
    reports = [
        {
            "obs_id": i,
            "humidity_3pm": 10.0 * i,
            "rain_tomorrow": "Yes" if i > 4 else "No",
        }
        for i in range(8)
    ]
    train_df = records_to_df(spark, WEATHER_SCHEMA, reports)
    assert fit_live_rain_model(train_df.filter("obs_id < 3")) is None
    model = fit_live_rain_model(train_df)
    scorer = RainScorer(
        str(tmp_path), Outputs(spark, str(tmp_path)).model("model", model)
    )
    ingest_and_process(spark, scorer, WEATHER_SCHEMA, reports[3:] + reports[-1:])
    scores_df = ingest_and_process(spark, scorer, WEATHER_SCHEMA, reports[:5]).select(
        "obs_id", "probability"
    )
    assert sorted(scores_df.collect()) == sorted(
        model.transform(train_df).select("obs_id", "probability").collect()
    )


def test_null_share_monitor_deduplicates_and_counts_late_reports_by_event_month(
    spark, tmp_path
):
    first_report = {"obs_id": 1, "obs_date": "2016-01-05", "rainfall": float("nan")}
    monitor = NullShareMonitor(str(tmp_path))
    ingest_and_process(
        spark,
        monitor,
        WEATHER_SCHEMA,
        [first_report, {"obs_id": 2, "obs_date": "2016-1-5", "rainfall": 0.0}],
    )
    null_shares_df = ingest_and_process(
        spark,
        monitor,
        WEATHER_SCHEMA,
        [first_report, {"obs_id": 3, "obs_date": "2016-01-31", "rainfall": 1.0}],
    )
    rainfall_df = null_shares_df.filter("feature = 'rainfall'").drop("feature")
    assert sorted(rainfall_df.collect()) == [
        ("2016-01", 2, 1, 0.5, True),
        ("unknown", 1, 0, 0.0, False),
    ]


def test_accuracy_monitor_accumulates_across_restarts(spark, tmp_path):
    def make_outcome(obs_id, actual, predicted):
        return {
            "obs_id": obs_id,
            "obs_date": "2020-06-01",
            "location_name": "a",
            "actual": actual,
            "predicted": predicted,
        }

    monitor = AccuracyMonitor(str(tmp_path))
    ingest_and_process(
        spark,
        monitor,
        OUTCOME_SCHEMA,
        [
            make_outcome(1, "No", "No"),
            make_outcome(2, "No", "Yes"),
            make_outcome(3, "yes", "No"),
        ],
    )
    result = ingest_and_process(
        spark,
        monitor,
        OUTCOME_SCHEMA,
        [make_outcome(2, "No", "Yes"), make_outcome(4, "Yes", "Yes")],
    )
    assert result.collect() == [("a", 2020, 1, 1, 0, 1, 2 / 3, 0.75)]


def test_alerts_are_raised_updated_and_retracted(spark, tmp_path):
    def make_reading(reading_id, day, y):
        return {
            "reading_id": reading_id,
            "series_id": 1,
            "ds": f"2020-01-{day:02}",
            "y": y,
        }

    holidays_df = make_df(spark, holiday=["feast"], ds=[date(2020, 1, 20)])
    alerts = SeriesAlerts(
        str(tmp_path),
        event_calendar(
            holidays_df.withColumns({"lower_window": lit(0), "upper_window": lit(0)})
        ),
    )
    baseline = [make_reading(day, day, 100.0 + day % 2) for day in range(2, 8)]
    assert ingest_and_process(
        spark,
        alerts,
        READINGS_SCHEMA,
        [*baseline, make_reading(9, 9, 500.0), make_reading(10, 20, 1e9)],
    ).isEmpty()

    (initial_alert,) = ingest_and_process(
        spark,
        alerts,
        READINGS_SCHEMA,
        [make_reading(1, 1, 100.0), make_reading(8, 9, 100.0)],
    ).collect()
    assert initial_alert.ds == date(2020, 1, 9)
    correction = [make_reading(11, 3, 110.0)]
    ingest_and_process(spark, alerts, READINGS_SCHEMA, correction)
    alerts.absorb(
        valid_readings(records_to_df(spark, READINGS_SCHEMA, correction)), batch=2
    )
    (updated_alert,) = alerts.result(spark).collect()
    assert (
        updated_alert.log_y == pytest.approx(initial_alert.log_y)
        and updated_alert.z < initial_alert.z
    )
    assert ingest_and_process(
        spark, alerts, READINGS_SCHEMA, [make_reading(12, 9, 101.0)]
    ).isEmpty()

    post_outage_reading = {**make_reading(13, 1, 1e30), "ds": "2021-06-01"}
    assert [
        row.ds
        for row in ingest_and_process(
            spark, alerts, READINGS_SCHEMA, [post_outage_reading]
        ).collect()
    ] == [date(2021, 6, 1)]
