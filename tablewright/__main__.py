"""Command-line interface. See `python -m tablewright --help`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tablewright.operators.timeseries import event_calendar
from tablewright.plans import all_jobs
from tablewright.plans.ingest import ingest_weather_files, snapshot_files
from tablewright.plans.sales import score_with_saved_model
from tablewright.runtime import build_session
from tablewright.sources.outputs import OUTPUT_SETTING, Outputs, latest_version_path
from tablewright.sources.tables import (
    READINGS_SCHEMA,
    WEATHER_SCHEMA,
    read_parquet,
    read_table,
    read_weather_reports,
)
from tablewright.streaming.alerts import SeriesAlerts
from tablewright.streaming.feeds import read_feed
from tablewright.streaming.weather import (
    OUTCOME_SCHEMA,
    AccuracyMonitor,
    NullShareMonitor,
    RainScorer,
    fit_live_rain_model,
)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = all_jobs()[options.job](spark, options.data)
    Outputs.of(spark, options.job).table("result", result_df).show(truncate=40)


def _ingest_weather(spark: SparkSession, options: argparse.Namespace) -> None:
    loaded, quarantined = ingest_weather_files(
        options.files, Outputs.of(spark, "weather_ingest"), options.multi_line
    )
    loaded.unionByName(quarantined).groupBy("status").count().show()


def _snapshot(spark: SparkSession, options: argparse.Namespace) -> None:
    snapshot_files(
        options.files, Outputs.of(spark, options.name), options.sep
    ).printSchema()


def _score_sales(spark: SparkSession, options: argparse.Namespace) -> None:
    score_with_saved_model(
        options.model,
        read_parquet(spark, options.rows),
        Outputs.of(spark, "sales_scoring"),
    ).show()


def _get_or_fit_rain_model(outputs: Outputs, data_dir: str) -> str:
    """Return the path of the stream's latest saved model, fitting and saving one if none exists."""
    model_path = latest_version_path(outputs.spark, f"{outputs.folder}/model")
    if model_path:
        return model_path
    model = fit_live_rain_model(read_weather_reports(outputs.spark, data_dir))
    if model is None:
        raise SystemExit(
            "the weather table needs both rainy and dry days to fit a model on"
        )
    return outputs.model("model", model)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    outputs = Outputs.of(spark, options.kind)
    if options.kind == "null-shares":
        job = NullShareMonitor(outputs.folder)
        schema = WEATHER_SCHEMA
    elif options.kind == "accuracy":
        job = AccuracyMonitor(outputs.folder)
        schema = OUTCOME_SCHEMA
    elif options.data is None:
        raise SystemExit(f"{options.kind} needs --data")
    elif options.kind == "rain-scores":
        job = RainScorer(outputs.folder, _get_or_fit_rain_model(outputs, options.data))
        schema = WEATHER_SCHEMA
    else:
        calendar = event_calendar(read_table(spark, options.data, "holiday_events"))
        job = SeriesAlerts(outputs.folder, calendar)
        schema = READINGS_SCHEMA
    job.start(
        read_feed(spark, options.inbox, schema, options.files_per_batch), options.every
    ).awaitTermination()
    job.result(spark).show()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tablewright", description="Prepare, profile and model tables on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    def add_command(name: str, action: object, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--output", required=True, help="the folder for results, reports and models"
        )
        subparser.set_defaults(action=action)
        return subparser

    run = add_command("run", _run, "run a job and store its result")
    run.add_argument("job", choices=sorted(all_jobs()), metavar="job")
    run.add_argument("--data", required=True, help="the folder of the Parquet tables")

    ingest = add_command("ingest-weather", _ingest_weather, "load weather CSV files")
    ingest.add_argument("files")
    ingest.add_argument(
        "--multi-line", action="store_true", help="quoted fields may hold line breaks"
    )

    snapshot = add_command(
        "snapshot", _snapshot, "store delimited files as a typed table"
    )
    snapshot.add_argument("files")
    snapshot.add_argument("--name", required=True)
    snapshot.add_argument("--sep", default=",")

    score = add_command(
        "score-sales",
        _score_sales,
        "score a Parquet table of sales rows with a saved model",
    )
    score.add_argument("rows")
    score.add_argument("--model", required=True)

    stream = add_command(
        "stream", _stream, "follow a folder in which Parquet files arrive"
    )
    stream.add_argument(
        "kind", choices=["rain-scores", "null-shares", "accuracy", "series-alerts"]
    )
    stream.add_argument("inbox")
    stream.add_argument("--data", help="the folder with the weather or holiday table")
    stream.add_argument(
        "--every", help="keep running, with a batch this often, such as '1 minute'"
    )
    stream.add_argument("--files-per-batch", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _parser().parse_args(argv)
    if options.command == "list":
        for name, job in all_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    spark = SparkSession.getActiveSession() or build_session()
    spark.conf.set(OUTPUT_SETTING, options.output)
    options.action(spark, options)


if __name__ == "__main__":
    main()
