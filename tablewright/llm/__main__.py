"""Run a corpus job, archive web pages, audit an archive's replicas or scan files for licences."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tablewright.llm import jobs
from tablewright.llm.fixity import MerkleTrees
from tablewright.llm.licenses import scan_licenses
from tablewright.llm.warc import read_archive, write_archive
from tablewright.runtime import build_session
from tablewright.sources.outputs import Outputs

JOBS = {
    job.__name__: job
    for job in (
        jobs.secret_scan,
        jobs.page_main_text,
        jobs.quality_verdicts,
        jobs.line_deduplication,
        jobs.near_duplicate_components,
        jobs.benchmark_contamination,
        jobs.language_model_scores,
        jobs.source_mixture,
    )
}
# Python exits with 1 on an uncaught exception and with 2 on invalid arguments.
CORRUPTION_EXIT_CODE = 3


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m tablewright.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(name: str, description: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument(
            "--output", required=True, help="the folder for the result"
        )
        return subparser

    for name, job in JOBS.items():
        add_command(name, job.__doc__).add_argument(
            "--data", required=True, help="the folder of the tables"
        )

    archive = add_command(
        "archive", "Write web pages as WARC files, and list the files."
    )
    archive.add_argument("pages", help="a Parquet table of page_id, url and html")
    archive.add_argument("folder", help="where the WARC files go")
    archive.add_argument(
        "--captured-at",
        required=True,
        type=datetime.fromisoformat,
        help="such as 2024-01-01T00:00Z",
    )

    audit = add_command(
        "audit",
        f"Locate the records in which replicas differ, and end with {CORRUPTION_EXIT_CODE} if any do.",
    )
    audit.add_argument(
        "trusted", help="the folder of the WARC files that count as right"
    )
    audit.add_argument("replicas", nargs="+", help="the folders of their copies")

    licenses = add_command(
        "licenses", "Give every file the licence that it declares or inherits."
    )
    licenses.add_argument(
        "files", help="a Parquet table of doc_id, repository, path and text"
    )
    return parser


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.command == "archive":
        return write_archive(
            spark.read.parquet(args.pages), args.folder, args.captured_at
        )
    if args.command == "audit":
        records = {
            folder: read_archive(spark, folder, blocks=False)
            for folder in (args.trusted, *args.replicas)
        }
        return MerkleTrees.of(records).locate_damage(args.trusted)
    if args.command == "licenses":
        return scan_licenses(spark.read.parquet(args.files))
    return JOBS[args.command](spark, args.data)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, write its output table as `result`, show the first rows and return the exit code."""
    args = _parser().parse_args(argv)
    spark = build_session()
    result_df = Outputs.of(spark, args.command, args.output).table(
        "result", _run_command(spark, args)
    )
    result_df.show()
    return (
        CORRUPTION_EXIT_CODE
        if args.command == "audit" and not result_df.isEmpty()
        else 0
    )


if __name__ == "__main__":
    raise SystemExit(main())
