"""Tests for the command-line interface. All pages, files and corruption in this module are synthetic."""

import shutil

from tablewright.llm.__main__ import CORRUPTION_EXIT_CODE, main
from tablewright.llm.license_templates import TEMPLATES
from tablewright.sources.outputs import Outputs
from tests.llm.support import random_text, collect_sorted_rows, make_partitioned_df


def read_result(spark, command, output_dir):
    return Outputs.of(spark, command, str(output_dir)).read("result")


def test_audit_detects_corrupted_archive_replica(spark, tmp_path):
    pages = [
        (
            page_id,
            f"https://example.org/{page_id}",
            f"<p>{random_text(page_id, 80)}</p>",
        )
        for page_id in range(5)
    ]
    make_partitioned_df(spark, pages, "page_id long, url string, html string").coalesce(
        1
    ).write.parquet(f"{tmp_path}/pages")
    primary = tmp_path / "primary"
    mirror = tmp_path / "mirror"
    output_arg = f"--output={tmp_path}"
    assert (
        main(
            [
                "archive",
                f"{tmp_path}/pages",
                str(primary),
                "--captured-at=2024-01-01T00:00Z",
                output_arg,
            ]
        )
        == 0
    )
    ((file_name, record_count),) = collect_sorted_rows(
        read_result(spark, "archive", tmp_path), "file", "records"
    )
    assert record_count == len(pages)

    shutil.copytree(primary, mirror)
    (mirror / file_name).write_bytes((primary / file_name).read_bytes()[:-10])
    assert (
        main(["audit", str(primary), str(mirror), output_arg]) == CORRUPTION_EXIT_CODE
    )
    findings = collect_sorted_rows(
        read_result(spark, "audit", tmp_path), "replica", "problem", "url"
    )
    assert findings == [(str(mirror), "altered", "https://example.org/4")]


def test_files_inherit_repository_license(spark, tmp_path):
    license_name, license_text = TEMPLATES[0]
    files = [
        (1, "tool", "LICENSE", license_text),
        (2, "tool", "src/a.py", "pass"),
        (3, "other", "b.py", None),
    ]
    schema = "doc_id long, repository string, path string, text string"
    make_partitioned_df(spark, files, schema).write.parquet(f"{tmp_path}/files")
    assert main(["licenses", f"{tmp_path}/files", f"--output={tmp_path}"]) == 0
    assert collect_sorted_rows(
        read_result(spark, "licenses", tmp_path), "doc_id", "license"
    ) == [(1, license_name), (2, license_name), (3, None)]


def test_job_writes_one_row_per_document(spark, small_tables, tmp_path):
    assert (
        main(["quality_verdicts", f"--data={small_tables}", f"--output={tmp_path}"])
        == 0
    )
    documents = spark.read.parquet(f"{small_tables}/documents.parquet")
    assert collect_sorted_rows(
        read_result(spark, "quality_verdicts", tmp_path), "doc_id"
    ) == collect_sorted_rows(documents, "doc_id")
