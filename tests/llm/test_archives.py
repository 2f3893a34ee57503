"""Tests for WARC archives and fixity checks. All pages are synthetic and all corruption is deliberate."""

import gzip
import shutil
from datetime import datetime, timezone

import pyarrow as pa
import pytest

from tablewright.llm.fixity import MerkleTrees
from tablewright.llm.warc import (
    read_archive,
    scan_file,
    build_warc_record,
    write_archive,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_rows,
    random_text,
    collect_sorted_rows,
    make_partitioned_df,
)

SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2024, 5, 6, tzinfo=timezone.utc)
PAGES = [
    (page_id, f"https://example.org/{page_id}", random_text(page_id, 300))
    for page_id in range(120)
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives") / "first copy"
    write_archive(
        make_partitioned_df(spark, PAGES, SCHEMA),
        str(archive_dir),
        CAPTURED_AT,
        file_bytes=16_000,
    )
    return archive_dir


def build_merkle_trees(spark, **replica_dirs):
    return MerkleTrees.of(
        {
            name: read_archive(spark, str(path), blocks=False)
            for name, path in replica_dirs.items()
        },
        (8192, 2048),
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, random_text(0, 300_000), "x\r\n\r\nWARC/1.1\r\n\r\n"]
    pages = [(1, "https://example.org/a?b=c", text) for text in texts]
    pages += [(None, None, "x"), (None, None, "x"), (2, "a\r\nb", "")]
    files = write_archive(
        make_partitioned_df(spark, pages, SCHEMA), str(tmp_path), CAPTURED_AT
    ).collect()
    assert {path.name: path.stat().st_size for path in tmp_path.iterdir()} == {
        file.file: file.bytes for file in files
    }
    actual_df = read_archive(spark, str(tmp_path)).selectExpr(
        "url", "string(block)", "intact", "record_type"
    )
    sanitized_urls = {None: "about:blank", "a\r\nb": "a%0D%0Ab"}
    assert collect_sorted_rows(actual_df) == sort_rows(
        (sanitized_urls.get(url, url), text or "", True, "resource")
        for _, url, text in pages
    )


def test_bit_flip_changes_exactly_one_digest_and_preserves_record_lengths():
    members = [
        gzip.compress(build_warc_record(*page[:2], page[2][:80], CAPTURED_AT), mtime=0)
        for page in PAGES[:3]
    ]
    content = b"".join(members)
    original_rows = list(scan_file(pa.BufferReader(content)))
    for offset in range(len(content)):
        corrupted = bytearray(content)
        corrupted[offset] ^= 1 << offset % 8
        rows = list(scan_file(pa.BufferReader(corrupted)))
        assert [row["length"] for row in rows] == list(map(len, members))
        (changed,) = (
            row
            for row, original in zip(rows, original_rows)
            if row["digest"] != original["digest"]
        )
        assert changed["offset"] <= offset < changed["offset"] + changed["length"]


def test_identical_replicas_have_equal_merkle_roots(spark, archive, tmp_path):
    trees = build_merkle_trees(
        spark, primary=archive, mirror=shutil.copytree(archive, tmp_path / "mirror")
    )
    assert trees.roots()["primary"] == trees.roots()["mirror"] is not None
    assert trees.locate_damage("primary").collect() == []


def test_locates_corruption_by_traversing_only_mismatched_subtrees(
    either_spark, archive, tmp_path
):
    mirror = shutil.copytree(archive, tmp_path / "mirror")
    paths = sorted(mirror.iterdir(), key=lambda path: -path.stat().st_size)[:4]
    bit_flipped, truncated, padded, emptied = paths
    offsets = {
        path: [row["offset"] for row in scan_file(pa.BufferReader(path.read_bytes()))]
        for path in paths
    }
    expected = [
        (bit_flipped.name, offsets[bit_flipped][5], "altered"),
        (truncated.name, offsets[truncated][-2], "altered"),
        (truncated.name, offsets[truncated][-1], "missing"),
        (padded.name, padded.stat().st_size, "unexpected"),
        *((emptied.name, offset, "missing") for offset in offsets[emptied]),
    ]
    content = bytearray(bit_flipped.read_bytes())
    content[offsets[bit_flipped][5] + 100] ^= 4
    bit_flipped.write_bytes(content)
    truncated.write_bytes(truncated.read_bytes()[: offsets[truncated][-2] + 9])
    padded.write_bytes(padded.read_bytes() + b"\x1f\x8b\x08 junk")
    emptied.write_bytes(b"")

    trees = build_merkle_trees(
        either_spark, primary=archive, mirror=mirror, sound=archive
    )
    actual = collect_sorted_rows(
        trees.locate_damage("primary"), "replica", "file", "offset", "problem"
    )
    assert actual == sort_rows(("mirror", *finding) for finding in expected)
    range_counts = [
        len({(file, offset // width) for file, offset, _ in expected})
        for width in (8192, 2048)
    ]
    assert [level.count() for level in trees.mismatches()][2:] == [
        4,
        *range_counts,
        len(expected),
    ]


def test_empty_archives_have_no_mismatches(spark, tmp_path):
    assert (
        write_archive(
            make_partitioned_df(spark, [], SCHEMA), f"{tmp_path}/none", CAPTURED_AT
        ).collect()
        == []
    )
    trees = build_merkle_trees(
        spark, primary=tmp_path / "none", mirror=tmp_path / "none"
    )
    assert (
        trees.roots() == {"primary": None, "mirror": None}
        and trees.locate_damage("primary").collect() == []
    )
