"""Write pages as WARC files (ISO 28500) with one gzip member per record, and read them back, tolerating corruption.

Tasks stream the files through Arrow file systems, so a folder can be on a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tablewright.llm.columns import text_or_empty
from tablewright.runtime import materialize, freeze_worker_gc
from tablewright.sources.outputs import qualify_path

GZIP_MAGIC = b"\x1f\x8b\x08"
CHUNK_BYTES = 2**14
BATCH_BYTES = 2**22
RECORD_FIELDS = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.string(),
        "intact": pa.bool_(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "block": pa.binary(),
    }
)


def build_warc_record(
    page_id: object, url: str | None, html: str, captured_at: datetime
) -> bytes:
    """Serialize a page as a WARC resource record with a deterministic ID. A missing URL becomes `about:blank`."""
    block = html.encode()
    digest = hashlib.sha256(block).hexdigest()
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}').urn}>",
        "WARC-Date": f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]"),
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def _batch_by_size(members: Iterable[bytes], min_bytes: int) -> Iterator[list[bytes]]:
    """Batch consecutive gzip members, yielding once a batch reaches `min_bytes`. The last batch may be smaller."""
    batch, buffered_bytes = [], 0
    for member in members:
        batch.append(member)
        if (buffered_bytes := buffered_bytes + len(member)) >= min_bytes:
            yield batch
            batch, buffered_bytes = [], 0
    if batch:
        yield batch


def write_file_atomically(folder: str, name: str, content: bytes) -> None:
    """Write a temp file under the folder URI and rename it, so failed or retried tasks never publish a partial file."""
    fs, root = FileSystem.from_uri(folder)
    fs.create_dir(root)
    temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as sink:
        sink.write(content)
    fs.move(temp_path, f"{root}/{name}")


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    file_bytes: int = 2**25,
    compression_level: int = 1,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row and return a manifest of `file`, `bytes` and `records`.

    Null HTML becomes an empty block, and rows are not deduplicated. Records are sorted and files are named by
    content hash, so task retries are idempotent. Empty input creates an empty folder.
    """
    folder = qualify_path(pages.sparkSession, folder)
    fs, root = FileSystem.from_uri(folder)
    fs.create_dir(root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_worker_gc()
        rows = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        records = (
            gzip.compress(
                build_warc_record(*row, captured_at), compression_level, mtime=0
            )
            for row in rows
        )
        for members in _batch_by_size(records, file_bytes):
            content = b"".join(members)
            name = f"{hashlib.sha256(content).hexdigest()[:32]}.warc.gz"
            write_file_atomically(folder, name, content)
            yield pa.record_batch(
                {"file": [name], "bytes": [len(content)], "records": [len(members)]}
            )

    sorted_df = pages.select(
        "page_id", "url", text_or_empty("html")
    ).sortWithinPartitions("page_id", "url", "html")
    return materialize(
        sorted_df.mapInArrow(write_partition, "file string, bytes long, records long")
    )


def _read_record_at(source: pa.NativeFile, offset: int) -> tuple[bytes, int] | None:
    """Return the record and end offset of the gzip member at `offset`, or None if it is corrupt or not WARC."""
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    parts = []
    end = offset
    try:
        while not decompressor.eof and (chunk := source.read_at(CHUNK_BYTES, end)):
            parts.append(decompressor.decompress(chunk))
            end += len(chunk)
    except zlib.error:
        return None
    record = b"".join(parts)
    return (
        (record, end - len(decompressor.unused_data))
        if decompressor.eof and record.startswith(b"WARC/")
        else None
    )


def _find_next_record(source: pa.NativeFile, offset: int) -> int:
    """Return the offset of the first valid record at or after `offset`, or the file size if there is none."""
    while len(chunk := source.read_at(CHUNK_BYTES, offset)) >= len(GZIP_MAGIC):
        magic_pos = chunk.find(GZIP_MAGIC)
        if magic_pos >= 0 and _read_record_at(source, offset + magic_pos):
            return offset + magic_pos
        offset += magic_pos + 1 if magic_pos >= 0 else len(chunk) - len(GZIP_MAGIC) + 1
    return source.size()


def _parse_record(record: bytes) -> dict[str, object]:
    header, _, body = record.partition(b"\r\n\r\n")
    lines = (
        line.partition(":") for line in header.decode(errors="replace").split("\r\n")
    )
    fields = {name.lower(): value.strip() for name, _, value in lines}
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "block": body.removesuffix(b"\r\n\r\n"),
    }


def scan_file(source: pa.NativeFile) -> Iterator[dict[str, object]]:
    """Yield one row per record or corrupt byte range. Together the rows cover every byte of the file exactly once."""
    offset, size = 0, source.size()
    while offset < size:
        record, end = _read_record_at(source, offset) or (
            None,
            _find_next_record(source, offset + 1),
        )
        digest = hashlib.sha256()
        for start in range(offset, end, CHUNK_BYTES):
            digest.update(source.read_at(min(CHUNK_BYTES, end - start), start))
        metadata = {
            "offset": offset,
            "length": end - offset,
            "digest": digest.hexdigest(),
            "intact": record is not None,
        }
        yield metadata | (_parse_record(record) if record else {})
        offset = end


def read_archive(spark: SparkSession, folder: str, blocks: bool = True) -> DataFrame:
    """Read the `.warc.gz` files under a folder into one row per record or corrupt byte range (`intact` is false).

    Each row has the relative `file` path and the `offset`, `length` and SHA-256 `digest` of the stored bytes. Intact
    records add `record_id`, `record_type`, `url` and, if `blocks` is set, the content. Empty files produce no rows.
    """
    root = FileSystem.from_uri(qualify_path(spark, folder))[1]
    schema = (
        RECORD_FIELDS
        if blocks
        else RECORD_FIELDS.remove(RECORD_FIELDS.get_field_index("block"))
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_worker_gc()
        rows, buffered_bytes = [], 0
        for fs, path in (
            FileSystem.from_uri(uri)
            for batch in batches
            for uri in batch[0].to_pylist()
        ):
            with fs.open_input_file(path) as source:
                for row in scan_file(source):
                    rows.append(row | {"file": path.removeprefix(f"{root}/")})
                    if (
                        buffered_bytes := buffered_bytes
                        + row["length"]
                        + len(row.get("block", b""))
                    ) >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files_df = spark.read.load(
        folder,
        format="binaryFile",
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    return files_df.select("_metadata.file_path").mapInArrow(
        scan_partition, from_arrow_schema(schema)
    )
