"""Deduplicate lines across documents, using two Bloom filters to prefilter the exact comparison.

The 64-bit hash of each line is checked against a "seen once" filter, and hashes already present are added to a
"seen twice" filter. The first filter grows with the corpus but stays sharded across the executors; only the
second is broadcast. Lines absent from it are guaranteed to be unique. Only the remaining candidates are shuffled,
to confirm duplicates and choose which document retains them, so false positives cost time but never drop a line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    lit,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    unhex,
    xxhash64,
)

from tablewright.llm.bloom import BloomFilter, broadcast_bloom_filter, hashes_of
from tablewright.llm.columns import (
    with_columns_evaluated_once,
    text_or_empty,
    restore_row_columns,
)
from tablewright.llm.tokens import (
    hash_texts,
    counts_to_group_ids,
    chunk_batches,
    places,
)
from tablewright.runtime import materialize

WHITE_SPACE = " \t\n\v\f\r"
BATCH_BYTES = 2**22
# Expected number of distinct duplicate keys per corpus line, used to size the second filter.
REPEATED_SHARE = 0.25


def _extract_line_keys(
    batch: pa.RecordBatch, min_length: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row index, line number and key of each line whose key has at least `min_length` code points."""
    lines = pc.split_pattern(batch["text"], "\n")
    keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), WHITE_SPACE))
    counts = lines.value_lengths().to_numpy()
    long_enough = pc.utf8_length(keys).to_numpy() >= min_length
    return (
        counts_to_group_ids(counts)[long_enough],
        places(counts)[long_enough],
        keys.filter(long_enough),
    )


def _find_repeated_hashes(
    batches: Iterator[pa.RecordBatch], seen_once: BloomFilter
) -> Iterator[np.ndarray]:
    """Yield hashes that repeat within a batch or that the Bloom filter may have seen in an earlier batch."""
    for batch in batches:
        hashes, inverse = np.unique(hashes_of(batch), return_inverse=True)
        yield hashes[
            (np.bincount(inverse, batch["lines"].to_numpy()) > 1)
            | seen_once.may_hold(hashes)
        ]
        seen_once.add(hashes)


def _build_duplicate_filter(texts: DataFrame, min_length: int) -> Broadcast:
    """Broadcast a Bloom filter of possible duplicate keys. Lines are pre-aggregated to one row per hash per batch."""

    def count_line_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, BATCH_BYTES):
            hashes, counts = np.unique(
                hash_texts(_extract_line_keys(batch, min_length)[2]), return_counts=True
            )
            yield pa.record_batch({"hash": hashes.view(np.int64), "lines": counts})

    def find_shard_duplicates(
        batches: Iterator[pa.RecordBatch], num_shards: int
    ) -> Iterator[np.ndarray]:
        return _find_repeated_hashes(
            batches, BloomFilter.sized_for(total_lines, num_shards)
        )

    total_lines = texts.agg(F.sum(size(split("text", "\n")))).first()[0] or 0
    hash_counts = texts.select("text").mapInArrow(
        count_line_hashes, "hash long, lines long"
    )
    return broadcast_bloom_filter(
        hash_counts, total_lines, total_lines * REPEATED_SHARE, find_shard_duplicates
    )


def find_duplicate_candidates(texts: DataFrame, min_length: int) -> DataFrame:
    """Return the `doc_id`, `version`, `line` number and `key` of lines flagged as possible duplicates."""
    seen_twice = _build_duplicate_filter(texts, min_length)

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, BATCH_BYTES):
            row_indices, line_numbers, keys = _extract_line_keys(batch, min_length)
            lines = (
                batch.drop_columns("text")
                .take(row_indices)
                .append_column("line", pa.array(line_numbers, pa.int32()))
            )
            yield lines.append_column("key", keys).filter(
                BloomFilter(seen_twice.value).may_hold(hash_texts(keys))
            )

    return texts.mapInArrow(
        filter_candidates, f"{texts.drop('text').schema.toDDL()}, line int, key string"
    )


def drop_duplicate_lines(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Remove duplicate lines from each row's `text`, adding the counts `n_lines` (before removal) and `n_dropped`.

    The deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. If a key of at least
    `min_length` code points appears in multiple documents, only the smallest `doc_id` retains it, with all of its
    occurrences. Keys are compared by SHA-256. Null or empty text counts as one empty line and is returned empty.
    Rows that share a `doc_id` count as one document; rows with a null `doc_id` take no part in deduplication.
    Other columns pass through, except that existing `n_lines` and `n_dropped` columns are overwritten.
    """
    # The version hash distinguishes different texts with the same doc_id.
    rows = docs.select(
        "doc_id", xxhash64("text").alias("version"), struct("*").alias("row")
    )
    texts = rows.select("doc_id", "version", "row.text").dropna()
    candidates = materialize(
        find_duplicate_candidates(texts, min_length).withColumn(
            "key", unhex(sha2("key", 256))
        )
    )
    doc_id_ranges = candidates.groupBy("key").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    # Materialize both sides of the join so AQE can split partitions skewed by very common lines.
    duplicate_keys = materialize(
        doc_id_ranges.filter(col("first") < col("last")).drop("last")
    )
    lines_to_drop = (
        candidates.join(duplicate_keys, "key")
        .filter(col("doc_id") > col("first"))
        .groupBy("doc_id", "version")
        .agg(collect_set("line").alias("dropped"))
    )
    joined = rows.join(lines_to_drop, ["doc_id", "version"], "left")
    with_lines = with_columns_evaluated_once(
        joined,
        lines=split(text_or_empty("row.text"), "\n"),
        gone=coalesce("dropped", array()),
    )
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "gone")
    output_columns = {
        "text": array_join(
            transform(retained_indices, lambda i: col("lines")[i]), "\n"
        ),
        "n_lines": size("lines").cast("long"),
        "n_dropped": size("gone").cast("long"),
    }
    return restore_row_columns(with_lines, docs, output_columns)
