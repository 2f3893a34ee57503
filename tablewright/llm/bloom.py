"""Blocked Bloom filters over 64-bit hashes, built in shards by Spark and broadcast with a size limit.

All bits for a hash are in one 64-bit word, selected by range partitioning on the hash's upper 32 bits. A lookup
therefore costs one memory access, and concatenating the filters of consecutive hash ranges gives the full filter.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright, shiftrightunsigned

from tablewright.runtime import broadcast_limit, freeze_worker_gc, task_count

# Allocating 16 bits per hash and setting 5 gives a false positive rate of about 1 in 250.
HASHES_PER_WORD = 4
PROBES = 5
SHARD_HASHES = 2**22


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter for one of `shards` equal hash ranges. False positives are possible; false negatives are not."""

    words: np.ndarray
    shards: int = 1

    @classmethod
    def sized_for(cls, capacity: float, num_shards: int = 1) -> BloomFilter:
        """Create an empty filter for one shard, given the total `capacity` in hashes across all shards."""
        return cls(
            np.zeros(
                max(1, math.ceil(capacity / num_shards / HASHES_PER_WORD)), np.uint64
            ),
            num_shards,
        )

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # The multiplication overflows on purpose, rescaling the shard's range to the full 64-bit range.
        word_idx = (
            ((hashes * np.uint64(self.shards)) >> np.uint64(32))
            * np.uint64(len(self.words))
        ) >> np.uint64(32)
        masks = np.zeros(len(hashes), np.uint64)
        for probe in range(PROBES):
            masks |= np.uint64(1) << ((hashes >> np.uint64(6 * probe)) & np.uint64(63))
        return word_idx.view(np.int64), masks

    def add(self, hashes: np.ndarray) -> None:
        """Insert the hashes into the filter."""
        np.bitwise_or.at(self.words, *self._locate(hashes))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership: True if possibly present, False if definitely absent."""
        word_idx, masks = self._locate(hashes)
        return self.words[word_idx] & masks == masks


ShardHashFilter = Callable[[Iterator[pa.RecordBatch], int], Iterator[np.ndarray]]


def hashes_of(batch: pa.RecordBatch) -> np.ndarray:
    """Return the `hash` column, which Spark stores as signed longs, reinterpreted as uint64."""
    return batch["hash"].to_numpy().view(np.uint64)


def broadcast_bloom_filter(
    df: DataFrame,
    num_rows: int,
    expected_items: float,
    hash_filter: ShardHashFilter | None = None,
) -> Broadcast:
    """Build a Bloom filter over the `hash` column and broadcast its word array.

    `num_rows` is the approximate input row count, and the filter is sized for `expected_items` hashes. The optional
    `hash_filter` takes one shard's batches and the number of shards, and yields the hashes to insert. The size is
    capped at the session's broadcast limit; hitting the cap adds false positives but never false negatives.
    """
    spark = df.sparkSession
    num_shards = task_count(spark, num_rows, SHARD_HASHES / 64, SHARD_HASHES)
    capacity = min(expected_items, broadcast_limit(spark) // 8 * HASHES_PER_WORD)

    def build_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        freeze_worker_gc()
        bloom = BloomFilter.sized_for(capacity, num_shards)
        for hashes in (
            hash_filter(batches, num_shards) if hash_filter else map(hashes_of, batches)
        ):
            bloom.add(hashes)
        yield pa.record_batch(
            {"shard": [key[0].as_py()], "words": [bloom.words.tobytes()]}
        )

    sharded_df = df.withColumn(
        "shard", shiftright(shiftrightunsigned("hash", 32) * num_shards, 32)
    )
    words = np.tile(BloomFilter.sized_for(capacity, num_shards).words, (num_shards, 1))
    for shard, buffer in (
        sharded_df.groupBy("shard")
        .applyInArrow(build_shard, "shard long, words binary")
        .collect()
    ):
        words[shard] = np.frombuffer(buffer, np.uint64)
    return spark.sparkContext.broadcast(words.ravel())
