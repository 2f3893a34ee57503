"""Interleave sources according to target weights with Pfair scheduling, using only DataFrame functions.

Block k (zero-based) of a source with share w has release time floor(k / w) and must be scheduled before slot
ceil((k + 1) / w). Assigning each slot to the released block with the earliest deadline keeps every source less than
one block from its target share in every prefix of the mixture (Baruah et al., "Proportionate Progress", 1996).

With integer weights the schedule is periodic, and the period is the sum of the weights. One period is computed
from the weights alone, and each document's position is derived from it and the document's rank within its source.
This avoids both a global sort and a sequential pass over the corpus.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    greatest,
    inline,
    lit,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tablewright.llm.columns import restore_row_columns

# Limits the sum of the weights, and therefore the number of sources and the size of the two broadcast tables.
MAX_PERIOD = 200_000
SCHEDULE_COLUMNS = (
    "target_share",
    "epoch",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "in_mix",
)


def temperature_weights(
    docs: DataFrame, exponent: float = 0.5, resolution: int = 10_000
) -> dict[str | None, int]:
    """Compute source weights proportional to row count raised to `exponent`, summing to about `resolution`.

    Each weight is at least 1. An exponent of 1 preserves the corpus proportions and 0 makes them uniform.
    Null is treated as its own source.
    """
    source_counts = docs.groupBy("source").count().take(MAX_PERIOD + 1)
    if len(source_counts) > MAX_PERIOD:
        raise ValueError(
            f"more than {MAX_PERIOD} sources; group them into coarser ones"
        )
    total = sum(sorted(count**exponent for _, count in source_counts))
    return {
        source: max(1, round(resolution * count**exponent / total))
        for source, count in source_counts
    }


def earliest_deadline_first(weights: Sequence[int]) -> Iterator[tuple[int, int]]:
    """Yield (source index, block index) for each slot in one period. Ties go to the lowest source index."""
    period = sum(weights)
    pending = [(0, source, 0) for source in range(len(weights))]
    ready = []
    for slot in range(period):
        while pending and pending[0][0] <= slot:
            _, source, block = heapq.heappop(pending)
            heapq.heappush(
                ready, (-(-(block + 1) * period // weights[source]), source, block)
            )
        _, source, block = heapq.heappop(ready)
        heapq.heappush(
            pending, ((block + 1) * period // weights[source], source, block + 1)
        )
        yield source, block


def _constant_table(
    spark: SparkSession, rows: list[dict], schema_ddl: str
) -> DataFrame:
    literal = from_json(lit(json.dumps(rows)), f"array<struct<{schema_ddl}>>")
    return broadcast(spark.range(1, numPartitions=1).select(inline(literal)))


def _with_shuffled_ranks(df: DataFrame, seed: int) -> DataFrame:
    """Add each row's zero-based `rank` within its `stream`, ordered by a hash of its ID, and the stream's `size`.

    Each stream is split into equal-width hash ranges that are ranked independently, so a very large source is
    distributed across all tasks. The ranks do not depend on the number of ranges.
    """
    slice_bits = (
        4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).bit_length()
    sliced = df.withColumn("draw", xxhash64(lit(seed), "row.doc_id"))
    sliced = sliced.withColumn("slice", shiftright("draw", 64 - slice_bits))
    stream_window = Window.partitionBy("stream")
    slice_offsets = (
        sliced.groupBy("stream", "slice")
        .count()
        .withColumn(
            "start", F.sum("count").over(stream_window.orderBy("slice")) - col("count")
        )
        .withColumn("size", F.sum("count").over(stream_window))
    )
    rank_in_slice = row_number().over(
        Window.partitionBy("stream", "slice").orderBy("draw", "row.doc_id")
    )
    rank = (col("start") + rank_in_slice - 1).alias("rank")
    return sliced.join(slice_offsets, ["stream", "slice"]).select(
        *df.columns, "size", rank
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, int],
    num_docs: int | None = None,
    block_docs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Schedule a mixture of `num_docs` documents (default: the input row count) in blocks of `block_docs`.

    Each `source` is read in a seeded random order of `doc_id` and restarts when exhausted.
    Returns the columns of `docs` plus the following, which overwrite existing columns of the same name:
    * `target_share` of the source, and `epoch`, the zero-based pass over it;
    * `block` within the source, with its `release`, `deadline` and assigned `slot`;
    * zero-based `position` in the mixture, and `in_mix`: whether the position is below `num_docs`.
    Every row is returned for epoch 0, even if it falls past the end of the mixture. Later epochs are returned only
    within the mixture, where positions are contiguous. Sources without a positive weight get nulls and are not in
    the mixture. Weights for sources missing from `docs` are ignored. Null sources and IDs are treated as ordinary
    values, and duplicate rows each get their own position.
    """
    if block_docs < 1 or any(
        weight < 0 or weight != int(weight) for weight in weights.values()
    ):
        raise ValueError(
            "weights must be whole numbers from 0, and a block must hold a document"
        )
    if sum(weights.values()) > MAX_PERIOD:
        raise ValueError(f"the weights must add up to at most {MAX_PERIOD}")
    spark = docs.sparkSession
    rows = docs.select(struct("*").alias("row"))
    join_condition = col("row.source").eqNullSafe(col("name"))

    requested_sources = _constant_table(
        spark, [{"name": name} for name in weights if weights[name]], "name string"
    )
    present_sources = (
        rows.join(requested_sources, join_condition).select("name").distinct().collect()
    )
    source_names = sorted(
        (row.name for row in present_sources), key=lambda name: (name is None, name)
    )
    source_weights = [int(weights[name]) for name in source_names]
    streams = [
        {"name": name, "stream": i, "weight": source_weights[i]}
        for i, name in enumerate(source_names)
    ]
    schedule = [
        {"stream": stream, "turn": block, "at": slot}
        for slot, (stream, block) in enumerate(earliest_deadline_first(source_weights))
    ]
    period = max(1, len(schedule))
    num_docs = docs.count() if num_docs is None else num_docs

    weighted = rows.join(
        _constant_table(spark, streams, "name string, stream int, weight long"),
        join_condition,
        "left",
    )
    # Upper bound on documents sampled from a source: its blocks across every period the mixture overlaps.
    max_samples_sql = f"weight * {-(-num_docs // (period * block_docs)) * block_docs}"
    last_epoch = greatest(expr(f"({max_samples_sql} - 1 - rank) DIV size"), lit(0))
    scheduled = (
        _with_shuffled_ranks(weighted.fillna({"stream": -1}), seed)
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("draw", col("epoch") * col("size") + col("rank"))
        .withColumn("block", when(col("weight") > 0, expr(f"draw DIV {block_docs}")))
        .withColumn("turn", col("block") % col("weight"))
        .join(
            _constant_table(spark, schedule, "stream int, turn long, at long"),
            ["stream", "turn"],
            "left",
        )
        .withColumn("target_share", col("weight") / period)
        .withColumn("release", expr(f"block * {period} DIV weight"))
        .withColumn(
            "deadline", expr(f"((block + 1) * {period} + weight - 1) DIV weight")
        )
        .withColumn("slot", expr(f"(block DIV weight) * {period} + at"))
        .withColumn("position", col("slot") * block_docs + col("draw") % block_docs)
        .withColumn("in_mix", coalesce(col("position") < num_docs, lit(False)))
    )
    output_rows = scheduled.filter(col("in_mix") | (col("epoch") == 0))
    return restore_row_columns(
        output_rows, docs, {name: col(name) for name in SCHEDULE_COLUMNS}
    )
