"""Ranks, running totals and exact quantiles without moving a whole table or group into a single partition."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import or_

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tablewright.functions.vectors import constant_vector
from tablewright.operators.joins import null_safe_left_join, lookup_join
from tablewright.runtime import materialize, freeze_worker_gc, max_rows_per_task

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


# Grouping columns, paired with the columns to sum within each group.
_Scope = tuple[Sequence[str], Sequence[str]]


def _summed_within(rows: pa.Table, scopes: Sequence[_Scope]) -> pa.Table:
    """Compute running totals within one sorted slice and flag the final row of its first and last groups."""
    columns = dict(zip(rows.column_names, rows.columns))
    for scope_idx, (_, sum_cols) in enumerate(scopes):
        keys = rows[f"_group{scope_idx}"].to_numpy()
        is_group_end = np.append(keys[1:] != keys[:-1], True)
        group_ids = np.cumsum(is_group_end) - is_group_end
        columns[f"_edge{scope_idx}"] = is_group_end & (
            (group_ids == 0) | (group_ids == group_ids[-1])
        )
        for name in sum_cols:
            increments = {
                "sum": rows[name].fill_null(0).to_numpy(),
                "count": rows[name].is_valid().to_numpy(),
            }
            cumulative = (
                pd.DataFrame(increments).groupby(group_ids, sort=False).cumsum()
            )
            columns[name] = pa.array(
                cumulative["sum"].to_numpy(), mask=cumulative["count"].to_numpy() == 0
            )
            columns[f"{name}_all"] = columns[name].take(
                np.flatnonzero(is_group_end)[group_ids]
            )
    return pa.table(columns)


def _rebatch(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.Table]:
    """Yield tables of `length` rows, preserving row order. The last table may be shorter."""
    buffer, remaining = [], length
    for batch in batches:
        while batch.num_rows >= remaining:
            yield pa.Table.from_batches([*buffer, batch.slice(0, remaining)])
            batch = batch.slice(remaining)
            buffer = []
            remaining = length
        buffer.append(batch)
        remaining -= batch.num_rows
    if remaining < length:
        yield pa.Table.from_batches(buffer)


def _compute_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], scopes: Sequence[_Scope]
) -> DataFrame:
    """Compute running totals with one range shuffle. Each group's rows must be contiguous in the sort order."""
    slice_size = max_rows_per_task(df.sparkSession)

    def accumulate_slices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        freeze_worker_gc()
        for slice_idx, rows in enumerate(_rebatch(batches, slice_size)):
            indexed = rows.set_column(
                rows.column_names.index("_slice"),
                "_slice",
                pc.add(rows["_slice"], slice_idx),
            )
            yield from _summed_within(indexed, scopes).to_batches()

    # A slice ID has the partition ID in its upper 32 bits and its index within the partition in the lower 32.
    initial_cols = {
        "_slice": shiftleft(spark_partition_id().cast("long"), 32),
        "_table": lit(0),
    }
    for scope_idx, (by, sum_cols) in enumerate(scopes):
        initial_cols[f"_group{scope_idx}"] = xxhash64(lit(0), *by, *map(isnull, by))
        initial_cols[f"_edge{scope_idx}"] = lit(False)
        for name in sum_cols:
            dtype = (
                "long"
                if isinstance(df.schema[name].dataType, IntegralType)
                else "double"
            )
            initial_cols |= dict.fromkeys((name, f"{name}_all"), col(name).cast(dtype))
    sorted_df = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(initial_cols)
    )
    result = sliced = materialize(
        sorted_df.mapInArrow(accumulate_slices, sorted_df.schema)
    )

    for scope_idx, (by, sum_cols) in enumerate(scopes):
        group_window = Window.partitionBy("_table", *by)
        preceding_window = group_window.orderBy("_slice").rowsBetween(
            Window.unboundedPreceding, -1
        )
        # Only a slice's first and last groups can span other slices, so this keeps at most two rows per slice.
        offsets = sliced.where(f"_edge{scope_idx}").select(
            "_slice",
            *by,
            *[
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in sum_cols
            ],
            *[
                F.sum(name).over(group_window).alias(f"_all_{name}")
                for name in sum_cols
            ],
        )
        totals = {}
        for name in sum_cols:
            totals[name] = coalesce(
                col(name) + col(f"_before_{name}"), name, f"_before_{name}"
            )
            totals[f"{name}_all"] = coalesce(f"_all_{name}", f"{name}_all")
        result = null_safe_left_join(
            result, broadcast(offsets), ["_slice", *by]
        ).withColumns(totals)
    return result


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each measure's inclusive running total as `<name>` and its group total as `<name>_all`.

    `order_by` must be unique within a group. The table is split into contiguous slices of bounded size, so a large
    group spans many of them. Each slice is summed independently, then offset by the totals of the preceding slices.
    """
    totals = _compute_prefix_sums(
        df.withColumns(dict(measures)), [*by, *order_by], [(by, list(measures))]
    )
    return totals.select(*df.columns, *measures, *[f"{name}_all" for name in measures])


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], name: str = "place"
) -> DataFrame:
    """Add a 1-based row number to a table of any size with one range shuffle. `order_by` must be unique."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sliced = materialize(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), name: monotonically_increasing_id()}
        )
    )
    sizes = dict(sliced.groupBy("_slice").count().collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=1,
    )
    # The lower 33 bits of `monotonically_increasing_id` are the row's index within its partition.
    row_number = (
        constant_vector(offsets)[col("_slice")].cast("long") + col(name) % 2**33
    )
    return sliced.withColumn(name, row_number).drop("_slice")


def rank_by_value(df: DataFrame, value: str, key: str) -> DataFrame:
    """Rank rows by descending `value`, then `key`, adding `place`, `pct_rank`, `running_total` and `running_share`.

    `pct_rank` is computed in ascending order of value, and ties get their average rank.
    """
    increments = df.withColumns(
        {"place": lit(1), "running_total": col(value), "_tie": lit(1)}
    )
    ranked = _compute_prefix_sums(
        increments,
        [desc(value), key],
        [([], ["place", "running_total"]), ([value], ["_tie"])],
    )
    pct_rank = expr(
        "(place_all - place + _tie - (_tie_all - 1) / 2) / place_all"
    ).alias("pct_rank")
    running_share = try_divide("running_total", "running_total_all").alias(
        "running_share"
    )
    return ranked.select(*df.columns, "place", pct_rank, "running_total", running_share)


def allocate_proportionally(
    df: DataFrame,
    order_by: Sequence[Column | str],
    weight: Column,
    total: int,
    name: str,
) -> DataFrame:
    """Allocate whole units in proportion to an integer weight, so that the allocations sum exactly to `total`."""
    cumulative = running_totals(
        df.withColumn("_weight", weight), order_by, {"_upto": col("_weight")}
    )
    quota_template = f"CAST({{}} AS decimal(19)) * {int(total)} DIV _upto_all"
    allocation = expr(quota_template.format("_upto")) - expr(
        quota_template.format("_upto - _weight")
    )
    return cumulative.select(*df.columns, allocation.alias(name))


def cumulative_counts(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the count `n`, cumulative count `upto` and group total `upto_all` per group and non-null value."""
    counts = (
        df.where(col(value).isNotNull()).groupBy(*by, value).agg(count("*").alias("n"))
    )
    return running_totals(counts, [value], {"upto": col("n")}, by)


def quantile(value: str, share: float) -> Column:
    """Aggregate a group of `cumulative_counts` to the linearly interpolated quantile at position share * (n - 1)."""
    position = (col("upto_all") - 1) * share
    lower = F.min(when(col("upto") > floor(position), col(value)))
    upper = F.min(when(col("upto") > ceil(position), col(value)))
    return lower + F.max(position - floor(position)) * (upper - lower)


def prepare_quantile_counts(
    counts: DataFrame, probabilities: Iterable[float], by: Sequence[str]
) -> DataFrame:
    """Prepare per-group value counts (`value`, `copies`) for `quantile` at these probabilities, without Python UDFs.

    Adds the group's total count `upto_all` and sum `amount_all`. The sorted values are split into bounded slices,
    whose counts identify those containing a quantile. Only they get the cumulative count `upto`; elsewhere it is null.
    """
    sort_keys = [*by, "value"]
    slice_keys = ["_table", "_slice", *by]
    sorted_df = counts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    slice_id = expr(
        f"monotonically_increasing_id() DIV {max_rows_per_task(counts.sparkSession)}"
    )
    sliced = materialize(sorted_df.withColumns({"_table": lit(0), "_slice": slice_id}))

    # Sum the high-order part and the residual separately to limit accumulated rounding error in large groups.
    amount = col("value") * col("copies")
    high_part = when(
        F.abs(amount) < 1e38, amount.cast("float").cast("double")
    ).otherwise(0.0)
    measures = {"_n": col("copies"), "_leading": high_part, "_rest": amount - high_part}
    slice_sums = sliced.groupBy(*slice_keys).agg(
        *[F.sum(column).alias(name) for name, column in measures.items()]
    )
    group_window = Window.partitionBy("_table", *by)
    slice_end = F.sum("_n").over(group_window.orderBy("_slice"))
    group_count = F.sum("_n").over(group_window)
    slice_start = slice_end - col("_n")
    positions = [(group_count - 1) * p for p in probabilities]
    has_quantile = reduce(
        or_,
        [(slice_start <= ceil(pos)) & (slice_end > floor(pos)) for pos in positions],
        lit(False),
    )
    amount_all = F.sum("_leading").over(group_window) + F.sum("_rest").over(
        group_window
    )
    totals = {
        "_before": when(has_quantile, slice_start),
        "upto_all": group_count,
        "amount_all": amount_all,
    }
    joined = lookup_join(
        sliced, slice_sums.withColumns(totals).drop(*measures), slice_keys
    )

    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative = joined.where("_before IS NOT NULL").withColumn(
        "upto", col("_before") + F.sum("copies").over(running_window)
    )
    result = cumulative.unionByName(
        joined.where("_before IS NULL"), allowMissingColumns=True
    )
    return result.drop("_table", "_slice", "_before")


def exact_quantiles(
    df: DataFrame,
    value: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the named exact quantiles, `min_value` and `max_value` for each group with non-null values.

    Unlike Spark's built-in `percentile`, this does not hold all of a group's distinct values in one task.
    """
    non_null = df.select(*by, col(value).cast("double").alias("value")).where(
        col("value").isNotNull()
    )
    counts = prepare_quantile_counts(
        non_null.groupBy(*by, "value").agg(count("*").alias("copies")),
        probabilities.values(),
        by,
    )
    return counts.groupBy(*by).agg(
        F.min("value").alias("min_value"),
        *[quantile("value", p).alias(name) for name, p in probabilities.items()],
        F.max("value").alias("max_value"),
    )


def report_row_number(*order_by: Column | str) -> Column:
    """Return 1-based row numbers for a small report (a row per column, class or model). Use `number_rows` for data."""
    return F.row_number().over(Window.orderBy(*order_by))
