"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tablewright.functions.numeric import sum_columns
from tablewright.functions.text import quoted
from tablewright.runtime import broadcast_limit, materialize, max_rows_per_task

# Salt only the most frequent keys to bound the size of the broadcast hot-key list; all others join unsalted.
MAX_HOT_KEYS = 100_000
MAX_SALTS = 10_000


def _value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (StringType, BinaryType)):
        return coalesce(octet_length(value), lit(0)) + 16
    if isinstance(data_type, StructType):
        return sum_columns(
            _value_bytes(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        total = aggregate(
            value, lit(16), lambda acc, x: acc + _value_bytes(x, data_type.elementType)
        )
        return coalesce(total, lit(8))
    return lit(8)


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's size in a hash table, in bytes, from the lengths of its values."""
    return (
        sum_columns(
            _value_bytes(col(quoted(field.name)), field.dataType) for field in df.schema
        )
        + 32
    )


def null_safe_left_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join on shared key columns using null-safe equality."""
    aliases = {key: f"_other_{i}" for i, key in enumerate(keys)}
    condition = [
        col(quoted(key)).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(aliases), condition, "left").drop(
        *aliases.values()
    )


def _salted_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a sort-merge left join, salting hot keys and replicating their lookup rows once per salt."""
    rows_per_salt = max_rows_per_task(df.sparkSession)
    key_hash = xxhash64(
        *[col(quoted(key)).cast(df.schema[key].dataType) for key in keys]
    )
    hot_keys_df = materialize(
        df.groupBy(key_hash.alias("_hot"))
        .count()
        .filter(col("count") > rows_per_salt)
        .orderBy(desc("count"), "_hot")
        .limit(MAX_HOT_KEYS)
        .select(
            "_hot",
            least(ceil(col("count") / rows_per_salt), lit(MAX_SALTS)).alias("_salts"),
        )
    )
    n_salts = coalesce("_salts", lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = input_df.join(
            broadcast(hot_keys_df), key_hash == col("_hot"), "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_hot", "_salts")

    # Salt by row position so that duplicate rows are also distributed. As in Spark's round-robin shuffle,
    # sorting within each partition keeps the assignment deterministic across task retries.
    sorted_df = df.sortWithinPartitions(xxhash64(*map(quoted, df.columns)))
    salted_df = add_salt(
        sorted_df, pmod(xxhash64(monotonically_increasing_id()), n_salts)
    )
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    return null_safe_left_join(
        salted_df, replicated_df.hint("merge"), [*keys, "_salt"]
    ).drop("_salt")


@dataclass(frozen=True)
class LookupTable:
    """A table with one row per key, whose size in bytes determines the join strategy."""

    table: DataFrame
    keys: Sequence[str]
    size: int

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> LookupTable:
        """Materialize the table and estimate its size in bytes."""
        materialized_df = materialize(df)
        return cls(
            materialized_df,
            keys,
            materialized_df.agg(F.sum(estimate_row_bytes(materialized_df))).first()[0]
            or 0,
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Left-join the table's non-key columns onto `df`, with nulls for unmatched keys."""
        if self.size <= broadcast_limit(df.sparkSession):
            return null_safe_left_join(df, broadcast(self.table), self.keys)
        return _salted_join(df, self.table, self.keys)


def lookup_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a table with one row per key, using a broadcast join if it is small and a salted join otherwise."""
    return LookupTable.measure(lookup_df, keys).attach(df)


def concat_by_key(
    tables: Mapping[str, DataFrame], key: str, all_label: str = "all"
) -> DataFrame:
    """Full-outer-join named tables on their unique key.

    `found_in` lists the tables containing the key, separated by "+", or is `all_label` if all of them do.
    """
    source_cols = {name: f"_in_{i}" for i, name in enumerate(tables)}
    tagged_dfs = [
        table.withColumn(source_cols[name], lit(name)) for name, table in tables.items()
    ]
    joined_df = reduce(lambda left, right: left.join(right, key, "full"), tagged_dfs)
    in_all_tables = concat(*source_cols.values()).isNotNull()
    found_in = when(in_all_tables, all_label).otherwise(
        concat_ws("+", *source_cols.values())
    )
    value_cols = [
        name for table in tables.values() for name in table.columns if name != key
    ]
    return joined_df.select(key, found_in.alias("found_in"), *value_cols)
