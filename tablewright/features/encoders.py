"""Categorical feature encoders.

Fitted encodings are stored in a DataFrame with one row per level, so column cardinality is not limited.
Statistics for all columns are computed in a single aggregation. `columns` defaults to all string columns.
"""

from __future__ import annotations

import math
from abc import abstractmethod
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    count_if,
    expr,
    first,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
)

from tablewright.functions.draws import DEFAULT_SEED, random_int
from tablewright.functions.numeric import ratio_or_zero, sigmoid
from tablewright.functions.text import quoted
from tablewright.functions.vectors import KEY, LABEL, constant_vector, from_matrix
from tablewright.operators.joins import LookupTable, estimate_row_bytes
from tablewright.operators.ordering import number_rows
from tablewright.operators.shape import melt, name_at, text_columns
from tablewright.runtime import broadcast_limit, materialize
from tablewright.stages import Learner, Step, stage

ACTIVE = "active"

# Use one join per column up to this limit. Above it, encode the small columns in one pass with broadcast dictionaries.
MAX_JOINED_COLUMNS = 4
DICTIONARY_BYTES = 2 * 2**20


def _melt_levels(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    return melt(df, columns, id_columns, "string").withColumnRenamed("value", "level")


def _summarize_per_column(
    df: DataFrame, num_columns: int, agg_expr: Column
) -> tuple[list[int], list]:
    """Return the size in bytes and the aggregate for each `position` in a level table (0 and None if absent)."""
    stats = {
        row[0]: row[1:]
        for row in df.groupBy("position")
        .agg(F.sum(estimate_row_bytes(df)), agg_expr)
        .collect()
    }
    entries = [stats.get(position, (0, None)) for position in range(num_columns)]
    return [size for size, _ in entries], [value for _, value in entries]


@stage
class CategoryEncoderModel(Step):
    """Replaces the values in each categorical column with their numeric codes.

    `table` maps a column `position` and `level` to its `codes`, and `sizes` holds the table's bytes per column.
    The first code is used at inference time, and any others are out-of-fold codes for training rows.
    `unseen` holds the fallback codes for levels missing from the table.
    """

    columns: Sequence[str]
    table: DataFrame
    sizes: Sequence[int]
    unseen: Sequence[float | None]

    costly = True

    def __post_init__(self) -> None:
        super().__post_init__()
        self._broadcasts: dict[tuple[int, ...], Broadcast] = {}

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.encode(df, lit(0))

    def encode(self, df: DataFrame, code_index: Column) -> DataFrame:
        """Encode each row using the element of `codes` at `code_index`."""
        dict_positions, join_positions, shuffle_positions = self._routes(
            broadcast_limit(df.sparkSession)
        )
        encoded_df = df.withColumn("_slot", code_index.cast("int"))
        if shuffle_positions:
            encoded_df = self._encode_by_shuffle(encoded_df, shuffle_positions)
        for position in join_positions:
            encoded_df = self._encode_by_join(encoded_df, position)
        if dict_positions:
            encoded_df = self._encode_by_dictionary(encoded_df, dict_positions)
        return encoded_df.drop("_slot")

    def _routes(
        self, max_broadcast_bytes: int
    ) -> tuple[list[int], list[int], list[int]]:
        """Split column positions by strategy: dictionary lookup, per-column join, or one shared shuffle join.

        Lookup tables are broadcast smallest first, while their total size is within `max_broadcast_bytes`.
        """
        by_size = np.argsort(self.sizes, kind="stable")
        can_broadcast = np.cumsum(np.array(self.sizes)[by_size]) <= max_broadcast_bytes
        small = by_size[can_broadcast].tolist()
        large = by_size[~can_broadcast].tolist()
        dict_candidates = [
            position for position in small if self.sizes[position] <= DICTIONARY_BYTES
        ]
        dict_positions = (
            dict_candidates if len(dict_candidates) > MAX_JOINED_COLUMNS else []
        )
        remaining = small[len(dict_positions) :]
        return (
            (dict_positions, remaining, large)
            if len(large) > 1
            else (dict_positions, large + remaining, [])
        )

    def _levels_at(self, positions: Sequence[int]) -> DataFrame:
        return self.table.filter(f"position IN ({', '.join(map(str, positions))})")

    def _code(self, codes_col: str) -> Column:
        """Select the code at the row's `_slot` index, falling back to `unseen` for unmatched levels."""
        return coalesce(codes_col, constant_vector(np.array(self.unseen, dtype=float)))[
            col("_slot")
        ]

    def _encode_by_join(self, df: DataFrame, position: int) -> DataFrame:
        name = self.columns[position]
        lookup_df = self._levels_at([position]).selectExpr(
            "level AS _level", "codes AS _codes"
        )
        keyed_df = df.withColumn("_level", col(quoted(name)).cast("string"))
        joined_df = LookupTable(lookup_df, ["_level"], self.sizes[position]).attach(
            keyed_df
        )
        return joined_df.withColumn(name, self._code("_codes")).drop("_level", "_codes")

    def _encode_by_shuffle(self, df: DataFrame, positions: list[int]) -> DataFrame:
        """Unpivot the columns and look up their codes in one join, so the wide rows are shuffled only once."""
        names = [self.columns[position] for position in positions]
        wide_df = materialize(df.withColumn("_row", monotonically_increasing_id()))
        table_position = (
            constant_vector(positions)[col("position")].cast("int").alias("position")
        )
        long_df = _melt_levels(wide_df, names, ["_row", "_slot"]).select(
            "_row", "_slot", table_position, "level"
        )
        lookup = LookupTable(
            self._levels_at(positions),
            ["position", "level"],
            sum(self.sizes[i] for i in positions),
        )
        codes_df = (
            lookup.attach(long_df)
            .withColumn("_code", self._code("codes"))
            .groupBy("_row")
            .agg(
                *[
                    expr(f"max(IF(position = {i}, _code, NULL))").alias(self.columns[i])
                    for i in positions
                ]
            )
        )
        return (
            wide_df.drop(*names)
            .join(codes_df.hint("merge"), "_row")
            .select(*map(quoted, df.columns))
        )

    def _dictionaries(self, positions: tuple[int, ...]) -> Broadcast:
        """Return a cached broadcast of each column's levels and code matrix, with a final row for unseen levels."""
        if positions not in self._broadcasts:
            entries = self._levels_at(positions).toArrow()
            dictionaries = []
            for position in positions:
                lookup = entries.filter(pc.field("position") == position)
                codes = np.append(
                    pc.list_flatten(lookup["codes"]).to_numpy(),
                    np.array(self.unseen, dtype=float),
                )
                dictionaries.append(
                    (
                        lookup["level"].combine_chunks(),
                        codes.reshape(-1, len(self.unseen)),
                    )
                )
            self._broadcasts[positions] = (
                self.table.sparkSession.sparkContext.broadcast(dictionaries)
            )
        return self._broadcasts[positions]

    def _encode_by_dictionary(self, df: DataFrame, positions: list[int]) -> DataFrame:
        broadcast_dicts = self._dictionaries(tuple(positions))

        def lookup_codes(code_indices: pa.Array, inputs: pa.Array) -> pa.Array:
            columns = []
            for values, (levels, codes) in zip(inputs.flatten(), broadcast_dicts.value):
                level_indices = (
                    pc.index_in(values, levels).fill_null(len(levels)).to_numpy()
                )
                columns.append(codes[level_indices, code_indices.to_numpy()])
            return from_matrix(np.column_stack(columns))

        names = [self.columns[position] for position in positions]
        inputs = expr(
            f"struct({', '.join(f'string({quoted(name)})' for name in names)})"
        )
        encoded_exprs = {
            name: f"nanvl(_found[{i}], NULL) AS {quoted(name)}"
            for i, name in enumerate(names)
        }
        encoded_df = df.withColumn(
            "_found", arrow_udf(lookup_codes, "array<double>")("_slot", inputs)
        )
        return encoded_df.selectExpr(
            *[encoded_exprs.get(name, quoted(name)) for name in df.columns]
        )


@stage
class _BaseTargetEncoder(Learner):
    """Base class for encoders that compare per-level and global label statistics. Null is treated as a level."""

    columns: Sequence[str] | None = None

    @abstractmethod
    def _statistics(self) -> Column:
        """Return the label aggregation to compute for each level."""

    @abstractmethod
    def _codes(
        self, stats: Column, global_stats: Row | list[Row] | None
    ) -> tuple[list[Column], list[float | None]]:
        """Return a level's code expressions and the codes for unseen levels. `global_stats` is None for empty data."""

    def _prepare(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_fold", lit(0))

    def _fit(self, df: DataFrame) -> CategoryEncoderModel:
        columns = text_columns(df) if self.columns is None else list(self.columns)
        # Append a constant column whose single level yields the global statistics.
        train_df = self._prepare(df.filter(col(LABEL).isNotNull())).withColumn(
            "_all", lit("")
        )
        long_df = _melt_levels(train_df, [*columns, "_all"], [LABEL, "_fold"])
        stats_df = materialize(
            long_df.groupBy("position", "level").agg(
                self._statistics().alias("statistics")
            )
        )
        sizes, first_stats = _summarize_per_column(
            stats_df, len(columns) + 1, first("statistics")
        )
        codes, unseen = self._codes(col("statistics"), first_stats[-1])
        levels_df = stats_df.filter(col("position") < len(columns))
        codes_df = levels_df.select("position", "level", array(*codes).alias("codes"))
        return CategoryEncoderModel(columns, codes_df, sizes[:-1], unseen)


@stage
class SmoothedTargetEncoder(_BaseTargetEncoder):
    """Encodes each level as its mean label, smoothed towards the global mean.

    The two means have equal weight at `midpoint` rows. More frequent levels are smoothed less.
    """

    midpoint: float = 20
    smoothing: float = 10

    def _statistics(self) -> Column:
        return struct(F.count("*").alias("n"), avg(LABEL).alias("mean"))

    def _codes(
        self, stats: Column, global_stats: Row | None
    ) -> tuple[list[Column], list[float | None]]:
        prior = global_stats.mean if global_stats else None
        weight = sigmoid((stats["n"] - self.midpoint) / self.smoothing)
        return [weight * stats["mean"] + (1 - weight) * lit(prior)], [prior]


@stage
class CrossFittedTargetEncoder(_BaseTargetEncoder):
    """Target encoder with variance-based shrinkage and out-of-fold encoding of training rows.

    Folds are assigned randomly based on the key, or as the key modulo `folds` when `shuffle` is False.
    """

    folds: int = 5
    shuffle: bool = True
    seed: int = DEFAULT_SEED

    def _fold(self) -> Column:
        return (
            random_int(self.folds, "encoding", KEY, seed=self.seed)
            if self.shuffle
            else pmod(KEY, self.folds)
        )

    def _prepare(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_fold", self._fold())

    def _statistics(self) -> Column:
        label_exprs = (
            f"IF(_fold = {held_out_fold}, NULL, {LABEL})"
            for held_out_fold in range(-1, self.folds)
        )
        agg_exprs = (
            f"struct(count({y}) AS n, avg({y}) AS mean, var_pop({y}) AS variance)"
            for y in label_exprs
        )
        return expr(f"array({', '.join(agg_exprs)})")

    def _codes(
        self, stats: Column, global_stats: list[Row] | None
    ) -> tuple[list[Column], list[float | None]]:
        all_prior_stats = global_stats or [Row(mean=None, variance=None)] * (
            self.folds + 1
        )
        priors = [prior_stats.mean for prior_stats in all_prior_stats]
        codes = []
        for code_index, prior_stats in enumerate(all_prior_stats):
            level_stats = stats[code_index]
            prior = lit(prior_stats.mean).cast("double")
            scaled_variance = level_stats["n"] * lit(prior_stats.variance)
            weight = ratio_or_zero(
                scaled_variance, scaled_variance + level_stats["variance"]
            )
            codes.append(
                coalesce(weight * level_stats["mean"] + (1 - weight) * prior, prior)
            )
        return codes, priors

    def training_rows(self, model: CategoryEncoderModel, df: DataFrame) -> DataFrame:
        """Encode labelled rows out-of-fold, and unlabelled rows using the full training set."""
        return model.encode(
            df, when(col(LABEL).isNotNull(), self._fold() + 1).otherwise(0)
        )


@stage
class WeightOfEvidenceEncoder(_BaseTargetEncoder):
    """Encodes each level as the log ratio of its regularized proportions in the positive and negative classes."""

    regularization: float = 1.0

    def _statistics(self) -> Column:
        return struct(
            count_if(col(LABEL) == 1).alias("ones"),
            count_if(col(LABEL) == 0).alias("zeros"),
        )

    def _codes(
        self, stats: Column, global_stats: Row | None
    ) -> tuple[list[Column], list[float | None]]:
        num_positive, num_negative = global_stats or (0, 0)
        pseudocount = self.regularization
        woe = log((stats["ones"] + pseudocount) / (stats["zeros"] + pseudocount))
        woe -= math.log(
            (num_positive + 2 * pseudocount) / (num_negative + 2 * pseudocount)
        )
        return [when(stats["ones"] + stats["zeros"] > 1, woe).otherwise(0.0)], [0.0]


def _index_levels(
    df: DataFrame, columns: Sequence[str], order_by: str
) -> tuple[DataFrame, list[int], np.ndarray]:
    """Return each column's non-null levels with a zero-based `number`, plus per-column byte sizes and level counts."""
    levels_df = _melt_levels(df, columns, [KEY]).filter(col("level").isNotNull())
    first_seen_df = levels_df.groupBy("position", "level").agg(
        F.min(KEY).alias("appearance")
    )
    table = number_rows(first_seen_df, ["position", order_by]).drop("appearance")
    sizes, raw_counts = _summarize_per_column(table, len(columns), F.count("*"))
    counts = np.array([count or 0 for count in raw_counts], dtype=int)
    offset = constant_vector(np.cumsum(counts) - counts + 1)[col("position")]
    return (
        table.select("position", "level", (col("place") - offset).alias("number")),
        sizes,
        counts,
    )


@stage
class OrdinalEncoder(Learner):
    """Indexes levels from 0, sorted by value or by first appearance in key order. Null and unseen levels map to -1."""

    columns: Sequence[str] | None = None
    by_appearance: bool = False

    def _fit(self, df: DataFrame) -> CategoryEncoderModel:
        columns = text_columns(df) if self.columns is None else list(self.columns)
        table, sizes, _ = _index_levels(
            df, columns, "appearance" if self.by_appearance else "level"
        )
        return CategoryEncoderModel(
            columns,
            table.selectExpr("position", "level", "array(number) AS codes"),
            sizes,
            [-1.0],
        )


@stage
class OneHotModel(Step):
    """Replaces the input columns with `active`, the sorted nonzero indices of a one-hot encoding of size `width`."""

    codes: CategoryEncoderModel
    width: int

    costly = True

    def _transform(self, df: DataFrame) -> DataFrame:
        columns_sql = ", ".join(map(quoted, self.codes.columns))
        active_indices = expr(
            f"array_compact(CAST(array({columns_sql}) AS array<int>))"
        )
        return (
            self.codes.transform(df)
            .withColumn(ACTIVE, active_indices)
            .drop(*self.codes.columns)
        )

    def legend(self) -> DataFrame:
        """Return the mapping from each `indicator` index to its `feature` and `level`."""
        feature = name_at(self.codes.columns, col("position")).alias("feature")
        return self.codes.table.select(
            col("codes")[0].cast("int").alias("indicator"), feature, "level"
        )


@stage
class OneHotEncoder(Learner):
    """Creates one indicator per training level, ordered by column and level. Null and unseen levels are all zeros.

    With `drop_binary`, the first level is dropped from columns that have exactly two levels.
    """

    columns: Sequence[str] | None = None
    drop_binary: bool = True

    def _fit(self, df: DataFrame) -> OneHotModel:
        columns = text_columns(df) if self.columns is None else list(self.columns)
        table, sizes, counts = _index_levels(df, columns, "level")
        drop_first = (counts == 2) & self.drop_binary
        widths = counts - drop_first
        num_dropped, offset = (
            constant_vector(v)[col("position")]
            for v in (drop_first, np.cumsum(widths) - widths)
        )
        indicator = array(offset + col("number") - num_dropped).alias("codes")
        codes_df = table.filter(col("number") >= num_dropped).select(
            "position", "level", indicator
        )
        return OneHotModel(
            CategoryEncoderModel(columns, codes_df, sizes, [None]), int(widths.sum())
        )
