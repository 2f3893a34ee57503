"""Column selection, validation and reshaping."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, count, expr, lit, posexplode, split
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from tablewright.functions.text import quoted
from tablewright.functions.vectors import FEATURES, KEY, LABEL, PREDICTION, to_vector


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def text_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, StringType) and f.name not in exclude
    ]


def columns_between(
    df: DataFrame, first: str, last: str, exclude: Iterable[str] = ()
) -> list[str]:
    """Return the column names from `first` to `last` inclusive, in schema order."""
    names = df.columns
    return [
        name
        for name in names[names.index(first) : names.index(last) + 1]
        if name not in exclude
    ]


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise `ValueError` if any of the named columns is missing."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise ValueError(f"the input lacks the columns {missing}")


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null, so that aggregates skip them like any missing value."""
    projection = []
    for field in df.schema:
        name = quoted(field.name)
        is_float = isinstance(field.dataType, (DoubleType, FloatType))
        projection.append(
            f"IF(abs({name}) < double('inf'), {name}, NULL) AS {name}"
            if is_float
            else name
        )
    return df.selectExpr(*projection)


def count_missing(columns: Sequence[str]) -> Column:
    """Count the nulls in each row across the given columns."""
    null_flags = ", ".join(f"{quoted(name)} IS NULL" for name in columns)
    return expr(
        f"size(array_remove(CAST(array({null_flags}) AS array<boolean>), false))"
    )


def name_at(names: Sequence[str], position: Column) -> Column:
    """Return the name at a zero-based position."""
    return split(lit("\0".join(names)), "\0")[position]


def melt(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str] = (),
    as_type: str = "double",
) -> DataFrame:
    """Unpivot `columns` into rows of `id_cols`, `position`, `value` and the `feature` name, preserving nulls."""
    cast_exprs = ", ".join(f"CAST({quoted(name)} AS {as_type})" for name in columns)
    exploded = posexplode(expr(f"CAST(array({cast_exprs}) AS array<{as_type}>)")).alias(
        "position", "value"
    )
    return df.select(*id_cols, exploded).withColumn(
        "feature", name_at(columns, col("position"))
    )


def pivot_table(
    df: DataFrame,
    by: Sequence[str],
    pivot_col: Column,
    pivot_values: Sequence[str],
    agg_expr: Column,
) -> DataFrame:
    """Pivot on `pivot_col` to one row per group and one column per pivot value, holding `agg_expr` or null.

    Explicit pivot values fix the schema and avoid the scan Spark would need to find them.
    """
    return (
        df.withColumn("_heading", pivot_col)
        .groupBy(*by)
        .pivot("_heading", list(pivot_values))
        .agg(agg_expr)
    )


def crosstab(
    df: DataFrame, group_col: str, pivot_col: str, values: Sequence
) -> DataFrame:
    """Return counts with one row per `group_col` value and one `<pivot_col>_<value>` column per listed value."""
    pivot_values = [f"{pivot_col}_{value}" for value in values]
    pivot_expr = concat(lit(f"{pivot_col}_"), col(pivot_col).cast("string"))
    return pivot_table(df, [group_col], pivot_expr, pivot_values, count(lit(1))).fillna(
        0, pivot_values
    )


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_by_name(dfs[:middle]).unionByName(union_by_name(dfs[middle:]))


def to_examples(
    df: DataFrame, key: str, columns: Sequence[str], label: Column | str | None = None
) -> DataFrame:
    """Project to the pipeline input schema: key, optional label and feature columns."""
    label_cols = (
        []
        if label is None
        else [
            (col(label) if isinstance(label, str) else label)
            .cast("double")
            .alias(LABEL)
        ]
    )
    return df.select(col(key).alias(KEY), *label_cols, *map(quoted, columns))


def filter_labelled(df: DataFrame) -> DataFrame:
    """Keep the examples with a non-null label."""
    return df.filter(col(LABEL).isNotNull())


def select_predictions(
    scored_df: DataFrame, key: str, as_type: str = "int", *extra_cols: Column | str
) -> DataFrame:
    """Select the key under its original name, `actual`, any extra columns and `predicted` from scored examples."""
    actual = col(LABEL).cast(as_type)
    predicted = col(PREDICTION).cast(as_type)
    return scored_df.select(
        col(KEY).alias(key),
        actual.alias("actual"),
        *extra_cols,
        predicted.alias("predicted"),
    )


def union_with_source(
    dfs: Mapping[str, DataFrame], source_col: str = "model"
) -> DataFrame:
    """Union the named DataFrames, prepending a column that identifies each row's source."""
    return union_by_name(
        [df.select(lit(name).alias(source_col), "*") for name, df in dfs.items()]
    )


def union_model_predictions(
    scored_by_model: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Union the `select_predictions` output of several named classifiers."""
    return union_with_source(
        {name: select_predictions(df, key) for name, df in scored_by_model.items()}
    )


def points(
    df: DataFrame, key: str, columns: Sequence[str], label: Column | str | None = None
) -> DataFrame:
    """Return the key, optional label and feature vector of each row with no missing values in the numeric `columns`."""
    complete_df = to_examples(df, key, columns, label).dropna(
        subset=[quoted(name) for name in columns]
    )
    return complete_df.withColumn(FEATURES, to_vector(columns)).drop(*columns)
