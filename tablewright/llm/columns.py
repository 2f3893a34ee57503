"""Column expressions for document text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    regexp_extract_all,
    struct,
)


def text_or_empty(name: str = "text") -> Column:
    """Replace nulls with empty strings, preserving the column name."""
    return coalesce(col(name), lit("")).alias(name)


def extract_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract a capture group from each non-overlapping regex match, from left to right."""
    return regexp_extract_all(text, lit(pattern), group)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that Spark must evaluate once per row.

    The optimizer inlines an ordinary column's expression into the filters and lambdas that use it, which could
    rerun tokenization for every token. It does not inline the output of a generator.
    """
    return df.select(
        "*",
        inline(
            array(struct(*[column.alias(name) for name, column in columns.items()]))
        ),
    )


def restore_row_columns(
    df: DataFrame, original_df: DataFrame, results: Mapping[str, Column]
) -> DataFrame:
    """Unpack the original columns from the `row` struct and add `results`, replacing columns of the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name) for name in original_df.columns
    }
    return df.select(
        *(
            columns | {name: result.alias(name) for name, result in results.items()}
        ).values()
    )
