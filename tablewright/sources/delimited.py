"""Lossless reading and writing of delimited text files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tablewright.functions.text import quoted

# Values treated as null when inferring a schema.
MISSING_MARKERS = ("", "NA", "NaN", "null")

# Column types from narrowest to widest.
INFERRED_TYPES = ("int", "bigint", "double", "string")

# Quotes are doubled rather than backslash-escaped, and whitespace is preserved. An explicit line separator
# stops the parser from normalizing line breaks in quoted fields; pass lineSep=None to auto-detect it.
_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_delimited(df: DataFrame, path: str, **options: object) -> None:
    """Write files with a header to a new directory. Accepts Spark CSV options such as `sep` and `compression`."""
    df.write.csv(path, **{**_DIALECT, **options})


def read_delimited(
    spark: SparkSession, path: str, schema: str | None = None, **options: object
) -> DataFrame:
    """Read plain or compressed delimited files, failing on a header/schema mismatch or a malformed record.

    Without a schema, all columns are strings. Multiline parsing makes files unsplittable (one task each); pass
    `multiLine=False` to split large uncompressed files that have no quoted line breaks.
    """
    strict_options = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}
    return spark.read.csv(
        path, schema=schema, **{**_DIALECT, **strict_options, **options}
    )


def _narrowest_type_index(value: Column) -> Column:
    """Return the `INFERRED_TYPES` index of the narrowest type for a value. Codes with leading zeros stay strings."""
    is_integer = value.rlike(r"\A(0|-?[1-9][0-9]*)\z")
    is_decimal = value.rlike(
        r"\A-?((0|[1-9][0-9]*)(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\z"
    )
    integer_type_idx = (
        when(value.try_cast("int").isNotNull(), 0)
        .when(value.try_cast("bigint").isNotNull(), 1)
        .otherwise(3)
    )
    return (
        when(is_integer, integer_type_idx)
        .when(is_decimal, 2)
        .when(value.isNotNull(), 3)
    )


def read_inferring_types(
    spark: SparkSession,
    path: str,
    at_least: Mapping[str, str] | None = None,
    **options: object,
) -> DataFrame:
    """Read delimited files and infer the schema, using the narrowest type that fits all values in each column.

    `at_least` maps columns to a minimum type, for example to read a key as bigint even while its values fit
    in an int. All-null columns without a minimum type default to string.
    """
    raw_df = nullify_missing_markers(
        read_delimited(spark, path, **options), MISSING_MARKERS
    )
    inferred_indices = raw_df.agg(
        *[F.max(_narrowest_type_index(col(quoted(name)))) for name in raw_df.columns]
    ).first()
    min_indices = {
        name: INFERRED_TYPES.index(dtype) for name, dtype in (at_least or {}).items()
    }
    typed_columns = []
    for name, inferred_idx in zip(raw_df.columns, inferred_indices):
        type_idx = max(
            (idx for idx in (inferred_idx, min_indices.get(name)) if idx is not None),
            default=-1,
        )
        typed_columns.append(
            col(quoted(name)).cast(INFERRED_TYPES[type_idx]).alias(name)
        )
    return raw_df.select(*typed_columns)


def nullify_missing_markers(df: DataFrame, markers: Sequence[str]) -> DataFrame:
    """Replace values that exactly match one of `markers` with null."""
    columns = {name: col(quoted(name)) for name in df.columns}
    return df.select(
        *[
            when(~column.isin(*markers), column).alias(name)
            for name, column in columns.items()
        ]
    )
