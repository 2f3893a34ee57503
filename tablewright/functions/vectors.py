"""Feature vectors as `array<double>` columns, with conversion to and from NumPy.

Model input DataFrames use three fixed columns: a unique bigint `KEY`, a double `LABEL` and the `FEATURES`
array. Fitted models add `PREDICTION`, and classifiers also add the `PROBABILITY` of class 1.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    concat_ws,
    expr,
    lit,
    posexplode_outer,
    size,
    try_divide,
    xxhash64,
)

from tablewright.functions.text import quoted
from tablewright.runtime import freeze_worker_gc

KEY = "row_key"
LABEL = "label"
FEATURES = "features"
PREDICTION = "prediction"
PROBABILITY = "probability"


def to_vector(columns: Sequence[str]) -> Column:
    """Assemble the named columns into an array of doubles."""
    return expr(
        f"CAST(array({', '.join(f'double({quoted(name)})' for name in columns)}) AS array<double>)"
    )


def constant_vector(values: Iterable[float]) -> Column:
    """Build a literal array of doubles, converting NaN to null.

    The values enter the plan as one string that is constant-folded, so the analyzer avoids a node per value.
    """
    items = ",".join(
        "null" if np.isnan(value) else repr(float(value)) for value in values
    )
    return expr(
        f"try_cast(split('{items}', ',') AS array<double>)"
        if items
        else "CAST(array() AS array<double>)"
    )


def vector_hash(*extra_cols: Column) -> Column:
    """Return a 128-bit hash of the features and any extra columns, for use as a join or grouping key."""
    return concat_ws(
        ":", *[F.hex(xxhash64(lit(salt), FEATURES, *extra_cols)) for salt in range(2)]
    )


def vector_sum(vector: Column) -> Column:
    """Return the sum of an array's elements."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def vector_mean(vector: Column) -> Column:
    """Return the mean of an array's elements, or null if the array is empty."""
    return try_divide(vector_sum(vector), size(vector))


def vector_width(df: DataFrame) -> int:
    """Return the number of features in the first row, or 0 if the DataFrame is empty."""
    first_row = df.select(size(FEATURES)).first()
    return first_row[0] if first_row else 0


def explode_features(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode the features into one row per element, with `keep_cols`, `position` and `value`."""
    # posexplode_outer stops Catalyst from inferring a non-empty filter that would recompute the vector.
    exploded_df = df.select(
        *keep_cols, posexplode_outer(FEATURES).alias("position", "value")
    )
    return exploded_df.where(col("position").isNotNull())


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a (rows, width) matrix; null becomes NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one array per row; NaN becomes null."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def map_vectors(
    function: Callable[[np.ndarray], np.ndarray], return_type: str
) -> Column:
    """Apply `function` to the feature matrix of each batch. It must return one scalar or vector per row."""

    def apply(vectors: pa.Array) -> pa.Array:
        freeze_worker_gc()
        result = function(to_matrix(vectors))
        return from_matrix(result) if result.ndim == 2 else pa.array(result)

    return arrow_udf(apply, return_type)(FEATURES)
