"""Reproducible splits, samples and folds of exact size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright

from tablewright.functions.draws import DEFAULT_SEED, random_int, random_bits
from tablewright.functions.numeric import count_true
from tablewright.operators.ordering import number_rows

FOLD = "fold"

_MAX_SORT_ROWS = 50_000
_BITS_PER_PASS = 12


def _nth_smallest(hashes: DataFrame, n: int, count: int) -> int:
    """Return the n-th smallest of `count` uniform 64-bit integers in `bits`, using radix selection."""
    bits, shift = col("bits"), 64
    while count > _MAX_SORT_ROWS and shift > _BITS_PER_PASS:
        shift -= _BITS_PER_PASS
        bucket = shiftright(bits, shift)
        for bucket_id, count in sorted(hashes.groupBy(bucket).count().collect()):
            if n <= count:
                hashes = hashes.filter(bucket == bucket_id)
                break
            n -= count
    return hashes.orderBy(bits).limit(n).agg(F.max(bits)).first()[0]


def exact_sample_condition(
    df: DataFrame,
    key: str,
    sample_size: int,
    n_rows: int,
    salt: str,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Return a filter condition that randomly selects exactly `sample_size` of the `n_rows` rows in `df`.

    Selects the rows with the smallest hashes of the unique key. Finding the cut-off reads only the key
    column, and applying it is a filter, so the table is never sorted or shuffled.
    """
    if sample_size <= 0 or sample_size >= n_rows:
        return lit(sample_size > 0)
    key_hash = random_bits(salt, key, seed=seed)
    return key_hash <= _nth_smallest(
        df.select(key_hash.alias("bits")), sample_size, n_rows
    )


def bottom_k_sample(
    df: DataFrame, priority: Column, sample_size: int, n_rows: int
) -> DataFrame:
    """Return the `sample_size` rows with the lowest `priority`, an exponential variate with mean at most 1.

    Intended for small samples. A pre-filter keeps only a few times that many rows, so the final sort stays
    small regardless of the number of partitions.
    """
    fraction = (2 * sample_size + 100) / max(n_rows, 1)
    candidates = df.filter(priority < -math.log1p(-fraction)) if fraction < 1 else df
    return candidates.orderBy(priority).limit(sample_size)


def modulo_holdout(key: str, n: int) -> Column:
    """Return a holdout condition matching keys divisible by n, so assignments are stable as the table grows."""
    return pmod(col(key), lit(n)) == 0


def random_folds(
    df: DataFrame, key: str, n_folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each row an independent random `fold`. Needs no shuffle, but fold sizes are equal only on average."""
    return df.withColumn(FOLD, random_int(n_folds, "folds", key, seed=seed))


def stratified_folds(
    df: DataFrame, key: str, label: str, n_folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign `fold` round-robin, with rows ordered by class and randomly within each class.

    Fold sizes differ by at most one, within every class and overall.
    """
    numbered = number_rows(df, [label, random_bits("folds", key, seed=seed)], FOLD)
    return numbered.withColumn(FOLD, ((col(FOLD) - 1) % n_folds).cast("int"))


def contiguous_folds(df: DataFrame, key: str, n_folds: int = 5) -> DataFrame:
    """Assign `fold` by splitting rows into contiguous key ranges. The remainder goes to the first folds."""
    fold_size, remainder = divmod(df.count(), n_folds)
    past_boundary_flags = (
        col(FOLD) > fold_size * fold + min(remainder, fold)
        for fold in range(1, n_folds)
    )
    return number_rows(df, [key], FOLD).withColumn(
        FOLD, count_true(past_boundary_flags)
    )
