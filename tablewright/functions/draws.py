"""Deterministic random values derived from a hash of the row key.

A value depends only on the seed, the salt and the key, so it is stable across partitionings and
task retries. Different salts give independent values.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, log1p, pmod, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42
# The multipliers of the SplitMix64 generator.
FIRST_MIX = np.uint64(0xBF58476D1CE4E5B9)
SECOND_MIX = np.uint64(0x94D049BB133111EB)


def random_bits(salt: str, *keys: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniform 64-bit integer. Distinct values of a single bigint key never collide."""
    return xxhash64(lit(f"{salt}/{seed}"), *keys)


def random_uniform(salt: str, *keys: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniform double in [0, 1)."""
    return shiftrightunsigned(random_bits(salt, *keys, seed=seed), 11) / float(2**53)


def random_exponential(
    salt: str, *keys: Column | str, seed: int = DEFAULT_SEED
) -> Column:
    """Return an exponentially distributed value with mean 1."""
    return -log1p(-random_uniform(salt, *keys, seed=seed))


def random_int(
    upper_bound: Column | int, salt: str, *keys: Column | str, seed: int = DEFAULT_SEED
) -> Column:
    """Return a uniform integer in [0, `upper_bound`)."""
    return pmod(random_bits(salt, *keys, seed=seed), lit(upper_bound)).cast("int")


def fingerprint(value: Column | str) -> Column:
    """Encode a categorical value as a 52-bit hash stored in a double, for equality comparisons only."""
    return shiftrightunsigned(xxhash64(value), 12).cast("double")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection with full avalanche, for random values inside a task."""
    values = (values ^ (values >> np.uint64(30))) * FIRST_MIX
    values ^= values >> np.uint64(27)
    values *= SECOND_MIX
    values ^= values >> np.uint64(31)
    return values
