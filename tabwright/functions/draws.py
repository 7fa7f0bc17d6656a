"""Deterministic pseudo-random values generated by hashing a row's key.

Unlike ``rand()``, hashing gives a row the same value regardless of partitioning or task
retries. The ``salt`` keeps values generated for different uses independent of each other.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def random_long(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)


def random_uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    return F.shiftrightunsigned(random_long(seed, salt, *keys), 11) / float(1 << 53)


def random_int_below(
    upper_bound: Column, seed: int, salt: str, *keys: Column | str
) -> Column:
    """Return a uniformly distributed integer in ``[0, upper_bound)``."""
    return F.pmod(random_long(seed, salt, *keys), upper_bound)
