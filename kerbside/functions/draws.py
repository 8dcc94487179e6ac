"""Deterministic pseudorandom values, generated by hashing a seed and a row's key.

Unlike `rand`, the results are independent of row order, partitioning and task retries.
Use a different `salt` to get independent values for the same key.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 1


def ticket(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniformly distributed 64-bit hash of the keys, usable as a random sort key."""
    return F.xxhash64(F.lit(salt), F.lit(seed).cast("bigint"), *keys)


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniformly distributed double in (0, 1]."""
    return (F.shiftrightunsigned(ticket(seed, salt, *keys), 11) + 1) / float(2**53)


def random_int(
    upper_bound: Column, seed: int, salt: str, *keys: Column | str
) -> Column:
    """Return a uniformly distributed integer in [0, `upper_bound`)."""
    return F.pmod(ticket(seed, salt, *keys), upper_bound)
