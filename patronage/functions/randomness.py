"""Deterministic pseudo-random values derived by hashing a row key.

Unlike ``rand()``, results do not depend on row order or partitioning and stay the same when a task
is retried after executor loss. ``salt`` gives each use case its own random stream.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_bits(key: Column | str, seed: int, salt: str) -> Column:
    """Return 64 pseudo-random bits."""
    return F.xxhash64(F.lit(f"{seed} {salt}"), key)


def uniform(key: Column | str, seed: int, salt: str) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(random_bits(key, seed, salt), 11) / 2.0**53


def random_int(max_value: int, key: Column | str, seed: int, salt: str) -> Column:
    """Return a pseudo-random integer from 1 to ``max_value``, inclusive."""
    return F.pmod(random_bits(key, seed, salt), F.lit(max_value)) + 1
