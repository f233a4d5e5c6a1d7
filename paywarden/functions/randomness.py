"""Deterministic pseudorandom values derived from a seed and a row's key, independent of partitioning.

Unlike ``rand``, these values are stable across repartitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def seeded_hash(salt: str, seed: int, *keys: Column | str) -> Column:
    """Return a uniformly distributed 64-bit hash. Different salts give independent values.

    The hash is one-to-one on a single 64-bit key, so rows with different ids never collide.
    """
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def uniform(salt: str, seed: int, *keys: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return shiftrightunsigned(seeded_hash(salt, seed, *keys), 11) / float(2**53)
