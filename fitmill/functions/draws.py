"""Deterministic pseudorandom values derived from a row's key.

Spark's built-in samplers depend on partitioning, so a rerun or task retry can produce a different
sample. Hashing the key makes the result reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_BITS = 53


def keyed_hash(key: str, seed: int, salt: str) -> Column:
    """Return a pseudorandom 64-bit integer per key. Different salts give independent values for the same seed."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), key)


def keyed_uniform(key: str, seed: int, salt: str) -> Column:
    """Return a uniform pseudorandom value in [0, 1) per key."""
    return F.shiftrightunsigned(keyed_hash(key, seed, salt), 64 - _DOUBLE_BITS) / float(
        2**_DOUBLE_BITS
    )
