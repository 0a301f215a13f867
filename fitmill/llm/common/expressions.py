"""Column expressions for text and keys, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def coalesce_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return F.regexp_extract_all(coalesce_to_empty(text), F.lit(WORD), 0)


def hash_uniform(salt: str, *keys: Column | str) -> Column:
    """Hash the salt and keys to a uniform value in [0, 1), independent of row order and partitioning."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(salt), *keys), 11) / 2.0**53
