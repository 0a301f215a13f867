"""Join lookup tables to a large table whose join keys may be heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitmill.functions.columns import quoted

MAX_BROADCAST_ROWS = 500_000


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a narrow lookup table with one row per key, using null-safe equality.

    A lookup with at most ``MAX_BROADCAST_ROWS`` rows is broadcast to avoid shuffling the large side.
    A larger one uses a sort-merge join, where adaptive query execution splits skewed partitions.
    """
    head = lookup.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > MAX_BROADCAST_ROWS:
        return join_on_keys(rows, lookup.hint("merge"), on, how)
    return join_on_keys(
        rows,
        F.broadcast(rows.sparkSession.createDataFrame(head, lookup.schema)),
        on,
        how,
    )


def join_on_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping one copy of each key column.

    Spark probes a broadcast table several times faster with a single long key than with a composite
    or null-safe key. Rows are therefore joined on a hash of their keys, and the keys themselves are
    compared in a form that Spark doesn't add to the join key.
    """
    aliases = {key: f"_right_{key}" for key in on}
    types = dict(left.dtypes)
    left_keys = ", ".join(map(quoted, on))
    right_keys = ", ".join(
        f"CAST({quoted(alias)} AS {types[key]})" for key, alias in aliases.items()
    )
    keys_equal = f"struct({left_keys}) <= struct({right_keys}) AND struct({left_keys}) >= struct({right_keys})"
    condition = F.expr(
        f"xxhash64({left_keys}) = xxhash64({right_keys}) AND {keys_equal}"
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
