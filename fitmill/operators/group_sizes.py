"""Separate groups that fit in a single task from large groups that must stay distributed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.operators.lookup import join_lookup
from fitmill.runtime import materialize

MAX_ROWS_IN_ONE_TASK = 65_536


@dataclass(frozen=True)
class GroupSizeSplit:
    """Rows split by whether their group size exceeds ``MAX_ROWS_IN_ONE_TASK``.

    ``summary`` has one row per group, and ``large_summary`` is the subset for the large groups.
    """

    summary: DataFrame
    large_summary: DataFrame
    small_rows: DataFrame
    large_rows: DataFrame
    n_large_rows: int


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> GroupSizeSplit:
    """Split rows by exact group size. One pass builds the summary of ``keys``, n_rows and any ``aggregates``."""
    summary = materialize(
        df.groupBy(*keys).agg(F.count("*").alias("n_rows"), *aggregates), "groups"
    )
    large_groups = summary.filter(F.col("n_rows") > MAX_ROWS_IN_ONE_TASK)
    n_large_rows = large_groups.agg(F.sum("n_rows")).first()[0]
    if not n_large_rows:
        return GroupSizeSplit(summary, large_groups, df, df.filter(F.lit(False)), 0)
    small_rows, large_rows = (
        join_lookup(df, large_groups.select(*keys), keys, how)
        for how in ("left_anti", "left_semi")
    )
    return GroupSizeSplit(summary, large_groups, small_rows, large_rows, n_large_rows)
