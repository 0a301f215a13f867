"""Cumulative sums over an ordered column, without sorting an entire group in a single task.

A window partitioned only by the group keys would send each group to a single task. Instead, a sparse
sample provides boundaries that split every large group into range buckets. Window functions run within
each bucket, and a small table of bucket totals supplies the offsets between buckets. The sample
affects only the partitioning, never the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fitmill.functions.columns import constant_array, quoted
from fitmill.functions.windows import build_window_specs
from fitmill.operators.lookup import join_on_keys
from fitmill.runtime import cached

ROWS_PER_SLICE = 65_536
SAMPLES_PER_SLICE = 4
MAX_CUTS = 65_536


def running_totals(
    df: DataFrame, keys: Sequence[str], order: str, measures: Mapping[str, Column]
) -> DataFrame:
    """Sum measures by group and distinct value of the numeric column ``order``, and compute running totals.

    The result has ``keys``, ``order`` and ``next_value``, the group's next higher value. Each measure
    ``m`` produces three columns: ``m`` (the sum at this value), ``m_upto`` (the inclusive cumulative sum)
    and ``m_total`` (the group total). Rows with a null ``order`` are dropped; null is a valid group key.
    Equal values are pre-aggregated before the first shuffle, so a skewed value reduces to a single row.
    """
    df = df.filter(F.col(order).isNotNull())
    # A global sort key that works for any key types and keeps each group contiguous.
    sort_key = {
        "_group": F.xxhash64(F.lit(0), *keys),
        "_value": F.col(order).cast("double"),
    }
    boundaries = _sample_range_boundaries(df, sort_key)
    agg_df = df.groupBy(*keys, order).agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    agg_df = _with_range_bucket(agg_df.withColumns(sort_key), boundaries)

    # _run is redundant with the other keys, but as a leading long it resolves most sort comparisons.
    bucket_windows = build_window_specs(["_run", "_slice", *keys], order)
    totals_df = agg_df.drop("_is_cut").select(
        "*",
        F.lead(order).over(bucket_windows.ordered).alias("next_value"),
        *(
            F.sum(name).over(bucket_windows.so_far).alias(f"{name}_upto")
            for name in measures
        ),
        *(
            F.sum(name).over(bucket_windows.whole).alias(f"{name}_total")
            for name in measures
        ),
    )
    if boundaries:
        totals_df = _add_bucket_offsets(
            totals_df, agg_df.filter("_is_cut"), keys, order, list(measures)
        )
    return totals_df.drop("_run", "_slice")


def _sample_range_boundaries(
    df: DataFrame, sort_key: Mapping[str, Column]
) -> list[dict]:
    """Return ascending boundaries about ``ROWS_PER_SLICE`` rows apart, or further to stay within ``MAX_CUTS``."""
    sample_df = df.sample(
        min(1.0, SAMPLES_PER_SLICE / ROWS_PER_SLICE), seed=0
    ).withColumns(dict(sort_key))
    samples = collect_sample(
        sample_df.filter(~F.isnan("_value")).select(*sort_key),
        MAX_CUTS * SAMPLES_PER_SLICE,
    )
    return [
        row.asDict()
        for row in dict.fromkeys(sorted(samples)[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE])
    ][:MAX_CUTS]


def collect_sample(df: DataFrame, sample_size: int) -> list[Row]:
    """Collect all rows, or about ``sample_size`` if there are more. Only sampled rows are sent to the driver."""
    with cached(df):
        n_rows = df.count()
        return (
            df.sample(min(1.0, sample_size / n_rows), seed=1).collect()
            if n_rows
            else []
        )


def _with_range_bucket(df: DataFrame, boundaries: list[dict]) -> DataFrame:
    """Add ``_slice``, the number of boundaries below the row, using a binary search with one projection per step.

    Also adds ``_run``, a hash of the group and bucket, and ``_is_cut``, which flags groups containing a boundary.
    """
    group = F.col("_group")
    value = F.col("_value")
    bucket = F.col("_slice")
    df = df.withColumn("_slice", F.lit(0))
    for power in reversed(range(len(boundaries).bit_length())):
        pivots = constant_array(
            boundaries[2**power - 1 :: 2 ** (power + 1)],
            "struct<_group: bigint, _value: double>",
        )
        pivot = F.get(pivots, bucket)
        is_below = (pivot["_group"] < group) | (
            (pivot["_group"] == group) & (pivot["_value"] < value)
        )
        df = df.withColumn("_slice", 2 * bucket + F.when(is_below, 1).otherwise(0))
    # The generator acts as an optimization barrier. Without it, Catalyst would inline the projections into
    # one another, which takes exponential space, and prune columns differently for the two downstream
    # consumers, which would prevent shuffle reuse.
    split_groups_sql = (
        ", ".join(sorted({f"{boundary['_group']}L" for boundary in boundaries}))
        or "null"
    )
    passthrough_sql = ", ".join(
        quoted(name) for name in df.columns if name not in ("_group", "_value")
    )
    derived_sql = f"_group ^ _slice AS _run, _group IN ({split_groups_sql}) AS _is_cut"
    return df.selectExpr(f"inline(array(struct({passthrough_sql}, {derived_sql})))")


def _add_bucket_offsets(
    totals_df: DataFrame,
    split_groups_df: DataFrame,
    keys: Sequence[str],
    order: str,
    measure_names: Sequence[str],
) -> DataFrame:
    """Convert per-bucket sums to per-group sums for groups that span multiple buckets."""
    bucket_totals_df = split_groups_df.groupBy(*keys, "_slice").agg(
        F.min(order).alias("_lowest"),
        *(F.sum(name).alias(name) for name in measure_names),
    )
    group_windows = build_window_specs(keys, "_slice")
    offsets_df = bucket_totals_df.select(
        "_slice",
        *keys,
        F.lead("_lowest").over(group_windows.ordered).alias("_next_lowest"),
        *(
            F.sum(name).over(group_windows.earlier).alias(f"_{name}_earlier")
            for name in measure_names
        ),
        *(
            F.sum(name).over(group_windows.whole).alias(f"_{name}_whole")
            for name in measure_names
        ),
    )
    adjusted_cols = {"next_value": F.coalesce("next_value", "_next_lowest")}
    for name in measure_names:
        adjusted_cols[f"{name}_upto"] = F.col(f"{name}_upto") + F.coalesce(
            f"_{name}_earlier", F.lit(0)
        )
        adjusted_cols[f"{name}_total"] = F.coalesce(f"_{name}_whole", f"{name}_total")
    # Safe to broadcast: each boundary borders two buckets, so there are at most 2 * MAX_CUTS offset rows.
    joined_df = join_on_keys(
        totals_df, F.broadcast(offsets_df), ["_slice", *keys], "left"
    )
    return joined_df.withColumns(adjusted_cols).select(*totals_df.columns)
