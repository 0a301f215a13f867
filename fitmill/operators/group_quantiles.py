"""Exact per-group quantiles, for anything from single-row groups to heavily skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.operators.group_sizes import split_by_group_size
from fitmill.operators.lookup import join_on_keys
from fitmill.operators.running_totals import running_totals


def quantiles_by_group(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
    *aggregates: Column,
) -> DataFrame:
    """Return one row per group with ``keys``, n_rows, any ``aggregates`` and a quantile per named probability.

    Quantiles are interpolated linearly at position ``p * (n - 1)``. Null values are ignored, and a
    null key forms its own group. Small groups are sorted within a single task; large groups are
    ranked across partitions and never collected into one task.
    """
    values = df.filter(F.col(column).isNotNull()).select(
        *keys, F.col(column).cast("double")
    )
    groups = split_by_group_size(values, keys, *aggregates)
    quantiles = _small_group_quantiles(groups.small_rows, keys, column, probabilities)
    if groups.n_large_rows:
        quantiles = quantiles.unionByName(
            _large_group_quantiles(groups.large_rows, keys, column, probabilities)
        )
    return join_on_keys(groups.summary, quantiles, keys, "inner")


def _small_group_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    def value_at(position: Column) -> Column:
        return F.get("_sorted", position.cast("int"))

    sorted_df = values.groupBy(*keys).agg(
        F.sort_array(F.collect_list(column)).alias("_sorted")
    )
    last_index = F.size("_sorted") - 1
    return sorted_df.select(
        *keys,
        *(
            _interpolate(value_at, p * last_index).alias(name)
            for name, p in probabilities.items()
        ),
    )


def _large_group_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute quantiles from cumulative counts, using the distinct value at each target position and its successor."""

    def value_at(position: Column) -> Column:
        return F.when(position < F.col("n_upto"), F.col(column)).otherwise(
            F.col("next_value")
        )

    def quantile(probability: float) -> Column:
        position = probability * (F.col("n_total") - 1)
        contains_position = (F.col("n_upto") - F.col("n") <= position) & (
            position < F.col("n_upto")
        )
        return F.max(F.when(contains_position, _interpolate(value_at, position)))

    ranked = running_totals(values, keys, column, {"n": F.lit(1)})
    return ranked.groupBy(*keys).agg(
        *(quantile(p).alias(name) for name, p in probabilities.items())
    )


def _interpolate(value_at: Callable[[Column], Column], position: Column) -> Column:
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * (position % 1)
