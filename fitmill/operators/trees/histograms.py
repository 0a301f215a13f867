"""Shared helpers for split search: label histograms per node and feature, gains, and best-split selection.

A split's *gain* is its reduction in the sum of squared errors. Maximizing the gain minimizes the
row-weighted variance of the two children, and needs only the count and label sum of each child.
The best split is selected per group of candidates, usually one group per node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitmill.functions.windows import build_window_specs

# Floating-point sums depend on summation order, and rounding error must not decide between equal splits.
# Two gains tie if they differ by at most this times the node's row count, label range and largest absolute label.
GAIN_RELATIVE_TOLERANCE = 2.0**-46


def gain_sql(n_left: str = "n_left", sum_left: str = "sum_left") -> str:
    """Return SQL for a split's gain, given n_total and sum_total. Swapping the sides gives a bit-identical gain."""
    n_left = f"double({n_left})"
    sum_left = f"({sum_left})"
    n_right = f"(n_total - {n_left})"
    sum_right = f"(sum_total - {sum_left})"
    return f"try_divide(pow({sum_left} * {n_right} - {sum_right} * {n_left}, 2), {n_left} * {n_right} * n_total)"


def feature_values(examples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode to one row per example and feature, with the feature index, bin, value ``x`` and label ``y``."""
    # The array is never empty. A non-outer explode would add a filter for that case, binning every value twice.
    exploded_df = examples.selectExpr("*", "posexplode_outer(_bins) AS (feature, bin)")
    return exploded_df.select(
        *keys, "feature", "bin", F.expr("_x[feature] AS x"), F.expr("_y AS y")
    )


def count_bins(
    values: DataFrame, keys: Sequence[str], *more_aggregates: Column
) -> DataFrame:
    """Compute the row count ``n`` and the label sum, minimum and maximum for each bin."""
    return values.groupBy(*keys, "feature", "bin").agg(
        F.count("*").alias("n"),
        F.sum("y").alias("sum"),
        F.min("y").alias("y_low"),
        F.max("y").alias("y_high"),
        *more_aggregates,
    )


def with_split_after_bin(
    bins_df: DataFrame, node_keys: Sequence[str], **extra_columns: Column
) -> DataFrame:
    """Add n_left, sum_left and gain for the split after each bin, plus the node's totals and tolerance.

    Each window partition holds one histogram, never raw rows. If a node's label is constant, its
    gains are only rounding error, and the tolerance makes them all tie.
    """
    windows = build_window_specs([*node_keys, "feature"], "bin")
    totals_df = bins_df.withColumns(
        {
            "n_left": F.sum("n").over(windows.so_far),
            "sum_left": F.sum("sum").over(windows.so_far),
            "n_total": F.sum("n").over(windows.whole),
            "sum_total": F.sum("sum").over(windows.whole),
            "y_range": F.max("y_high").over(windows.whole)
            - F.min("y_low").over(windows.whole),
            "y_size": F.expr("max(greatest(y_high, -y_low))").over(windows.whole),
            **extra_columns,
        }
    )
    tolerance = f"if(y_range > 0, n_total * y_range * y_size * {GAIN_RELATIVE_TOLERANCE}d, double('inf'))"
    return totals_df.selectExpr(
        "*", f"{gain_sql()} AS gain", f"{tolerance} AS tolerance"
    )


def select_best_splits(
    candidates_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Select the highest-gain split per group, breaking ties by lowest feature index, then lowest threshold.

    Each result row has the fields of ``Split``, the gain and the tolerance.
    """
    window = Window.partitionBy(*group_keys)
    tied_df = candidates_df.withColumn("top", F.max("gain").over(window)).filter(
        "gain + tolerance >= top"
    )
    best_df = tied_df.withColumn(
        "place", F.row_number().over(window.orderBy("feature", "threshold"))
    ).filter("place = 1")
    return best_df.select(
        *dict.fromkeys(
            [*group_keys, "feature", "threshold", "gain", "tolerance", "n_left"]
        ),
        F.expr("sum_left / n_left AS mean_left"),
        F.expr("n_total - n_left AS n_right"),
        F.expr("(sum_total - sum_left) / (n_total - n_left) AS mean_right"),
    )
