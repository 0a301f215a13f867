"""Find the exact best split for many nodes at once.

Sorting every feature of every node would shuffle the table many times. Instead, a first pass builds
histograms and prunes the bins that provably cannot contain the best split. While any remaining bin is too
large to sort, another pass subdivides the candidates and prunes again. A final pass evaluates the distinct
values of the few remaining bins, with one window partition per bin. Histogram size is independent of table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitmill.functions.windows import build_window_specs
from fitmill.operators.lookup import join_lookup
from fitmill.operators.trees.histograms import (
    count_bins,
    feature_values,
    gain_sql,
    select_best_splits,
    with_split_after_bin,
)
from fitmill.runtime import materialize

MAX_ROWS_TO_SORT = 1_000_000
# Maximum total sub-bins per pass. If there are too many candidate bins to subdivide, they are sorted as is.
MAX_ZOOM_BINS = 32_768

# Statistics from outside a bin that later passes need. x_after is the minimum value of the next bin.
_BIN_CONTEXT = (
    "n_before",
    "sum_before",
    "n_total",
    "sum_total",
    "tolerance",
    "x_after",
)


def best_exact_splits(
    examples_df: DataFrame,
    node: Sequence[str],
    min_rows: int,
    max_bin_rows: int,
    per_feature: bool = False,
    histograms: DataFrame | None = None,
) -> DataFrame:
    """Return each node's best split among all midpoints of adjacent feature values, even if its gain is zero.

    ``node`` lists the columns that identify a node; nodes with a constant label are not split. ``max_bin_rows``
    is an upper bound on any node's row count in a multi-value bin. With ``per_feature``, the best split is
    returned for every feature of every node. Pass precomputed node ``histograms`` to skip the first pass.
    """
    group_keys = [*node, "feature"] if per_feature else list(node)
    values = feature_values(examples_df, node)
    window = build_window_specs([*node, "feature"], "bin").ordered
    bins_df = _histograms(values, node, histograms).repartition(*group_keys)
    bins_df = with_split_after_bin(bins_df, node, x_after=F.lead("x_low").over(window))
    contenders = _filter_candidate_bins(
        bins_df if per_feature else bins_df.filter("y_range > 0"), group_keys, min_rows
    )
    while max_bin_rows > MAX_ROWS_TO_SORT:
        contenders = materialize(
            contenders.withColumn("parent", F.row_number().over(window)), "contenders"
        )
        n_bins, max_bin_rows = contenders.selectExpr(
            "count(*)", "coalesce(max(if(x_low < x_high, n, 0)), 0)"
        ).first()
        if max_bin_rows <= MAX_ROWS_TO_SORT or 2 * n_bins > MAX_ZOOM_BINS:
            break
        values, bins_df = _subdivide_bins(
            values, contenders, node, MAX_ZOOM_BINS // n_bins
        )
        contenders = _filter_candidate_bins(bins_df, group_keys, min_rows)
    return select_best_splits(
        _best_within_bins(values, contenders, [*node, "feature", "bin"], min_rows),
        group_keys,
    )


def _histograms(
    values: DataFrame, node: Sequence[str], known: DataFrame | None = None
) -> DataFrame:
    if known is not None:
        return known
    extra_aggs = [
        F.expr("sum(y * y) AS sum_sq"),
        F.min("x").alias("x_low"),
        F.max("x").alias("x_high"),
    ]
    return count_bins(values, node, *extra_aggs)


def _subdivide_bins(
    values: DataFrame, contenders: DataFrame, node: Sequence[str], n_parts: int
) -> tuple[DataFrame, DataFrame]:
    """Divide candidate bins into equal-width sub-bins. Return the rebinned values and the split after each sub-bin."""
    bin_key = [*node, "feature", "bin"]
    parent_key = [*node, "feature", "parent"]
    sub_bin_sql = (
        f"int(rint(coalesce(try_divide(x - x_low, x_high - x_low), 0) * {n_parts - 1}))"
    )
    matched_df = join_lookup(
        values, contenders.select(*bin_key, "parent", "x_low", "x_high"), bin_key
    )
    values = matched_df.withColumn(
        "bin", F.expr(f"parent * {n_parts} + {sub_bin_sql}")
    ).select(*values.columns)

    bins_df = _histograms(values, node).withColumn(
        "parent", F.expr(f"bin DIV {n_parts}")
    )
    windows = build_window_specs(parent_key, "bin")
    bins_df = join_lookup(
        bins_df, contenders.select(*parent_key, *_BIN_CONTEXT), parent_key
    ).withColumns(
        {
            "n_left": F.col("n_before") + F.sum("n").over(windows.so_far),
            "sum_left": F.col("sum_before") + F.sum("sum").over(windows.so_far),
            "x_after": F.coalesce(F.lead("x_low").over(windows.ordered), "x_after"),
        }
    )
    return values, bins_df.withColumn("gain", F.expr(gain_sql())).drop(
        "parent", "n_before", "sum_before"
    )


def _filter_candidate_bins(
    bins_df: DataFrame, group_keys: Sequence[str], min_rows: int
) -> DataFrame:
    """Keep the bins that may hold their group's best split, either inside the bin or at its upper edge.

    The gain at a bin's upper edge is known. A split inside it sends ``k`` of its ``n`` rows to the left,
    and by the Cauchy-Schwarz inequality their labels sum to ``k`` times the bin's mean, plus or minus
    at most ``sway = n * stddev / 2``. The gain is convex in the left side's count and sum, so its
    maximum over that parallelogram is at a corner.
    """
    # The small multiple of sum_sq compensates for floating-point cancellation in the subtraction.
    deviation_bound_sql = (
        "sqrt(greatest(n * sum_sq - sum * sum, 0d) + 1e-10 * n * sum_sq) / 2"
    )
    corner_gains_sql = ", ".join(
        gain_sql(f"n_before + {k}", f"sum_before + {k} * sum / n {sign} sway")
        for k in ("k_fewest", "k_most")
        for sign in "+-"
    )
    gain_bound_sql = (
        f"if(x_low < x_high AND k_fewest <= k_most, greatest({corner_gains_sql}), null)"
    )
    return (
        bins_df.selectExpr(
            "*", "n_left - n AS n_before", "sum_left - sum AS sum_before"
        )
        .selectExpr(
            "*",
            f"{deviation_bound_sql} AS sway",
            f"greatest(1, {min_rows} - n_before) AS k_fewest",
            f"least(n - 1, n_total - {min_rows} - n_before) AS k_most",
            f"if(least(n_left, n_total - n_left) >= {min_rows}, gain, null) AS gain_at_end",
        )
        .withColumn(
            "gain_to_beat", F.max("gain_at_end").over(Window.partitionBy(*group_keys))
        )
        .filter(
            f"greatest({gain_bound_sql}, gain_at_end) + 2 * tolerance >= coalesce(gain_to_beat, 0)"
        )
    )


def _best_within_bins(
    values: DataFrame, contenders: DataFrame, bin_key: Sequence[str], min_rows: int
) -> DataFrame:
    """Evaluate the split after each distinct value in the candidate bins, and keep each bin's best splits.

    A split is kept if its gain is within tolerance of the bin's maximum and exceeds all preceding
    gains, so the output stays small even when many candidates tie.
    """
    value_stats_df = (
        join_lookup(values, contenders.select(*bin_key, *_BIN_CONTEXT), bin_key)
        .groupBy(*bin_key, "x")
        .agg(
            F.count("*").alias("n"),
            F.sum("y").alias("sum"),
            *(F.max(name).alias(name) for name in _BIN_CONTEXT),
        )
    )
    windows = build_window_specs(bin_key, "x")
    # Adjacent doubles have no representable midpoint. Use the lower one, as the upper would not separate them.
    threshold_sql = "if((x + x_next) / 2 < x_next, (x + x_next) / 2, x)"
    return (
        value_stats_df.withColumns(
            {
                "n_left": F.col("n_before") + F.sum("n").over(windows.so_far),
                "sum_left": F.col("sum_before") + F.sum("sum").over(windows.so_far),
                "x_next": F.coalesce(F.lead("x").over(windows.ordered), "x_after"),
            }
        )
        .filter(f"least(n_left, n_total - n_left) >= {min_rows}")
        .selectExpr("*", f"{threshold_sql} AS threshold", f"{gain_sql()} AS gain")
        .withColumns(
            {
                "best": F.max("gain").over(windows.whole),
                "best_before": F.max("gain").over(windows.earlier),
            }
        )
        .filter(
            "gain + tolerance >= best AND (best_before IS NULL OR gain > best_before)"
        )
    )
