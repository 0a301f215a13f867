"""List every candidate split of a table with its statistics, to allow inspecting more than the best split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitmill.functions.columns import constant_array, double_array
from fitmill.operators.running_totals import running_totals
from fitmill.operators.trees.histograms import gain_sql


def label_totals_by_value(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Compute running totals of the label (``n``, ``sum`` and ``sum_sq``) per feature and distinct feature_value."""
    y = F.col("_y")
    values_df = df.select(
        F.col(label).cast("double").alias("_y"),
        F.posexplode(double_array(features)).alias("feature", "feature_value"),
    )
    totals_df = running_totals(
        values_df,
        ["feature"],
        "feature_value",
        {"n": F.lit(1), "sum": y, "sum_sq": y * y},
    )
    return totals_df.withColumn(
        "feature", constant_array(features, "string")[F.col("feature")]
    )


def score_all_splits(
    df: DataFrame, features: Sequence[str], label: str, min_rows: int
) -> DataFrame:
    """Score every midpoint between adjacent feature values that leaves at least ``min_rows`` on each side.

    The score is the row-weighted mean of the label's population variance on the two sides.
    """
    # Center the label on one of its own values, so the sum of squares stays precise for labels far from zero.
    offset_row = (
        df.filter(F.col(label).isNotNull()).select(F.col(label).cast("double")).first()
    )
    centered_df = df.withColumn(
        "_centred", F.col(label) - (offset_row[0] if offset_row else 0.0)
    )
    squared_error = "sum_sq_total - sum_total * sum_total / n_total"
    return (
        label_totals_by_value(centered_df, features, "_centred")
        .filter(f"least(n_upto, n_total - n_upto) >= {min_rows}")
        .selectExpr(
            "feature",
            "(feature_value + next_value) / 2 AS threshold",
            "n_upto AS n_left",
            "n_total - n_upto AS n_right",
            f"greatest(0d, {squared_error} - {gain_sql('n_upto', 'sum_upto')}) / n_total AS score",
        )
    )
