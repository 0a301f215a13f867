"""Metrics for how well a continuous score ranks positives (label 1) above negatives (label 0).

Scores are not binned, and ties are grouped together. Rows with any other label or a null score are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitmill.functions.columns import constant_array, with_column_no_pushdown
from fitmill.functions.windows import build_window_specs
from fitmill.operators.lookup import join_on_keys
from fitmill.operators.running_totals import running_totals
from fitmill.runtime import materialize

MAX_BROADCAST_THRESHOLDS = 10_000_000


def _counts_by_score(
    scored: DataFrame, label: str, score: str, keys: Sequence[str]
) -> DataFrame:
    """Count positives (``pos``) and negatives (``neg``) at each distinct score, at or above it, and in total."""
    labelled = scored.filter(F.col(label).isin(0, 1)).select(
        *keys, label, F.col(score).alias("score")
    )
    positive = F.col(label).cast("int")
    totals = running_totals(
        labelled, keys, "score", {"pos": positive, "neg": 1 - positive}
    )
    return totals.selectExpr(
        "*",
        "pos_total - pos_upto + pos AS pos_from",
        "neg_total - neg_upto + neg AS neg_from",
    )


def area_under_roc(
    scored: DataFrame, label: str, score: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute n_positive, n_negative and auc: the probability that a positive outranks a negative (ties count half)."""
    return (
        _counts_by_score(scored, label, score, keys)
        .groupBy(*keys)
        .agg(
            F.expr("coalesce(sum(pos), 0) AS n_positive"),
            F.expr("coalesce(sum(neg), 0) AS n_negative"),
            F.expr(
                "try_divide(sum(pos * (neg_upto - neg / 2)), double(sum(pos)) * sum(neg)) AS auc"
            ),
        )
    )


def average_precision(
    scored: DataFrame, label: str, score: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute n_rows, n_positive and average_precision: the stepwise area under the precision-recall curve."""
    return (
        _counts_by_score(scored, label, score, keys)
        .groupBy(*keys)
        .agg(
            F.expr("coalesce(sum(pos + neg), 0) AS n_rows"),
            F.expr("coalesce(sum(pos), 0) AS n_positive"),
            F.expr(
                "try_divide(sum(pos * (pos_from / (pos_from + neg_from))), sum(pos)) AS average_precision"
            ),
        )
    )


def roc_curve(
    scored: DataFrame,
    label: str,
    score: str,
    keys: Sequence[str] = (),
    n_points: int = 1000,
) -> DataFrame:
    """Compute the ROC curve at ``n_points`` evenly spaced ranks, in descending score order.

    Columns: ``keys``, point_no, n_rows, cut (the score threshold), and the true_positive_rate and
    false_positive_rate when scores at or above the threshold are predicted positive.
    """
    point_ranges = _counts_by_score(scored, label, score, keys).selectExpr(
        "*",
        "pos_total + neg_total AS n_rows",
        f"((pos_from + neg_from - pos - neg) * {n_points}) DIV n_rows + 1 AS first_point",
        f"((pos_from + neg_from) * {n_points}) DIV n_rows AS last_point",
    )
    return point_ranges.filter("first_point <= last_point").select(
        *keys,
        F.expr("explode(sequence(int(first_point), int(last_point))) AS point_no"),
        "n_rows",
        F.col("score").alias("cut"),
        F.try_divide("pos_from", "pos_total").alias("true_positive_rate"),
        F.try_divide("neg_from", "neg_total").alias("false_positive_rate"),
    )


def approximate_roc_curve(
    scored: DataFrame,
    label: str,
    score: str,
    keys: Sequence[str] = (),
    n_points: int = 1000,
) -> DataFrame:
    """Approximate ``roc_curve``. Rates are exact, but each threshold's rank may be off by up to half a step.

    One pass finds the thresholds with a quantile sketch, and another counts the rows between them.
    Input rows are never shuffled.
    """
    labelled = scored.filter(F.col(label).isin(0, 1) & F.col(score).isNotNull()).select(
        F.struct(F.lit(0), *keys).alias("group"),
        F.col(label).cast("int").alias("pos"),
        F.col(score).alias("score"),
    )
    probabilities = constant_array(
        (1 - point / n_points for point in range(1, n_points + 1)), "double"
    )
    sketch = F.percentile_approx("score", probabilities, 2 * n_points)
    thresholds = materialize(
        labelled.groupBy("group").agg(sketch.alias("cuts")), "roc-cuts"
    )
    lookup = (
        F.broadcast(thresholds)
        if thresholds.count() * n_points <= MAX_BROADCAST_THRESHOLDS
        else thresholds
    )

    bucketed = join_on_keys(labelled, lookup, ["group"], "inner").withColumn(
        "point", F.lit(0)
    )
    for step in (2**power for power in reversed(range(n_points.bit_length()))):
        bucketed = bucketed.withColumn(
            "point",
            F.expr(f"point + if(get(cuts, point + {step - 1}) > score, {step}, 0)"),
        )
    counts = with_column_no_pushdown(bucketed, "point", F.col("point")).selectExpr(
        "group", "point", "pos", "1 - pos AS neg"
    )
    points = thresholds.selectExpr(
        "group", "posexplode(cuts) AS (point, cut)", "0 AS pos", "0 AS neg"
    )
    buckets = counts.unionByName(points, allowMissingColumns=True).select(
        "group.*", "point", "cut", "pos", "neg"
    )
    buckets = buckets.groupBy(*keys, "point").agg(
        F.max("cut").alias("cut"), *(F.sum(n).alias(n) for n in ("pos", "neg"))
    )

    windows = build_window_specs(keys, "point")
    rates = {"true_positive_rate": F.sum("pos"), "false_positive_rate": F.sum("neg")}
    return buckets.select(
        *keys,
        (F.col("point") + 1).alias("point_no"),
        F.sum(F.col("pos") + F.col("neg")).over(windows.whole).alias("n_rows"),
        "cut",
        *(
            F.try_divide(total.over(windows.so_far), total.over(windows.whole)).alias(
                name
            )
            for name, total in rates.items()
        ),
    )
