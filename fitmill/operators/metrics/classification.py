"""Binary classification metrics for hard 0/1 predictions. Label 1 is the positive class."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(
    scored: DataFrame,
    label: str,
    keys: Sequence[str] = (),
    prediction: str = "prediction",
) -> DataFrame:
    """Count tp, fp, tn and fn. This is a single aggregation, so ``scored`` may be a streaming DataFrame."""
    outcomes = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}
    return scored.groupBy(*keys).agg(
        *(
            F.count_if(
                (F.col(label) == actual) & (F.col(prediction) == predicted)
            ).alias(name)
            for name, (actual, predicted) in outcomes.items()
        )
    )


def classification_metrics(
    scored: DataFrame,
    label: str,
    keys: Sequence[str] = (),
    prediction: str = "prediction",
) -> DataFrame:
    """Compute the confusion matrix counts and derived metrics. Undefined metrics are null.

    Weighted metrics average the per-class values by class support, treating undefined values as 0.
    hard_auc, the ROC AUC of 0/1 scores, is the mean of the two per-class recalls.
    """

    def weighted_avg(positive_metric: str, negative_metric: str) -> str:
        total = f"(tp + fn) * coalesce({positive_metric}, 0) + (tn + fp) * coalesce({negative_metric}, 0)"
        return f"try_divide({total}, tp + fp + tn + fn)"

    precisions = ("try_divide(tp, tp + fp)", "try_divide(tn, tn + fn)")
    recalls = ("try_divide(tp, tp + fn)", "try_divide(tn, tn + fp)")
    f1_scores = (
        "try_divide(2 * tp, 2 * tp + fp + fn)",
        "try_divide(2 * tn, 2 * tn + fp + fn)",
    )
    return confusion_counts(scored, label, keys, prediction).selectExpr(
        "*",
        "try_divide(tp + tn, tp + fp + tn + fn) AS accuracy",
        f"{precisions[0]} AS positive_precision",
        f"{recalls[0]} AS positive_recall",
        f"{weighted_avg(*precisions)} AS weighted_precision",
        f"{weighted_avg(*recalls)} AS weighted_recall",
        f"{weighted_avg(*f1_scores)} AS weighted_f1",
        f"({recalls[0]} + {recalls[1]}) / 2 AS hard_auc",
    )


def threshold_sweep(
    scored: DataFrame,
    label: str,
    value: str,
    keys: Sequence[str] = (),
    probability: str = "probability",
) -> DataFrame:
    """Evaluate each probability threshold from 1% to 99%, flagging the rows above it as positive.

    Columns: ``keys``, threshold_percent, n_flagged, n_caught, value_caught (the sum of ``value`` over
    the true positives), positive_precision and positive_recall. Each row is counted once, in the bucket
    of the highest threshold it exceeds; per-threshold totals are then summed from those hundred buckets.
    """
    nearest_percent = F.rint(F.col(probability) * 100)
    highest_exceeded = nearest_percent - (
        F.col(probability) <= nearest_percent / 100
    ).cast("int")
    is_positive = F.col(label) == 1
    buckets = scored.groupBy(*keys, highest_exceeded.alias("band")).agg(
        F.count("*").alias("n"),
        F.count_if(is_positive).alias("n_positive"),
        F.sum(F.when(is_positive, F.col(value)).otherwise(0.0)).alias("positive_value"),
    )
    sum_cols = {
        "n_flagged": "n",
        "n_caught": "n_positive",
        "value_caught": "positive_value",
    }
    return (
        buckets.withColumn("threshold_percent", F.expr("explode(sequence(1, 99))"))
        .groupBy(*keys, "threshold_percent")
        .agg(
            *(
                F.expr(f"sum(if(band >= threshold_percent, {column}, 0)) AS {name}")
                for name, column in sum_cols.items()
            ),
            F.sum("n_positive").alias("n_positive"),
        )
        .withColumns(
            {
                "positive_precision": F.try_divide("n_caught", "n_flagged"),
                "positive_recall": F.try_divide("n_caught", "n_positive"),
            }
        )
        .drop("n_positive")
    )
