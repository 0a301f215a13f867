"""Score the card payments with the stored fraud models, and evaluate those models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.domains.payments import (
    FEATURES,
    KEY,
    LABEL,
    load_fraud_models,
    filter_valid_payments,
)
from fitmill.functions.numeric import sigmoid
from fitmill.operators.logistic.model import (
    label_by_margin,
    label_by_probability,
    mean_gradients,
    with_margins,
)
from fitmill.operators.metrics.classification import (
    classification_metrics,
    threshold_sweep,
)
from fitmill.operators.metrics.ranking import (
    approximate_roc_curve,
    average_precision,
    area_under_roc,
    roc_curve,
)
from fitmill.sources.tables import read_table

# Maps generic metric column names to fraud-specific ones, with fraud as the positive class.
_FRAUD_NAMES = {
    "n_positive": "n_fraud",
    "n_negative": "n_normal",
    "positive_precision": "fraud_precision",
    "positive_recall": "fraud_recall",
    "value_caught": "amount_caught",
    "cut": "cut_margin",
}


def logistic_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's margin, probability and predictions per model, using both > 0.5 and >= 0.5 as fraud."""
    scored_df = with_margins(
        read_table(spark, data_dir, "card_transactions"),
        load_fraud_models(spark, data_dir),
        FEATURES,
    )
    probability = F.col("probability")
    return scored_df.select(
        "model_name", KEY, "margin", sigmoid(F.col("margin")).alias("probability")
    ).withColumns(
        {
            "prediction": label_by_probability(probability),
            "prediction_inclusive": label_by_probability(probability, inclusive=True),
        }
    )


def logistic_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean log-loss gradient, which indicates how far it is from optimal on these payments."""
    payments_df = filter_valid_payments(
        read_table(spark, data_dir, "card_transactions")
    )
    return mean_gradients(
        payments_df, load_fraud_models(spark, data_dir), FEATURES, LABEL
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, weighted precision, recall and F1, and hard-label ROC AUC."""
    scored_df = _scored_payments(spark, data_dir).withColumn(
        "prediction", label_by_margin(F.col("margin"))
    )
    return classification_metrics(scored_df, LABEL, ["model_name"]).drop(
        "positive_precision", "positive_recall"
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return area_under_roc(
        _scored_payments(spark, data_dir), LABEL, "margin", ["model_name"]
    ).withColumnsRenamed(_FRAUD_NAMES)


def roc_curve_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC curve at 1,000 approximate score quantiles."""
    curves_df = approximate_roc_curve(
        _scored_payments(spark, data_dir), LABEL, "margin", ["model_name"]
    )
    return curves_df.withColumnsRenamed(_FRAUD_NAMES)


def roc_curve_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC curve at exact score quantiles, sorting the scores for a deterministic result."""
    curves_df = roc_curve(
        _scored_payments(spark, data_dir), LABEL, "margin", ["model_name"]
    )
    return curves_df.withColumnsRenamed(_FRAUD_NAMES)


def precision_recall_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's area under the precision-recall curve, which unlike ROC AUC reflects class imbalance."""
    pr_auc_df = average_precision(
        _scored_payments(spark, data_dir), LABEL, "margin", ["model_name"]
    )
    return pr_auc_df.withColumnsRenamed(_FRAUD_NAMES)


def fraud_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert counts, precision, recall and fraud amount caught in 1% steps, for threshold tuning."""
    scored_df = _scored_payments(spark, data_dir).withColumn(
        "probability", sigmoid(F.col("margin"))
    )
    return threshold_sweep(
        scored_df, LABEL, "amount", ["model_name"]
    ).withColumnsRenamed(_FRAUD_NAMES)


def _scored_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    payments_df = filter_valid_payments(
        read_table(spark, data_dir, "card_transactions")
    )
    return with_margins(payments_df, load_fraud_models(spark, data_dir), FEATURES)
