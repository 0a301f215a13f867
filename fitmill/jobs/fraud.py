"""Train a fraud classifier on a class-balanced sample of the payments."""

from __future__ import annotations

import csv
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.domains.payments import (
    HEADER_ALIASES,
    KEY,
    LABEL,
    SAMPLE_SEED,
    load_complete_payments,
)
from fitmill.errors import InputError
from fitmill.functions.numeric import sigmoid
from fitmill.operators.logistic.descent import (
    DEFAULT_RATE,
    DEFAULT_STEPS,
    fit_gradient_descent,
)
from fitmill.operators.logistic.fitting import fit_logistic
from fitmill.operators.logistic.model import (
    LogisticModel,
    label_by_margin,
    label_by_probability,
    with_margin,
)
from fitmill.operators.metrics.classification import classification_metrics
from fitmill.operators.metrics.ranking import area_under_roc
from fitmill.operators.sampling import undersampling_condition, assign_split
from fitmill.operators.scaling import fit_scaler
from fitmill.runtime import cached
from fitmill.sources.csv_files import normalize_column_names
from fitmill.sources.layouts import QuotedLayout
from fitmill.sources.lines import first_line, load_lines

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class FraudTrainingConfig:
    """Settings for splitting the balanced sample, fitting the model and reporting test metrics.

    If ``features`` is not set, all columns in the input header except the label and txn_id are used.
    """

    intercept: bool
    train_share: float
    split_seed: int
    metrics: tuple[str, ...]
    sample_seed: int = SAMPLE_SEED
    features: tuple[str, ...] | None = None


STANDARD = FraudTrainingConfig(
    intercept=True,
    train_share=0.8,
    split_seed=1234,
    metrics=("accuracy", "weighted_precision", "weighted_recall", "auc"),
)
NO_INTERCEPT = FraudTrainingConfig(
    intercept=False,
    train_share=0.75,
    split_seed=2505,
    metrics=(
        "accuracy",
        "weighted_precision",
        "weighted_recall",
        "weighted_f1",
        "hard_auc",
    ),
)


@dataclass(frozen=True)
class FraudRun:
    """A model on unscaled features, its metrics, and all loaded payments with their scores and split assignments."""

    model: LogisticModel
    metrics: Mapping[str, float | None]
    scored: DataFrame


def train_fraud_model(
    payments: DataFrame, features: Sequence[str], config: FraudTrainingConfig
) -> tuple[LogisticModel, DataFrame]:
    """Train on complete payments: scale the amount if it is a feature, balance the classes, split and fit.

    Returns the model converted back to unscaled features, and the payments with dataset and amount_scaled columns.
    """
    is_sampled = undersampling_condition(payments, LABEL, KEY, config.sample_seed)
    dataset = F.when(
        is_sampled, assign_split(KEY, config.train_share, config.split_seed)
    ).otherwise("unused")
    scaler = fit_scaler(payments, "amount") if "amount" in features else None
    payments = payments.withColumns(
        {"dataset": dataset} | ({"amount_scaled": scaler.scaled()} if scaler else {})
    )
    input_cols = ["amount_scaled" if name == "amount" else name for name in features]
    model = fit_logistic(
        payments.filter("dataset = 'train'"),
        input_cols,
        LABEL,
        intercept=config.intercept,
    ).model
    return model.without_scaling("amount_scaled", scaler) if scaler else model, payments


def run_fraud_job(
    spark: SparkSession, path: str, config: FraudTrainingConfig = STANDARD
) -> FraudRun:
    """Read CSV files with headers, drop incomplete rows, scale the amount, balance, split, fit and evaluate.

    Metrics reflect the roughly equal class distribution of the balanced sample, not the true fraud rate.
    """
    model, payments = train_fraud_model(
        *load_complete_payments(spark, path, config.features), config
    )
    scored = with_prediction(payments, model)
    metrics = measure(scored.filter("dataset = 'test'"), config.metrics)
    logger.info("Test metrics: %s", metrics)
    return FraudRun(model, metrics, scored)


def run_descent_job(
    lines: DataFrame,
    lines_dir: str | None = None,
    learning_rate: float = DEFAULT_RATE,
    n_steps: int = DEFAULT_STEPS,
    sample_seed: int = SAMPLE_SEED,
    features: Sequence[str] | None = None,
) -> FraudRun:
    """Parse raw lines, balance the classes, train with gradient descent and compute the training accuracy.

    ``features`` names all fields except the first and last, and is inferred from the header by default. Parsed and
    rejected lines are saved in ``lines_dir``, if provided.
    """
    features = features or _parse_feature_names(first_line(lines))
    payments = load_lines(
        lines, QuotedLayout(n_skipped=1, numbers=(*features, LABEL)), lines_dir
    ).accepted
    payments = payments.withColumn(
        "chosen", undersampling_condition(payments, LABEL, "line_id", sample_seed)
    )

    model = fit_gradient_descent(
        payments.filter("chosen"), features, LABEL, learning_rate, n_steps
    ).model
    scored = with_margin(payments, model).withColumn(
        "probability", sigmoid(F.col("margin"))
    )
    scored = scored.withColumn(
        "prediction", label_by_probability(F.col("probability"), inclusive=True)
    )
    metrics = {
        "train_accuracy": measure(scored.filter("chosen"), ["accuracy"])["accuracy"]
    }
    logger.info("Training metrics: %s", metrics)
    return FraudRun(model, metrics, scored)


def _parse_feature_names(header: str | None) -> list[str]:
    names = normalize_column_names(next(csv.reader([header or ""])), HEADER_ALIASES)[
        1:-1
    ]
    if not names or len({*names, LABEL}) <= len(names):
        raise InputError(
            f"A header needs distinct features between its first and last field, but is {header!r}"
        )
    return names


def with_prediction(payments: DataFrame, model: LogisticModel) -> DataFrame:
    """Add margin and prediction columns, predicting fraud when the margin is positive."""
    return with_margin(payments, model).withColumn(
        "prediction", label_by_margin(F.col("margin"))
    )


def measure(scored: DataFrame, metric_names: Sequence[str]) -> dict[str, float | None]:
    """Compute the requested metrics: any from ``classification_metrics``, or 'auc' for ROC AUC based on the margin."""
    with cached(scored.select(LABEL, "margin", "prediction")) as scores:
        metrics = classification_metrics(scores, LABEL).first().asDict()
        if "auc" in metric_names:
            metrics["auc"] = area_under_roc(scores, LABEL, "margin").first().auc
    return {name: metrics[name] for name in metric_names}
