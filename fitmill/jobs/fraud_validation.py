"""Evaluate fraud models on held-out payments at the true fraud rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitmill.domains.payments import (
    DESCENT_FEATURES,
    FEATURES,
    KEY,
    LABEL,
    SCALED_FEATURES,
    filter_valid_payments,
)
from fitmill.functions.columns import constant_array
from fitmill.jobs.fraud import (
    STANDARD,
    FraudTrainingConfig,
    FraudRun,
    measure,
    with_prediction,
)
from fitmill.operators.logistic.descent import fit_gradient_descent
from fitmill.operators.logistic.fitting import fit_logistic, with_out_of_fold_margin
from fitmill.operators.logistic.model import LogisticModel, with_margins
from fitmill.operators.metrics.classification import classification_metrics
from fitmill.operators.metrics.ranking import area_under_roc
from fitmill.operators.sampling import (
    undersampling_condition,
    assign_fold,
    require_both_classes,
    assign_split,
)
from fitmill.operators.scaling import fit_scaler
from fitmill.runtime import map_concurrently, materialize
from fitmill.sources.models import logistic_model_table

SECONDS_PER_DAY = 86_400


def validate_at_base_rate(
    payments: DataFrame, config: FraudTrainingConfig = STANDARD
) -> FraudRun:
    """Split first and undersample only the training set, so the test set retains the true fraud rate.

    Precision measured on a balanced test set greatly overestimates the precision of production alerts.
    """
    payments = filter_valid_payments(payments)
    is_test = assign_split(KEY, config.train_share, config.split_seed) == "test"
    is_sampled = undersampling_condition(
        payments.filter(~is_test), LABEL, KEY, config.sample_seed
    )
    payments = payments.withColumn(
        "dataset", F.when(is_test, "test").when(is_sampled, "train").otherwise("unused")
    )
    model = fit_logistic(
        payments.filter("dataset = 'train'"),
        FEATURES,
        LABEL,
        intercept=config.intercept,
    ).model
    scored = with_prediction(payments, model)
    metrics = measure(
        scored.filter(is_test), ["positive_precision", "positive_recall", "auc"]
    )
    return FraudRun(
        model,
        dict(zip(["fraud_precision", "fraud_recall", "auc"], metrics.values())),
        scored,
    )


def cross_validate_fraud(
    payments: DataFrame, n_folds: int = 5, seed: int = 42
) -> DataFrame:
    """Return each valid payment's key, label, fold, out-of-fold margin and per-fold ROC AUC (fold_auc)."""
    payments = filter_valid_payments(payments).withColumn(
        "fold", assign_fold(KEY, n_folds, seed)
    )
    scored = with_out_of_fold_margin(payments, FEATURES, LABEL, "fold", n_folds)
    scored = materialize(scored.select(KEY, LABEL, "fold", "margin"), "scores")
    auc_by_fold = dict(
        area_under_roc(scored, LABEL, "margin", ["fold"])
        .select("fold", "auc")
        .collect()
    )
    return scored.withColumn(
        "fold_auc",
        constant_array(map(auc_by_fold.get, range(n_folds)), "double")[F.col("fold")],
    )


def backtest_learners(
    payments: DataFrame, train_until: float = SECONDS_PER_DAY
) -> DataFrame:
    """Train each learner on payments before ``train_until`` and evaluate on the rest. Returns one row per learner."""
    payments = filter_valid_payments(payments)
    train_df = payments.filter(F.col("time_sec") < train_until)
    test_df = payments.filter(F.col("time_sec") >= train_until)
    class_counts = require_both_classes(train_df, LABEL, "the training period")
    learners = {
        "with_intercept": _fit_with_intercept,
        "no_intercept": _fit_without_intercept,
        "descent": _fit_descent,
    }
    models = dict(
        zip(
            learners,
            map_concurrently(
                payments.sparkSession, lambda fit: fit(train_df), learners.values()
            ),
        )
    )

    # Only the gradient descent learner classifies a probability of exactly 0.5 as fraud.
    prediction = F.expr("int(margin > 0 OR (margin = 0 AND model_name = 'descent'))")
    scored = with_margins(test_df, models, FEATURES).withColumn(
        "prediction", prediction
    )
    scored = materialize(
        scored.select("model_name", LABEL, "margin", "prediction"), "scores"
    )
    return (
        logistic_model_table(payments.sparkSession, models, FEATURES)
        .join(
            classification_metrics(scored, LABEL, ["model_name"]), "model_name", "left"
        )
        .join(
            area_under_roc(scored, LABEL, "margin", ["model_name"]),
            "model_name",
            "left",
        )
        .selectExpr(
            "model_name AS learner",
            f"{class_counts.n_rows}L AS n_train",
            "coalesce(n_positive + n_negative, 0) AS n_test",
            "intercept",
            "weights",
            "accuracy AS test_accuracy",
            "auc AS test_auc",
        )
    )


def _fit_with_intercept(training: DataFrame) -> LogisticModel:
    return fit_logistic(training, FEATURES, LABEL).model


def _fit_without_intercept(training: DataFrame) -> LogisticModel:
    scaler = fit_scaler(training, "amount")
    fit = fit_logistic(
        training.withColumn("amount_scaled", scaler.scaled()),
        SCALED_FEATURES,
        LABEL,
        intercept=False,
    )
    return fit.model.without_scaling("amount_scaled", scaler)


def _fit_descent(training: DataFrame) -> LogisticModel:
    return fit_gradient_descent(training, DESCENT_FEATURES, LABEL).model
