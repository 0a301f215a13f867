"""Fit and validate fraud models on the card payments."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.domains.payments import (
    DESCENT_FEATURES,
    FEATURES,
    KEY,
    LABEL,
    SCALED_FEATURES,
    filter_valid_payments,
)
from fitmill.jobs.fraud_validation import (
    backtest_learners,
    cross_validate_fraud,
    validate_at_base_rate,
)
from fitmill.operators.logistic.descent import fit_gradient_descent, learning_curves
from fitmill.operators.logistic.fitting import fit_logistic
from fitmill.operators.logistic.model import LogisticFit
from fitmill.operators.scaling import fit_scaler
from fitmill.runtime import create_local_dataframe, with_constants
from fitmill.sources.tables import read_table

TRIAL_RATES = (1e-5, 1e-4, 1e-3)


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit unregularized logistic regression with an intercept on all valid payments and return the weights."""
    payments_df = filter_valid_payments(
        read_table(spark, data_dir, "card_transactions")
    )
    fit = fit_logistic(payments_df, FEATURES, LABEL)
    return _term_table(
        spark, {"intercept": fit.model.intercept, **fit.model.weights}, fit
    )


def logistic_fit_no_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the amount, fit logistic regression without an intercept and return the weights."""
    payments_df = filter_valid_payments(
        read_table(spark, data_dir, "card_transactions")
    )
    payments_df = payments_df.withColumn(
        "amount_scaled", fit_scaler(payments_df, "amount").scaled()
    )
    fit = fit_logistic(payments_df, SCALED_FEATURES, LABEL, intercept=False)
    return _term_table(spark, fit.model.weights, fit)


def logistic_fit_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights after 100 full-batch gradient descent steps on all valid payments; empty if there are none."""
    payments_df = filter_valid_payments(
        read_table(spark, data_dir, "card_transactions")
    )
    fit = fit_gradient_descent(payments_df, DESCENT_FEATURES, LABEL)
    rows = (
        [(feature, weight, fit.n_rows) for feature, weight in fit.model.weights.items()]
        if fit.n_rows
        else []
    )
    return create_local_dataframe(
        spark, rows, "feature string, weight double, n_rows bigint"
    )


def descent_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loss and accuracy every 10 descent steps at three learning rates, to tune the rate and step count."""
    payments_df = filter_valid_payments(
        read_table(spark, data_dir, "card_transactions")
    )
    curves_df = learning_curves(
        payments_df, DESCENT_FEATURES, LABEL, TRIAL_RATES, every=10
    )
    rate_exponent = F.rint(F.log10("rate")).cast("int").alias("rate_exponent")
    return curves_df.select(rate_exponent, "steps_done", "log_loss", "train_accuracy")


def fraud_holdout_true_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on a balanced sample, score all valid payments and attach test metrics at the true fraud rate."""
    result = validate_at_base_rate(read_table(spark, data_dir, "card_transactions"))
    return with_constants(
        result.scored.select(KEY, LABEL, "dataset", "margin", "prediction"),
        result.metrics,
    )


def fraud_cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-fold score for every valid payment, so that evaluation uses all of the rare fraud cases."""
    return cross_validate_fraud(read_table(spark, data_dir, "card_transactions"))


def fraud_learner_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three learners, training each on the first day and testing on later payments."""
    return backtest_learners(read_table(spark, data_dir, "card_transactions"))


def _term_table(
    spark: SparkSession, terms: Mapping[str, float], fit: LogisticFit
) -> DataFrame:
    rows = ((term, weight, fit.n_rows, fit.log_loss) for term, weight in terms.items())
    return create_local_dataframe(
        spark, rows, "term string, weight double, n_rows bigint, log_loss double"
    )
