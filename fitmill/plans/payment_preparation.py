"""Clean, profile, scale and sample the card payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitmill.domains.payments import (
    FEATURES,
    KEY,
    LABEL,
    SAMPLE_SEED,
    SCALED_FEATURES,
    filter_complete_payments,
    filter_valid_payments,
)
from fitmill.operators.cleaning import drop_incomplete
from fitmill.operators.sampling import (
    count_classes,
    sample_rows,
    undersample,
    with_shuffle_position,
)
from fitmill.operators.scaling import assemble_examples, fit_scaler
from fitmill.operators.summaries import feature_means
from fitmill.runtime import with_constants
from fitmill.sources.tables import read_table


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop payments containing a null or NaN. Infinite values and unknown labels do not count as missing."""
    return drop_incomplete(read_table(spark, data_dir, "card_transactions"))


def standardize_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize amounts to match the other features' scale, and include the mean and standard deviation used."""
    payments = read_table(spark, data_dir, "card_transactions")
    scaler = fit_scaler(payments, "amount")
    scaled = payments.select(KEY, scaler.scaled().alias("amount_scaled"))
    return with_constants(
        scaled, {"amount_mean": scaler.mean, "amount_deviation": scaler.deviation}
    )


def labeled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training examples from complete payments: a label and 30 features, with the scaled amount last."""
    payments = filter_complete_payments(
        read_table(spark, data_dir, "card_transactions")
    )
    scaled = payments.withColumn(
        "amount_scaled", fit_scaler(payments, "amount").scaled()
    )
    return assemble_examples(scaled, SCALED_FEATURES, LABEL, keep=[KEY])


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class counts and the fraud ratio, which determines the undersampling rate for normal payments."""
    return count_classes(
        read_table(spark, data_dir, "card_transactions"), LABEL
    ).selectExpr(
        "n_rows",
        "n_positive AS n_fraud",
        "n_negative AS n_normal",
        "n_rows - n_positive - n_negative AS n_other",
        "try_divide(n_positive, n_negative) AS fraud_ratio",
    )


def vector_mean_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature means per class to show which features separate fraudulent from normal payments."""
    return feature_means(
        filter_valid_payments(read_table(spark, data_dir, "card_transactions")),
        FEATURES,
        [LABEL],
    )


def seeded_shuffle(
    spark: SparkSession, data_dir: str, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Assign each payment a position in a reproducible random order, to avoid clustering by time or class."""
    return with_shuffle_position(
        read_table(spark, data_dir, "card_transactions").select(KEY, LABEL), KEY, seed
    )


def bernoulli_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Return a reproducible random sample of the payments, without replacement."""
    payments = read_table(spark, data_dir, "card_transactions")
    return sample_rows(payments, KEY, fraction, seed).select(
        KEY, "time_sec", "amount", LABEL
    )


def undersample_majority(
    spark: SparkSession, data_dir: str, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Keep all valid fraudulent payments and randomly sample about as many valid normal payments."""
    return undersample(
        filter_valid_payments(read_table(spark, data_dir, "card_transactions")),
        LABEL,
        KEY,
        seed,
    )
