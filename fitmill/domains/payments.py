"""Fraud detection features and validation rules for card payments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.errors import InputError, wrap_read_errors
from fitmill.functions.columns import quoted
from fitmill.functions.parsing import first_field_number
from fitmill.operators.cleaning import filter_finite
from fitmill.operators.logistic.model import LogisticModel
from fitmill.runtime import materialize
from fitmill.sources.csv_files import normalize_column_names, read_csv, read_header
from fitmill.sources.layouts import QuotedLayout
from fitmill.sources.models import load_logistic_models
from fitmill.sources.numbering import with_row_numbers
from fitmill.sources.tables import read_table

KEY = "txn_id"
LABEL = "label"
COMPONENTS = tuple(f"v{i}" for i in range(1, 29))
FEATURES = ("time_sec", *COMPONENTS, "amount")
SCALED_FEATURES = ("time_sec", *COMPONENTS, "amount_scaled")
# Exclude time_sec: gradient descent does not scale features, so its six-digit values would dominate the updates.
DESCENT_FEATURES = (*COMPONENTS, "amount")

SAMPLE_SEED = 2505

# Field order in a raw line: time (skipped), components, amount, label.
payment_layout = QuotedLayout(n_skipped=1, numbers=(*DESCENT_FEATURES, LABEL))
# Maps alternative header names in payment exports to the canonical column names.
HEADER_ALIASES = {"time": "time_sec", "class": LABEL}


def timed_payment_layout(lines: DataFrame) -> DataFrame:
    """Apply ``payment_layout`` and add ``time_sec``. A non-numeric first field is accepted and gives a null time."""
    return payment_layout(lines).withColumn(
        "time_sec", first_field_number(F.col("line_text"))
    )


def load_complete_payments(
    spark: SparkSession, path: str, features: Sequence[str] | None = None
) -> tuple[DataFrame, Sequence[str]]:
    """Load complete payments from CSV files with headers, and return them with the feature names.

    The files are parsed once into a scratch table. Features default to all header columns except the label and
    txn_id. If the files have no txn_id column, row numbers are used instead.
    """
    columns = normalize_column_names(read_header(spark, path), HEADER_ALIASES)
    features = features or [name for name in columns if name not in (KEY, LABEL)]
    if not features:
        raise InputError(f"Cannot read {path}: its header names no feature")
    schema = ", ".join(
        [
            f"{KEY} bigint",
            *(f"{quoted(name)} double" for name in features),
            f"{LABEL} int",
        ]
    )
    payments = filter_finite(
        read_csv(spark, path, schema, aliases=HEADER_ALIASES, optional=[KEY]),
        [*features, LABEL],
    )
    with wrap_read_errors(path):
        return (
            materialize(payments, "payments")
            if KEY in columns
            else with_row_numbers(payments, KEY)
        ), features


def load_fraud_models(spark: SparkSession, data_dir: str) -> dict[str, LogisticModel]:
    """Load the fraud models from a data directory, keyed by model name."""
    return load_logistic_models(read_table(spark, data_dir, "fraud_models"), FEATURES)


def filter_complete_payments(payments: DataFrame) -> DataFrame:
    """Drop payments with a null, NaN or infinite feature or label. Labels are not restricted to 0 and 1."""
    return filter_finite(payments, [*FEATURES, LABEL])


def filter_valid_payments(payments: DataFrame) -> DataFrame:
    """Keep complete payments labelled normal (0) or fraud (1)."""
    return filter_complete_payments(payments).filter(F.col(LABEL).isin(0, 1))
