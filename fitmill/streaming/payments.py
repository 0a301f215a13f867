"""Streaming jobs for card payments."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitmill.domains.payments import FEATURES, KEY, LABEL, filter_valid_payments
from fitmill.functions.numeric import all_finite, sigmoid
from fitmill.operators.logistic.model import (
    LogisticModel,
    label_by_margin,
    with_margins,
)
from fitmill.operators.metrics.classification import classification_metrics
from fitmill.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    StreamJob,
    Trigger,
    start_append_sink,
    start_snapshot_sink,
)

SECONDS_PER_HOUR = 3600


def start_fraud_alerts(
    payments_df: DataFrame,
    models: Mapping[str, LogisticModel],
    folder: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamJob:
    """Append one alert per model and payment with a positive margin, and quarantine unscorable payments."""
    flagged_df = with_margins(payments_df, models, FEATURES).filter("margin > 0")
    alerts_df = flagged_df.select(
        "model_name",
        KEY,
        "time_sec",
        "amount",
        sigmoid(F.col("margin")).alias("probability"),
    )
    alerts_sink = start_append_sink(alerts_df, f"{folder}/alerts", trigger)
    quarantine_sink = start_append_sink(
        payments_df.filter(~all_finite(FEATURES).eqNullSafe(True)),
        f"{folder}/unscorable",
        trigger,
    )
    return StreamJob(
        [alerts_sink.query, quarantine_sink.query],
        alerts_sink.read,
        quarantine_sink.read,
    )


def start_hourly_quality(
    payments_df: DataFrame,
    models: Mapping[str, LogisticModel],
    folder: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamJob:
    """Maintain confusion matrix counts, precision and recall per model and payment hour."""
    group_cols = ["model_name", "hour_no"]
    scored_df = with_margins(
        filter_valid_payments(payments_df), models, FEATURES
    ).withColumns(
        {
            "hour_no": F.floor(F.col("time_sec") / SECONDS_PER_HOUR),
            "prediction": label_by_margin(F.col("margin")),
        }
    )
    metrics_df = classification_metrics(scored_df, LABEL, group_cols).selectExpr(
        *group_cols,
        "tp",
        "fp",
        "tn",
        "fn",
        "positive_precision AS fraud_precision",
        "positive_recall AS fraud_recall",
    )
    sink = start_snapshot_sink(metrics_df, f"{folder}/quality", trigger)
    return StreamJob([sink.query], sink.read)
