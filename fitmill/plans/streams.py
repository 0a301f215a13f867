"""Backfills that run each streaming job over a stored table in micro-batches until all rows are processed.

Jobs use a temporary directory unless ``folder`` is given. Rerunning a job with the same folder resumes
from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.domains.payments import load_fraud_models
from fitmill.domains.trips import DISTANCE, DURATION, stored_trees
from fitmill.runtime import create_scratch_folder
from fitmill.streaming.backfill import stream_table
from fitmill.streaming.payments import start_fraud_alerts, start_hourly_quality
from fitmill.streaming.trips import (
    start_daily_error,
    start_prediction_upsert,
    start_trip_ingest,
)


def stream_trip_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream the trip lines into a typed feature table, and aggregate that table by pickup date."""
    folder = folder or create_scratch_folder(spark, "ingest")
    job = start_trip_ingest(stream_table(spark, data_dir, "trip_lines", folder), folder)
    return (
        job.finish()
        .groupBy(F.to_date("pickup_datetime").alias("pickup_date"))
        .agg(
            F.count("*").alias("n_trips"),
            F.sum(DURATION).alias("total_duration"),
            F.sum(DISTANCE).alias("total_distance_km"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
        )
    )


def stream_fraud_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream all payments and return the alert table, with one row per flagged payment and model."""
    folder = folder or create_scratch_folder(spark, "alerts")
    payments = stream_table(spark, data_dir, "card_transactions", folder)
    return start_fraud_alerts(
        payments, load_fraud_models(spark, data_dir), folder
    ).finish()


def stream_fraud_hourly_quality(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream all payments and return each model's hourly confusion matrix counts, precision and recall."""
    folder = folder or create_scratch_folder(spark, "quality")
    payments = stream_table(spark, data_dir, "card_transactions", folder)
    return start_hourly_quality(
        payments, load_fraud_models(spark, data_dir), folder
    ).finish()


def stream_prediction_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream all requests, including rebookings, and return the latest prediction per tree and request id."""
    folder = folder or create_scratch_folder(spark, "upsert")
    requests = stream_table(spark, data_dir, "trip_requests", folder)
    return start_prediction_upsert(
        requests, stored_trees(spark, data_dir), folder
    ).finish()


def stream_trip_daily_error(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream all completed trips and return each tree's daily RMSE, MAE and R2."""
    folder = folder or create_scratch_folder(spark, "errors")
    trips = stream_table(spark, data_dir, "taxi_trips", folder)
    return start_daily_error(trips, stored_trees(spark, data_dir), folder).finish()
