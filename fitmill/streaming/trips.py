"""Streaming jobs for trips and trip requests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitmill.domains.trips import (
    DURATION,
    LOADED_TRIP_COLUMNS,
    TRIP_HEADER,
    is_scorable,
    trip_layout,
    valid_trips,
    with_features,
)
from fitmill.operators.metrics.regression import regression_metrics
from fitmill.operators.trees.model import RegressionTree
from fitmill.operators.trees.scoring import score_with_trees
from fitmill.sources.lines import LoadedLines, parse_lines, with_outcome
from fitmill.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    StreamJob,
    Trigger,
    start_append_sink,
    start_snapshot_sink,
    start_upsert_sink,
)


def start_trip_ingest(
    lines_df: DataFrame,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    header: str = TRIP_HEADER,
) -> StreamJob:
    """Append parsed trips and their features to a table, and quarantine rejected lines.

    Lines are parsed once, and a batch's accepted and rejected rows are committed together. A stream has no
    first line, so the header to drop is passed in.
    """
    parsed_df = with_outcome(parse_lines(lines_df, trip_layout, header))
    output_df = parsed_df.select(
        *LOADED_TRIP_COLUMNS, "file_name", "line_text", "reject_reason", "outcome"
    )
    sink = start_append_sink(
        output_df, f"{folder}/trips", trigger, folder_per=["outcome"]
    )
    return StreamJob(
        [sink.query],
        lambda: LoadedLines(sink.read()).accepted,
        lambda: LoadedLines(sink.read()).rejected,
    )


def start_prediction_upsert(
    requests_df: DataFrame,
    trees: Mapping[str, RegressionTree],
    folder: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    retain_batches: int | None = None,
) -> StreamJob:
    """Upsert the prediction for the latest pickup per tree and id, breaking ties by longest predicted duration.

    Deduplication happens in the target table, so the stream keeps no per-id state.
    Unscorable requests are quarantined. See ``KeyedTable`` for ``retain_batches``.
    """
    key_cols = ["model_name", "id"]
    precedence_cols = ["pickup_datetime", DURATION]
    scored_df = score_with_trees(
        with_features(requests_df.filter(is_scorable())), trees
    )
    predictions_df = scored_df.withColumnRenamed("prediction", DURATION).select(
        *key_cols, *precedence_cols
    )
    predictions_sink = start_upsert_sink(
        predictions_df,
        f"{folder}/predictions",
        trigger,
        key_cols,
        precedence_cols,
        retain_batches,
    )
    quarantine_sink = start_append_sink(
        requests_df.filter(~is_scorable().eqNullSafe(True)),
        f"{folder}/unscorable",
        trigger,
    )
    return StreamJob(
        [predictions_sink.query, quarantine_sink.query],
        predictions_sink.read,
        quarantine_sink.read,
    )


def start_daily_error(
    trips_df: DataFrame,
    trees: Mapping[str, RegressionTree],
    folder: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamJob:
    """Maintain RMSE, MAE and R2 over valid trips per tree and pickup date."""
    group_cols = ["model_name", "pickup_date"]
    scored_df = score_with_trees(
        valid_trips(trips_df).withColumn("pickup_date", F.to_date("pickup_datetime")),
        trees,
    )
    metrics_df = regression_metrics(scored_df, DURATION, group_cols).drop("mse")
    sink = start_snapshot_sink(metrics_df, f"{folder}/errors", trigger)
    return StreamJob([sink.query], sink.read)
