"""Declared schemas and readers for the Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.errors import wrap_read_errors

_COORDINATES = "pickup_longitude double, pickup_latitude double, dropoff_longitude double, dropoff_latitude double"
_COMPONENTS = ", ".join(f"v{i} double" for i in range(1, 29))
_LINE_SCHEMA = "line_id bigint, file_name string, line_text string"

SCHEMAS = {
    "taxi_trips": (
        "id string, fleet_id bigint, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
        f"passenger_count int, {_COORDINATES}, meter_flag string, trip_duration bigint"
    ),
    "trip_requests": (
        "id string, fleet_id bigint, pickup_datetime timestamp_ntz, "
        f"passenger_count int, {_COORDINATES}, meter_flag string"
    ),
    "card_transactions": f"txn_id bigint, time_sec double, {_COMPONENTS}, amount double, label int",
    "trip_lines": _LINE_SCHEMA,
    "request_lines": _LINE_SCHEMA,
    "card_lines": _LINE_SCHEMA,
    "fraud_models": "model_name string, intercept double, weights array<double>",
    "duration_trees": (
        "model_name string, "
        "nodes array<struct<node_id: bigint, feature: string, threshold: double, leaf_value: double>>"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Where a table lies in a data folder; it may be one file or a folder of files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids inferring it from the Parquet footers."""
    path = table_path(data_dir, name)
    with wrap_read_errors(path):
        return spark.read.schema(SCHEMAS[name]).parquet(path)


def with_row_id(df: DataFrame, id_col: str) -> DataFrame:
    """Add a surrogate key hashed from the source file and row index. ``df`` must be read directly from files.

    Duplicate rows get distinct keys. The keys are stable across task retries and require no shuffle.
    """
    return df.withColumn(
        id_col,
        F.xxhash64("_metadata.file_name", "_metadata.file_size", "_metadata.row_index"),
    )
