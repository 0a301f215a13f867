"""Ingest CSV files into typed tables and report data quality issues."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.domains.payments import payment_layout
from fitmill.domains.trips import (
    LOADED_REQUEST_COLUMNS,
    LOADED_TRIP_COLUMNS,
    request_layout,
    trip_layout,
)
from fitmill.operators.cleaning import profile_missing_values
from fitmill.sources.csv_files import export_csv, read_csv_inferred
from fitmill.sources.lines import (
    REJECT_REASONS,
    parse_lines,
    drop_header,
    first_line,
    load_lines,
    validate_files,
)
from fitmill.sources.tables import read_table

LAYOUTS = {
    "card_lines": payment_layout,
    "trip_lines": trip_layout,
    "request_lines": request_layout,
}
TYPED_TABLES = ("card_transactions", "taxi_trips", "trip_requests")


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the trips as CSV files with headers and read them back losslessly with schema inference."""
    trips_df = read_table(spark, data_dir, "taxi_trips")
    return read_csv_inferred(spark, export_csv(trips_df), convert_to=trips_df.schema)


def text_scan_without_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip lines with all header rows removed, including those repeated by concatenated exports."""
    return drop_header(read_table(spark, data_dir, "trip_lines"))


def load_transactions(
    spark: SparkSession, data_dir: str, folder: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the parseable payment lines as 29 features and a label. See ``load_lines`` for the options."""
    return load_lines(
        read_table(spark, data_dir, "card_lines"), payment_layout, folder, strict=strict
    ).accepted


def load_labeled_trips(
    spark: SparkSession, data_dir: str, folder: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the parseable trip lines with their ten features and duration. See ``load_lines`` for the options."""
    result = load_lines(
        read_table(spark, data_dir, "trip_lines"), trip_layout, folder, strict=strict
    )
    return result.accepted.select(*LOADED_TRIP_COLUMNS)


def load_unlabeled_trips(
    spark: SparkSession, data_dir: str, folder: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the parseable request lines with the features used in training. See ``load_lines`` for the options."""
    result = load_lines(
        read_table(spark, data_dir, "request_lines"),
        request_layout,
        folder,
        strict=strict,
    )
    return result.accepted.select(*LOADED_REQUEST_COLUMNS)


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many lines of each source file are valid and why the rest would fail a strict load."""
    return _union_table_reports(
        LAYOUTS,
        lambda table: validate_files(
            read_table(spark, data_dir, table), LAYOUTS[table]
        ),
    )


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected line with its source file and reject reason, to report back to the data provider."""

    def get_rejected_lines(table: str) -> DataFrame:
        lines_df = read_table(spark, data_dir, table)
        parsed_df = parse_lines(lines_df, LAYOUTS[table], first_line(lines_df))
        return parsed_df.filter(F.col("reject_reason").isin(*REJECT_REASONS)).select(
            *lines_df.columns, "reject_reason"
        )

    return _union_table_reports(LAYOUTS, get_rejected_lines)


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values per column of the typed tables, including rows dropped due to that column alone."""
    return _union_table_reports(
        TYPED_TABLES,
        lambda table: profile_missing_values(read_table(spark, data_dir, table)),
    )


def _union_table_reports(
    tables: Iterable[str], build_report: Callable[[str], DataFrame]
) -> DataFrame:
    reports = [
        build_report(table).select(F.lit(table).alias("table_name"), "*")
        for table in tables
    ]
    return reduce(DataFrame.unionByName, reports)
