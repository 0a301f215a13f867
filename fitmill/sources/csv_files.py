"""Lossless reading and writing of CSV files with headers."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from fitmill.errors import InputError, wrap_read_errors, wrap_write_errors
from fitmill.functions.columns import quoted
from fitmill.runtime import create_scratch_folder

logger = logging.getLogger(__name__)

# Standard CSV: quotes are escaped by doubling, and backslashes and surrounding whitespace are preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_csv(
    df: DataFrame,
    path: str,
    *,
    single_file: bool = False,
    folder_per: Sequence[str] = (),
) -> None:
    """Write CSV files with headers to a new folder, partitioned by ``folder_per``. Nulls become empty fields.

    ``single_file`` writes each folder from a single task, so use it only for small outputs.
    """
    if single_file:
        df = df.repartition(*folder_per) if folder_per else df.repartition(1)
    writer = df.write.options(
        **CSV_OPTIONS,
        timestampNTZFormat=TIMESTAMP_FORMAT,
        partitionOverwriteMode="static",
    )
    with wrap_write_errors(path):
        writer.partitionBy(*folder_per).csv(path)


def export_csv(df: DataFrame) -> str:
    """Write a DataFrame as CSV files with headers to a new scratch folder and return its path."""
    path = f"{create_scratch_folder(df.sparkSession, 'export')}/csv"
    write_csv(df, path)
    return path


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    *,
    aliases: Mapping[str, str] | None = None,
    optional: Collection[str] = (),
) -> DataFrame:
    """Read the columns in ``schema`` by header name, ignoring order and case.

    ``aliases`` maps alternative lowercase header names to columns, and ``optional`` columns may be
    missing. Other fields are never parsed. A value of the wrong type or a file with a mismatched
    header fails the job that reads it.
    """
    types = {field.name: field.dataType for field in StructType.fromDDL(schema)}
    header = read_header(spark, path)
    columns = normalize_column_names(header, aliases or {})
    if missing := [
        column for column in types if column not in columns and column not in optional
    ]:
        raise InputError(f"Cannot read {path}: its header lacks the columns {missing}")
    raw_df = _read_as_strings(spark, path, header).toDF(*columns)
    return raw_df.select(
        *(
            _strict_cast(column, data_type)
            for column, data_type in types.items()
            if column in columns
        )
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names as they appear in the header."""
    with wrap_read_errors(path):
        return spark.read.options(**CSV_OPTIONS).csv(path).columns


def normalize_column_names(
    header: Sequence[str], aliases: Mapping[str, str]
) -> list[str]:
    """Trim and lowercase the header names, then resolve aliases."""
    return [
        aliases.get(name, name)
        for name in (raw_name.strip().lower() for raw_name in header)
    ]


def read_numeric_csv(
    spark: SparkSession, path: str, header: Sequence[str]
) -> DataFrame:
    """Read every column in ``header`` as a double, with the same strict validation as ``read_csv``."""
    return _read_as_strings(spark, path, header).select(
        *(_strict_cast(name, DoubleType()) for name in header)
    )


def _read_as_strings(
    spark: SparkSession, path: str, header: Sequence[str]
) -> DataFrame:
    return _read_with_schema(
        spark, path, StructType([StructField(name, StringType()) for name in header])
    )


def _strict_cast(column: str, data_type: DataType) -> Column:
    """Cast a column, failing on invalid values. Unlike the CSV reader, accept all common NaN and infinity spellings."""
    text = F.col(quoted(column))
    error_msg = F.concat(
        F.lit(f"{column} must be of type {data_type.simpleString()}, but holds: "), text
    )
    return F.when(
        text.isNotNull(), F.coalesce(text.try_cast(data_type), F.raise_error(error_msg))
    ).alias(column)


def infer_csv_schema(spark: SparkSession, path: str) -> StructType:
    """Infer the schema from the header and all values in one pass, treating timestamps as ``TimestampNTZType``.

    Spark would otherwise apply the session time zone, which shifts times that fall in a daylight saving gap.
    """
    with wrap_read_errors(path):
        inferred = (
            spark.read.options(**CSV_OPTIONS, inferSchema=True, preferDate=False)
            .csv(path)
            .schema
        )
    ntz_types = {TimestampType(): TimestampNTZType()}
    return StructType(
        [
            StructField(field.name, ntz_types.get(field.dataType, field.dataType))
            for field in inferred
        ]
    )


def read_csv_inferred(
    spark: SparkSession, path: str, convert_to: StructType | None = None
) -> DataFrame:
    """Read CSV files with an inferred schema, log that schema, and optionally cast to ``convert_to``.

    Columns with a string target type are read verbatim, so an ID such as 007 keeps its leading zeros.
    """
    schema = infer_csv_schema(spark, path)
    logger.info("Inferred types of %s: %s", path, schema.simpleString())
    if convert_to is None:
        return _read_with_schema(spark, path, schema)
    string_fields = {
        field.name: field for field in convert_to if field.dataType == StringType()
    }
    df = _read_with_schema(
        spark,
        path,
        StructType([string_fields.get(field.name, field) for field in schema]),
    )
    return df.select(
        *(F.col(quoted(field.name)).cast(field.dataType) for field in convert_to)
    )


def _read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    with wrap_read_errors(path):
        return (
            spark.read.options(**CSV_OPTIONS, mode="FAILFAST", enforceSchema=False)
            .schema(schema)
            .csv(path)
        )
