"""Schemas and readers for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fitmill.errors import InputError, wrap_read_errors
from fitmill.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table. All columns in its schema are required; extra columns and wider types are allowed."""
    return read_parquet(
        spark, table_path(data_dir, name), *StructType.fromDDL(SCHEMAS[name]).names
    )


def read_parquet(spark: SparkSession, path: str, *required_columns: str) -> DataFrame:
    """Read a Parquet table with all its columns, raising ``InputError`` if any of ``required_columns`` is missing."""
    with wrap_read_errors(path):
        table = spark.read.parquet(path)
    if missing := [
        column for column in required_columns if column not in table.columns
    ]:
        raise InputError(f"Cannot read {path}: it lacks the columns {missing}")
    return table
