"""Backfill a streaming job's tables by replaying a stored table as a stream."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from fitmill.runtime import commit_folder, list_committed_folders, useful_tasks
from fitmill.sources.tables import SCHEMAS, read_table, table_path

DEFAULT_BATCHES = 3


def stream_folder(
    spark: SparkSession, folder: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Stream existing and new Parquet files from a directory, using the table's declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    job_folder: str,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream a stored table in several micro-batches so that an interrupted backfill can resume.

    A table with enough files is read in place. Each batch needs at least one file, so a table with too few
    is split first. The split files are stored in the job directory and reused on restart.
    """
    df = read_table(spark, data_dir, table_name)
    source_path = table_path(data_dir, table_name)
    if len(df.inputFiles()) < max(n_batches, 2):
        staging_dir = f"{job_folder}/input"
        source_path = next(
            iter(list_committed_folders(spark, staging_dir)), None
        ) or _split_into_batch_files(df, staging_dir, n_batches)
        df = spark.read.schema(df.schema).parquet(source_path)
    return stream_folder(
        spark, source_path, table_name, max(1, len(df.inputFiles()) // n_batches)
    )


def _split_into_batch_files(df: DataFrame, staging_dir: str, n_batches: int) -> str:
    """Write the rows to enough files for each batch to use the available cores."""
    rows_per_batch = math.ceil(df.count() / n_batches)
    rows_per_file = math.ceil(
        rows_per_batch / useful_tasks(df.sparkSession, rows_per_batch)
    )
    return commit_folder(
        df.write.option("maxRecordsPerFile", rows_per_file), staging_dir, "pieces"
    )
