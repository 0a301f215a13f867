"""Run a pipeline of corpus stages, checkpointing each result so that an interrupted run can resume."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.errors import wrap_write_errors
from fitmill.llm.tables import read_corpus_table
from fitmill.runtime import commit_folder, list_committed_folders

log = logging.getLogger(__name__)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


@dataclass(frozen=True)
class StageResult:
    """A stage's Parquet path, its input and output row counts, and whether an earlier run's output was reused."""

    name: str
    path: str
    rows_in: int
    rows_out: int
    reused: bool


def run_resumably(
    spark: SparkSession,
    stages: Sequence[Stage],
    data_dir: str,
    folder: str,
    side_tables: Sequence[str] = (),
) -> Iterator[StageResult]:
    """Apply the stages to the ``documents`` table in ``data_dir``, checkpointing each result under ``folder``.

    A checkpoint is reused if it was committed with the same sequence of stage names and the same files for
    ``documents`` and ``side_tables``. Code and config changes are not detected, so use a new folder for those.
    Nothing is deleted, and partial output from a failed attempt is never read.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    inputs = [docs, *(read_corpus_table(spark, data_dir, name) for name in side_tables)]
    lineage = [_fingerprint_table_files(table) for table in inputs]
    n_rows = docs.count()
    for stage_number, (name, stage) in enumerate(stages, 1):
        lineage.append(name)
        stage_dir = f"{folder}/{stage_number}-{name}-{uuid.uuid5(uuid.NAMESPACE_OID, repr(lineage)).hex[:12]}"
        if committed := list_committed_folders(spark, stage_dir):
            path = committed[0]
        else:
            output = stage(spark, docs, data_dir)
            with wrap_write_errors(stage_dir):
                path = commit_folder(output.write, stage_dir, "attempt")
        docs = spark.read.parquet(path)
        result = StageResult(name, path, n_rows, docs.count(), bool(committed))
        log.info(
            "%s kept %d of %d documents in %s",
            name,
            result.rows_out,
            result.rows_in,
            path,
        )
        n_rows = result.rows_out
        yield result


def _fingerprint_table_files(table: DataFrame) -> int | None:
    """Hash the paths, sizes and modification times of a table's non-empty files, without reading any data column."""
    files = table.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).distinct()
    return files.agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0]
