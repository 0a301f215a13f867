"""Publish predicted trip durations as headed ``id,trip_duration`` CSV files."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitmill.errors import OutputError, wrap_read_errors, wrap_write_errors
from fitmill.runtime import list_committed_folders, output_path, path_exists, write_file
from fitmill.sources.csv_files import CSV_OPTIONS, write_csv

logger = logging.getLogger(__name__)

# Characters Spark escapes in partition folder names, and its default partition name for empty values.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]""")
_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"

_VERSION_PATTERN = re.compile(r"/edition-(\d+)-\w+$")
_PUBLISHED = "_PUBLISHED"


@dataclass(frozen=True)
class PredictionFolder:
    """Prediction output folder. By default, writes go directly to ``path``, which must not exist. Nothing is deleted.

    With ``supersede``, each write creates a numbered version under ``path`` and marks it as published once
    complete. The latest published version supersedes all earlier output, so readers never see mixed versions and
    a failed write leaves the last good version current. With ``per_model``, output is partitioned by
    model_name. ``single_file`` is passed to ``write_csv``.
    """

    path: str
    supersede: bool = False
    single_file: bool = False
    per_model: bool = False

    @classmethod
    def standing(cls, spark: SparkSession, data_dir: str, job: str) -> PredictionFolder:
        """Return a job's persistent output folder for ``data_dir``, where each run supersedes the previous one."""
        return cls(output_path(spark, data_dir, f"{job}-predictions"), supersede=True)

    def check(self, spark: SparkSession) -> None:
        """Fail fast, before a long training run, if ``path`` already exists and ``supersede`` is disabled."""
        if not self.supersede and path_exists(spark, self.path):
            raise OutputError(
                f"Cannot write {self.path}: it already exists, and is not to be superseded"
            )

    def write(self, scored_df: DataFrame, model_names: Iterable[str] = ()) -> None:
        """Write the id and prediction of each row in ``scored_df`` as CSV.

        With ``per_model``, any of ``model_names`` without rows still gets a partition with a header-only file.
        """
        spark = scored_df.sparkSession
        partition_cols = ["model_name"] if self.per_model else []
        predictions_df = scored_df.select(
            *partition_cols, "id", F.col("prediction").alias("trip_duration")
        )
        with wrap_write_errors(self.path):
            target = self._next_edition(spark) if self.supersede else self.path
            write_csv(
                predictions_df,
                target,
                single_file=self.single_file,
                folder_per=partition_cols,
            )
            for name in model_names if self.per_model else ():
                escaped = (
                    _PARTITION_ESCAPE_PATTERN.sub(
                        lambda match: f"%{ord(match[0]):02X}", name
                    )
                    or _DEFAULT_PARTITION_NAME
                )
                if not path_exists(spark, folder := f"{target}/model_name={escaped}"):
                    write_file(spark, f"{folder}/part-00000.csv", b"id,trip_duration\n")
            if self.supersede:
                write_file(spark, f"{target}/{_PUBLISHED}", b"")
        logger.info("Published predictions in %s", target)

    def current(self, spark: SparkSession) -> str:
        """Return the path of the latest published version, or ``path`` itself if there is none."""
        return max(
            list_committed_folders(spark, self.path, _PUBLISHED), default=self.path
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current predictions. IDs and model names are never null, so empty ones become empty strings."""
        partition_ddl = "model_name string, " if self.per_model else ""
        schema = StructType.fromDDL(f"{partition_ddl}id string, trip_duration double")
        with wrap_read_errors(self.path):
            predictions_df = (
                spark.read.options(**CSV_OPTIONS)
                .schema(schema)
                .csv(self.current(spark))
            )
        return predictions_df.select(*schema.names).fillna("")

    def _next_edition(self, spark: SparkSession) -> str:
        """Return the next version's path. A random suffix avoids collisions with failed or concurrent writes."""
        latest = _VERSION_PATTERN.search(self.current(spark))
        return f"{self.path}/edition-{int(latest[1]) + 1 if latest else 1:08d}-{uuid.uuid4().hex[:8]}"
