"""Load raw lines: accept those that match a layout, drop headers and quarantine the rest with a reject reason.

Each line is a row with line_id (unique, in read order), file_name and line_text.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.errors import RejectedLineError, wrap_read_errors, wrap_write_errors
from fitmill.runtime import create_scratch_folder
from fitmill.sources.layouts import BAD_NUMBER, BAD_SHAPE, BAD_TIME, LineLayout
from fitmill.sources.numbering import with_row_numbers

logger = logging.getLogger(__name__)

HEADER = "header"
REJECT_REASONS = (BAD_SHAPE, BAD_TIME, BAD_NUMBER)


@dataclass(frozen=True)
class LoadedLines:
    """The two subfolders of a load: ``outcome=accepted`` and ``outcome=rejected``."""

    stored: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """Valid rows, with line_id and the layout's columns."""
        return self.stored.filter("outcome = 'accepted'").drop(
            "file_name", "line_text", "reject_reason", "outcome"
        )

    @property
    def rejected(self) -> DataFrame:
        """Invalid lines, with their raw text and reject_reason."""
        return self.stored.filter("outcome = 'rejected'").select(
            "line_id", "file_name", "line_text", "reject_reason"
        )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as lines, numbered consecutively from 1 across files in file name order."""
    with wrap_read_errors(path):
        raw_df = spark.read.text(path).selectExpr(
            "_metadata.file_path AS file_name", "value AS line_text"
        )
        return with_row_numbers(raw_df, "line_id").select(
            "line_id", "file_name", "line_text"
        )


def first_line(lines: DataFrame) -> str | None:
    """Return the text of the line with the lowest ID. Looking up the ID first avoids a full scan of line_text."""
    first_id = lines.agg(F.min("line_id")).first()[0]
    first_row = lines.filter(F.col("line_id") == first_id).select("line_text").first()
    return first_row and first_row.line_text


def drop_header(lines: DataFrame) -> DataFrame:
    """Drop the first line and all exact duplicates of it."""
    return lines.filter(F.col("line_text") != first_line(lines))


def parse_lines(lines: DataFrame, layout: LineLayout, header: str | None) -> DataFrame:
    """Parse batch or streaming lines. Invalid lines that match the header get the reject_reason 'header'."""
    is_header = F.col("reject_reason").isNotNull() & (F.col("line_text") == header)
    return layout(lines).withColumn(
        "reject_reason", F.when(is_header, HEADER).otherwise(F.col("reject_reason"))
    )


def with_outcome(parsed_df: DataFrame) -> DataFrame:
    """Prepare parsed lines for storage: drop headers, add ``outcome`` and keep raw text only for rejected lines."""
    is_rejected = F.col("reject_reason").isNotNull()
    return parsed_df.filter(~F.col("reject_reason").eqNullSafe(HEADER)).withColumns(
        {
            "line_text": F.when(is_rejected, F.col("line_text")),
            "outcome": F.when(is_rejected, "rejected").otherwise("accepted"),
        }
    )


def load_lines(
    lines: DataFrame,
    layout: LineLayout,
    folder: str | None = None,
    *,
    strict: bool = False,
) -> LoadedLines:
    """Parse each line once and write accepted and rejected rows to a new folder, by default in scratch storage.

    Later passes read the typed columns instead of reparsing. With ``strict``, any rejected line fails
    the load.
    """
    spark = lines.sparkSession
    folder = folder or f"{create_scratch_folder(spark, 'load')}/lines"
    outcomes_df = with_outcome(parse_lines(lines, layout, first_line(lines)))
    with wrap_write_errors(folder):
        outcomes_df.write.partitionBy("outcome").parquet(folder)
    loaded = LoadedLines(spark.read.schema(outcomes_df.schema).parquet(folder))
    if n_rejected := loaded.rejected.count():
        if strict:
            bad_row = loaded.rejected.orderBy("line_id").first()
            raise RejectedLineError(
                f"Cannot load line {bad_row.line_id}, in {bad_row.file_name}: {bad_row.reject_reason}"
            )
        logger.info("Set %d unreadable lines aside in %s", n_rejected, folder)
    return loaded


def validate_files(lines: DataFrame, layout: LineLayout) -> DataFrame:
    """Return each file's total and accepted line counts, counts by reject reason and first invalid line ID."""
    reason = F.col("reject_reason")
    return (
        parse_lines(lines, layout, first_line(lines))
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(reason.isNull()).alias("n_accepted"),
            *(
                F.count_if(reason == name).alias(f"n_{name}")
                for name in (HEADER, *REJECT_REASONS)
            ),
            F.min(F.when(reason.isin(*REJECT_REASONS), F.col("line_id"))).alias(
                "first_bad_line_id"
            ),
        )
    )
