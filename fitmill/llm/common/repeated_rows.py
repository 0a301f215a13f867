"""Helpers to prevent task skew caused by heavily duplicated rows with the same ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitmill.llm.common.tasks import unique_column_name


def has_duplicate_ids(docs: DataFrame) -> bool:
    """Return whether any ``doc_id``, including null, is duplicated. Only that column is read."""
    return not docs.groupBy("doc_id").count().filter("count > 1").isEmpty()


def deduplicate_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one arbitrary row per key. Rows are deduplicated map-side, so each task shuffles a key only once."""
    row_number_col = unique_column_name(df, "copy")
    numbered_df = df.withColumn(
        row_number_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    )
    return numbered_df.filter(F.col(row_number_col) == 1).drop(row_number_col)
