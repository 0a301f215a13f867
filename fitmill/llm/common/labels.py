"""Clean manual document labels and sample training data for classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.llm.common.expressions import hash_uniform
from fitmill.runtime import materialize


def clean_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``(doc_id, label)`` row per document labelled 0 or 1, dropping documents labelled both."""
    valid_df = labels.filter(F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1))
    min_max_df = valid_df.groupBy("doc_id").agg(
        F.min(label_col).alias("label"), F.max(label_col).alias("highest")
    )
    return min_max_df.filter("label = highest").select(
        "doc_id", F.col("label").cast("int")
    )


def is_held_out() -> Column:
    """Flag the 25% of documents whose labels classifier queries exclude from training and reserve for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def sample_by_id(df: DataFrame, max_rows: int, sample_name: str) -> DataFrame:
    """Sample up to ``max_rows`` narrow rows by ``doc_id`` hash, materialize them and add a broadcast hint."""
    sample_key = hash_uniform(sample_name, "doc_id")
    candidates_df = df.filter(sample_key < 2 * max_rows / max(df.count(), 1))
    return F.broadcast(
        materialize(candidates_df.orderBy(sample_key).limit(max_rows), sample_name)
    )
