"""Reproducible samples, splits, folds and shuffles.

Every random value is a hash of the seed and a key column, so results are independent of the physical
data layout and of task retries. Rows with the same key always get the same assignment.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitmill.errors import TrainingDataError
from fitmill.functions.columns import constant_array
from fitmill.functions.draws import keyed_hash, keyed_uniform

ROWS_PER_PILE = 16_384
MAX_PILES = 131_072


@dataclass(frozen=True)
class ClassCounts:
    """Row counts for the positive (label 1) and negative (label 0) classes."""

    n_positive: int
    n_negative: int

    @property
    def n_rows(self) -> int:
        return self.n_positive + self.n_negative


def count_classes(df: DataFrame, label: str) -> DataFrame:
    """Return a single row with n_rows, n_positive (label 1) and n_negative (label 0)."""
    return df.agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col(label) == 1).alias("n_positive"),
        F.count_if(F.col(label) == 0).alias("n_negative"),
    )


def require_both_classes(
    df: DataFrame, label: str, description: str = "the input"
) -> ClassCounts:
    """Count both classes and raise if either is missing. ``description`` names the dataset in the error."""
    _, n_positive, n_negative = count_classes(df, label).first()
    if not n_positive or not n_negative:
        raise TrainingDataError(
            f"Both classes are needed, but {description} has {n_positive} rows with {label} 1 "
            f"and {n_negative} with {label} 0"
        )
    return ClassCounts(n_positive, n_negative)


def sample_rows(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Sample each key independently with probability ``fraction``."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be between 0 and 1, not {fraction}")
    return df.filter(keyed_uniform(key, seed, "sample") < fraction)


def undersampling_condition(df: DataFrame, label: str, key: str, seed: int) -> Column:
    """Return a predicate that matches every positive row and, on average, as many negative rows."""
    counts = require_both_classes(df, label)
    is_sampled = (
        keyed_uniform(key, seed, "balance") < counts.n_positive / counts.n_negative
    )
    return (F.col(label) == 1) | ((F.col(label) == 0) & is_sampled)


def undersample(df: DataFrame, label: str, key: str, seed: int) -> DataFrame:
    """Balance the classes by undersampling the negatives, using one count and one filter with no shuffle."""
    return df.filter(undersampling_condition(df, label, key, seed))


def assign_split(
    key: str, train_share: float, seed: int, holdout: str = "test"
) -> Column:
    """Assign each key to 'train' with probability ``train_share``, and to ``holdout`` otherwise."""
    if not 0 <= train_share <= 1:
        raise ValueError(f"train_share must be between 0 and 1, not {train_share}")
    return F.when(keyed_uniform(key, seed, "split") < train_share, "train").otherwise(
        holdout
    )


def assign_fold(key: str, n_folds: int, seed: int) -> Column:
    """Assign each key a uniformly distributed fold index from 0 to ``n_folds - 1``."""
    if n_folds < 2:
        raise ValueError(f"n_folds must be at least 2, not {n_folds}")
    return F.pmod(keyed_hash(key, seed, "fold"), F.lit(n_folds)).cast("int")


def with_shuffle_position(
    df: DataFrame, key: str, seed: int, output_col: str = "shuffle_position"
) -> DataFrame:
    """Number rows with unique keys from 1 to n in random order, without a global sort.

    Rows are bucketed by a uniform random value, so the buckets are balanced. Each bucket is sorted
    independently, and its row numbers are offset by the total size of the preceding buckets.
    """
    n_buckets = min(MAX_PILES, df.count() // ROWS_PER_PILE + 1)
    bucketed_df = df.withColumn("_draw", keyed_uniform(key, seed, "shuffle"))
    bucketed_df = bucketed_df.withColumn(
        "_pile", (F.col("_draw") * n_buckets).cast("int")
    )
    sizes = dict(bucketed_df.groupBy("_pile").count().collect())
    offsets = constant_array(
        accumulate((sizes.get(bucket, 0) for bucket in range(n_buckets)), initial=0),
        "bigint",
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("_pile").orderBy("_draw", key)
    )
    return bucketed_df.withColumn(
        output_col, offsets[F.col("_pile")] + rank_in_bucket
    ).drop("_draw", "_pile")
