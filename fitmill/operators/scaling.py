"""Standardize columns and assemble feature arrays for model training."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.functions.columns import double_array
from fitmill.functions.numeric import all_finite
from fitmill.operators.cleaning import filter_finite


@dataclass(frozen=True)
class Scaler:
    """The mean and sample standard deviation of a column; both are None if it had no finite values."""

    column: str
    mean: float | None
    deviation: float | None

    def scaled(self) -> Column:
        """Return the standardized value: 0 if the column was constant, and null for non-finite input."""
        z_score = (
            (F.col(self.column) - self.mean) / self.deviation
            if self.deviation
            else F.lit(0.0)
        )
        return F.when(all_finite([self.column]), z_score)


def fit_scaler(df: DataFrame, column: str) -> Scaler:
    """Compute the mean and sample standard deviation of a column's finite values."""
    stddev = F.when(F.min(column) == F.max(column), 0.0).otherwise(
        F.stddev_samp(column)
    )
    return Scaler(
        column, *filter_finite(df, [column]).agg(F.avg(column), stddev).first()
    )


def assemble_examples(
    df: DataFrame, features: Sequence[str], label: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, ``label`` as a double, and a dense array of ``features`` in the given order."""
    return df.select(
        *keep,
        F.col(label).cast("double").alias("label"),
        double_array(features).alias("features"),
    )
