"""Outlier detection with interquartile range (IQR) fences. Fitting and applying are separate steps."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.operators.group_quantiles import quantiles_by_group
from fitmill.operators.lookup import join_lookup
from fitmill.operators.quantiles import approximate_quantiles, exact_quantiles
from fitmill.runtime import cached, materialize

QUARTILES = (0.25, 0.75)
# Distance from the quartiles to the fences, as a multiple of the IQR.
DEFAULT_IQR_MULTIPLIER = 1.5


@dataclass(frozen=True)
class Fence:
    """Outlier bounds for a column, where ``reach`` is the IQR multiplier.

    A fence fitted on no values has no bounds and rejects every row.
    """

    column: str
    q1: float | None
    q3: float | None
    reach: float = DEFAULT_IQR_MULTIPLIER

    @property
    def lower(self) -> float | None:
        return None if self.q1 is None else self.q1 - self.reach * (self.q3 - self.q1)

    @property
    def upper(self) -> float | None:
        return None if self.q1 is None else self.q3 + self.reach * (self.q3 - self.q1)

    def admits(self) -> Column:
        """Return a predicate that is true for values within the bounds, inclusive."""
        return (
            F.lit(False)
            if self.q1 is None
            else F.col(self.column).between(self.lower, self.upper)
        )


def fit_fences(
    df: DataFrame,
    columns: Sequence[str],
    *,
    approximate: bool = False,
    quantiles: tuple[float, float] = QUARTILES,
    iqr_multiplier: float = DEFAULT_IQR_MULTIPLIER,
) -> list[Fence]:
    """Fit a fence to each column in order, using only the rows within all previous fences."""
    quantile_fn = approximate_quantiles if approximate else exact_quantiles
    fences: list[Fence] = []
    with cached(
        df.select(*(F.col(column).cast("double") for column in columns))
    ) as values:
        for column in columns:
            q1, q3 = quantile_fn(
                values.filter(within_fences(fences)), [column], quantiles
            )[column].values
            fences.append(Fence(column, q1, q3, iqr_multiplier))
    return fences


def within_fences(fences: Iterable[Fence]) -> Column:
    """Return a predicate that is true for rows within every fence."""
    return reduce(operator.and_, (fence.admits() for fence in fences), F.lit(True))


def drop_outliers(df: DataFrame, columns: Sequence[str], **options) -> DataFrame:
    """Fit fences and keep the rows within them. ``options`` are passed to ``fit_fences``."""
    return df.filter(within_fences(fit_fences(df, columns, **options)))


def fences_by_group(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    iqr_multiplier: float = DEFAULT_IQR_MULTIPLIER,
) -> DataFrame:
    """Compute exact fences for each group and count the values below and above them.

    Columns: ``keys``, n_rows, q1, q3, lower_fence, upper_fence, n_below and n_above. Null values are
    ignored, and a null key forms its own group.
    """
    value = F.col(column)
    values = df.filter(value.isNotNull()).select(*keys, column)
    quartiles = quantiles_by_group(
        values, keys, column, dict(zip(("q1", "q3"), QUARTILES))
    ).drop("n_rows")
    offset = iqr_multiplier * (F.col("q3") - F.col("q1"))
    fences = quartiles.withColumns(
        {"lower_fence": F.col("q1") - offset, "upper_fence": F.col("q3") + offset}
    )
    return (
        join_lookup(values, materialize(fences, "fences"), keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.first(name).alias(name)
                for name in ("q1", "q3", "lower_fence", "upper_fence")
            ),
            F.count_if(value < F.col("lower_fence")).alias("n_below"),
            F.count_if(value > F.col("upper_fence")).alias("n_above"),
        )
    )
