"""Error metrics for regression predictions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitmill.operators.group_quantiles import quantiles_by_group
from fitmill.operators.lookup import join_lookup

BUCKETS_PER_RANK = 16


def regression_metrics(
    scored: DataFrame,
    label: str,
    keys: Sequence[str] = (),
    prediction: str = "prediction",
) -> DataFrame:
    """Compute n_rows, mse, rmse, mae and r2 over rows that have both a label and a prediction.

    r2 compares the error with the label variance within the group, and is null if the labels are
    constant. This is a single aggregation, so ``scored`` may be a streaming DataFrame.
    """
    actual = F.col(label).cast("double")
    error = F.col(prediction) - actual
    mse = F.avg(error * error)
    return (
        scored.filter(error.isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            mse.alias("mse"),
            F.sqrt(mse).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
            F.when(
                F.min(actual) < F.max(actual), 1 - F.try_divide(mse, F.var_pop(actual))
            ).alias("r2"),
        )
    )


def error_quantiles(
    scored: DataFrame,
    label: str,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    prediction: str = "prediction",
) -> DataFrame:
    """Compute n_rows, rmse, mae and the named exact quantiles of the absolute error, which are robust to outliers."""
    errors = scored.select(
        *keys, F.abs(F.col(prediction) - F.col(label)).alias("abs_error")
    )
    aggregates = [
        F.expr("sqrt(avg(abs_error * abs_error)) AS rmse"),
        F.avg("abs_error").alias("mae"),
    ]
    return quantiles_by_group(errors, keys, "abs_error", quantiles, *aggregates)


def largest_errors(
    scored: DataFrame,
    label: str,
    keys: Sequence[str],
    tie_breakers: Sequence[str],
    top_n: int,
    prediction: str = "prediction",
) -> DataFrame:
    """Return the ``top_n`` rows with the largest absolute error per group, numbered from 1 in error_rank.

    The first pass hashes each group's rows into buckets and takes the maximum error per bucket. The
    ``top_n``-th largest maximum is a lower bound for the result, so the second pass sorts only the few rows
    at or above it. If many rows tie at the bound, Spark applies the limit within each task before shuffling.
    """
    error = F.abs(F.col(prediction) - F.col(label))
    bucket = F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), F.lit(BUCKETS_PER_RANK * top_n)
    )
    lower_bounds = (
        scored.select(*keys, bucket.alias("_pile"), error.alias("_error"))
        .groupBy(*keys, "_pile")
        .agg(F.max("_error").alias("_error"))
        .groupBy(*keys)
        .agg(
            F.get(F.sort_array(F.collect_list("_error"), asc=False), top_n - 1).alias(
                "_floor"
            )
        )
    )
    candidates = (
        join_lookup(scored, lower_bounds, keys)
        .filter(error >= F.coalesce("_floor", F.lit(0)))
        .drop("_floor")
    )
    rank_window = Window.partitionBy(*keys).orderBy(error.desc(), *tie_breakers)
    return candidates.withColumn("error_rank", F.row_number().over(rank_window)).filter(
        F.col("error_rank") <= top_n
    )
