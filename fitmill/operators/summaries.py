"""Summary statistics for labels and features, each computed with a single aggregation per table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitmill.functions.columns import constant_array, quoted
from fitmill.runtime import create_local_dataframe


def moments(df: DataFrame, column: str) -> DataFrame:
    """Return n_rows, mean and population variance of a column's non-null values, or 0, 0 and null if it has none.

    The variance is computed on data shifted by one of its values, so a large common offset loses no precision.
    """
    value = F.col(column)
    non_null_df = df.select(value).filter(value.isNotNull())
    shift = F.lit((non_null_df.first() or [0])[0])
    shifted_value = F.coalesce(
        F.try_subtract(value, shift).cast("double"), value.cast("double") - shift
    )
    return non_null_df.agg(
        F.count("*").alias("n_rows"),
        F.coalesce(F.avg(value), F.lit(0.0)).alias("mean"),
        F.var_pop(shifted_value).alias("variance"),
    )


def feature_means(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return each group's feature means in long format: ``keys``, feature, n_rows and mean_value."""
    mean_vector = F.expr(_per_feature_agg_sql("avg({})", features))
    means_df = df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), mean_vector.alias("means")
    )
    return means_df.select(
        "*", F.posexplode("means").alias("position", "mean_value")
    ).select(
        *keys,
        constant_array(features, "string")[F.col("position")].alias("feature"),
        "n_rows",
        "mean_value",
    )


def compare_features(
    train_df: DataFrame, scoring_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Report per-feature row counts and means for both tables, the training range and out-of-range scoring counts."""
    n_train, train_means, train_mins, train_maxs = train_df.selectExpr(
        "count(*)",
        *(
            _per_feature_agg_sql(template, features)
            for template in ("avg({})", "min({})", "max({})")
        ),
    ).first()
    out_of_range_sql = ", ".join(
        (
            "0L"
            if low is None
            else f"count_if({quoted(name)} NOT BETWEEN double('{low}') AND double('{high}'))"
        )
        for name, low, high in zip(features, train_mins, train_maxs)
    )
    n_scoring, scoring_means, n_outside = scoring_df.selectExpr(
        "count(*)",
        _per_feature_agg_sql("avg({})", features),
        f"array({out_of_range_sql})",
    ).first()
    return create_local_dataframe(
        train_df.sparkSession,
        (
            (name, n_train, n_scoring, *stats)
            for name, *stats in zip(
                features, train_means, scoring_means, train_mins, train_maxs, n_outside
            )
        ),
        "feature string, n_train bigint, n_scoring bigint, train_mean double, scoring_mean double, "
        "train_min double, train_max double, n_outside bigint",
    )


def _per_feature_agg_sql(template: str, features: Sequence[str]) -> str:
    """Build a SQL array expression that applies the aggregate in ``template`` to each feature."""
    return (
        "array("
        + ", ".join(template.format(f"double({quoted(name)})") for name in features)
        + ")"
    )
