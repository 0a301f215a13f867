import math

import pytest
from pyspark.ml.feature import StandardScaler, VectorAssembler

from fitmill.operators.cleaning import (
    drop_incomplete,
    filter_finite,
    profile_missing_values,
)
from fitmill.operators.scaling import Scaler, fit_scaler
from fitmill.operators.summaries import compare_features, moments
from fitmill.runtime import create_local_dataframe
from tests.comparison import assert_same_rows


def column(spark, values, data_type="double"):
    return create_local_dataframe(
        spark, [(value,) for value in values], f"x {data_type}"
    )


def test_infinity_is_kept_by_drop_incomplete_and_removed_by_filter_finite(spark):
    df = column(spark, [1.0, math.nan, None, math.inf])
    assert_same_rows(drop_incomplete(df).collect(), [(1.0,), (math.inf,)])
    assert_same_rows(filter_finite(df, ["x"]).collect(), [(1.0,)])


def test_missing_value_profile_counts_rows_dropped_due_to_single_column(spark):
    rows = [(1.0, ""), (math.nan, "a"), (None, None), (-math.inf, None)]
    profile_df = profile_missing_values(
        create_local_dataframe(spark, rows, "x double, text string")
    )
    assert_same_rows(
        profile_df.collect(), [("x", 4, 1, 1, 1, 1), ("text", 4, 2, 0, 0, 1)]
    )


def test_scaling_matches_spark_ml(spark):
    df = VectorAssembler(inputCols=["x"], outputCol="v").transform(
        column(spark, [1, 2, 3, 4, 5, 6, 7, 100])
    )
    scaler = fit_scaler(df, "x")
    assert (scaler.mean, scaler.deviation) == pytest.approx((16, 34))
    scaled_df = (
        StandardScaler(inputCol="v", outputCol="ml", withMean=True)
        .fit(df)
        .transform(df)
    )
    for actual, expected in scaled_df.select(scaler.scaled(), "ml").collect():
        assert actual == pytest.approx(expected[0])


@pytest.mark.parametrize("copies", [1, 1001])
def test_constant_column_scales_to_zero(spark, copies):
    df = column(spark, [0.1] * copies + [None, math.inf])
    scaler = fit_scaler(df, "x")
    assert scaler.deviation == 0
    assert [row[0] for row in df.select(scaler.scaled()).collect()] == [
        0.0
    ] * copies + [None, None]


def test_scaler_has_no_statistics_when_all_values_are_missing(spark):
    assert fit_scaler(column(spark, [None, math.nan]), "x") == Scaler("x", None, None)


@pytest.mark.parametrize("offset", [0, 10**9, 10**18])
def test_variance_is_shift_invariant(spark, offset):
    result = moments(
        column(spark, [offset + 1, offset + 2, None, offset + 6], "bigint"), "x"
    ).first()
    assert result == pytest.approx((3, offset + 3, 14 / 3))


def test_moments_handle_full_bigint_range_without_overflow(spark):
    result = moments(column(spark, [2**63 - 1, -(2**63)], "bigint"), "x").first()
    assert result.variance == pytest.approx(2.0**126)


def test_training_range_bounds_are_inclusive(spark):
    result_df = compare_features(
        column(spark, [1, 3]), column(spark, [0, 1, 3, 8]), ["x"]
    )
    assert_same_rows(result_df.collect(), [("x", 2, 4, 2.0, 3.0, 1.0, 3.0, 2)])
