"""Feature engineering, cleaning, profiling and dataset splitting for the taxi trips."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.domains.trips import (
    CALENDAR_FEATURES,
    COORDINATES,
    DISTANCE,
    DURATION,
    FEATURES,
    N_FOLDS,
    SPLIT_SEED,
    TRAIN_FRACTION,
    clean_trips,
    is_complete,
    has_positive_measures,
    is_scorable,
    valid_trips,
    with_features,
)
from fitmill.operators.funnel import cleaning_funnel
from fitmill.operators.outliers import fences_by_group, fit_fences, within_fences
from fitmill.operators.quantiles import (
    Quantiles,
    approximate_quantiles,
    exact_quantiles,
)
from fitmill.operators.sampling import assign_fold, assign_split
from fitmill.operators.summaries import compare_features, moments
from fitmill.runtime import create_local_dataframe, with_constants
from fitmill.sources.tables import read_table

QUARTILE_PERCENTS = (25, 50, 75)
CLEANING_RECIPES = {
    "duration_first": ("complete", "positive", "duration", "distance"),
    "distance_first": ("complete", "positive", "distance", "duration"),
    "fences_only": ("complete", "distance", "duration"),
}


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar features and distance for all trips and requests, using the same logic for both."""
    trips = read_table(spark, data_dir, "taxi_trips").withColumn(
        "origin", F.lit("trip")
    )
    requests = read_table(spark, data_dir, "trip_requests").withColumn(
        "origin", F.lit("request")
    )
    return with_features(trips.unionByName(requests, allowMissingColumns=True)).select(
        "origin",
        "id",
        "pickup_datetime",
        *CALENDAR_FEATURES,
        "pickup_day_of_week",
        "passenger_count",
        *COORDINATES,
        DISTANCE,
        DURATION,
    )


def filter_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that are valid for training: complete, with positive distance, passenger count and duration."""
    trips = valid_trips(read_table(spark, data_dir, "taxi_trips"))
    return trips.select("id", "pickup_datetime", "passenger_count", DISTANCE, DURATION)


def iqr_filter_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose distance is within the exact IQR fences, along with the fence values."""
    distances = with_features(read_table(spark, data_dir, "taxi_trips")).select(
        "id", DISTANCE
    )
    (fence,) = fit_fences(distances, [DISTANCE])
    return with_constants(
        distances.filter(fence.admits()),
        {"lower_fence": fence.lower, "upper_fence": fence.upper},
    )


def iqr_filter_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid training trips after removing distance outliers and then duration outliers."""
    return clean_trips(read_table(spark, data_dir, "taxi_trips")).select(
        "id", "pickup_datetime", DISTANCE, DURATION
    )


def iqr_filter_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each valid trip is within approximate IQR fences, fitted on duration and then distance."""
    trips = valid_trips(read_table(spark, data_dir, "taxi_trips")).select(
        "id", DISTANCE, DURATION
    )
    duration_fence, distance_fence = fit_fences(
        trips, [DURATION, DISTANCE], approximate=True
    )
    quartiles = {
        "duration_q1": duration_fence.q1,
        "duration_q3": duration_fence.q3,
        "distance_q1": distance_fence.q1,
        "distance_q3": distance_fence.q3,
    }
    return with_constants(trips, quartiles).withColumn(
        "kept", within_fences([duration_fence, distance_fence])
    )


def iqr_fences_by_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact IQR fences and outlier counts for duration per fleet, to help detect faulty meters."""
    trips = read_table(spark, data_dir, "taxi_trips")
    return fences_by_group(trips, ["fleet_id"], DURATION).withColumnRenamed(
        "n_rows", "n_trips"
    )


def trip_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the IQR fences and the number of trips dropped at each stage of the three cleaning recipes."""
    stage_inputs = with_features(read_table(spark, data_dir, "taxi_trips")).select(
        is_complete().alias("complete"),
        has_positive_measures().alias("positive"),
        F.col(DISTANCE).alias("distance"),
        F.col(DURATION).cast("double").alias("duration"),
    )
    return cleaning_funnel(stage_inputs, CLEANING_RECIPES)


def label_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean (baseline prediction) and variance (baseline MSE) of trip duration."""
    trips = read_table(spark, data_dir, "taxi_trips")
    return moments(trips, DURATION).toDF("n_rows", "mean_duration", "variance_duration")


def quantiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact, interpolated quartiles of duration and distance over all trips."""
    return _quartile_table(spark, data_dir, exact_quantiles)


def quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of duration and distance in a single pass, with bounded rank error."""
    return _quartile_table(spark, data_dir, approximate_quantiles)


def _quartile_table(
    spark: SparkSession, data_dir: str, measure: Callable[..., dict[str, Quantiles]]
) -> DataFrame:
    trips = with_features(read_table(spark, data_dir, "taxi_trips"))
    quantiles_by_column = measure(
        trips, [DURATION, DISTANCE], [percent / 100 for percent in QUARTILE_PERCENTS]
    )
    rows = (
        (column, percent, quantiles.n_values, value)
        for column, quantiles in quantiles_by_column.items()
        for percent, value in zip(QUARTILE_PERCENTS, quantiles.values)
    )
    return create_local_dataframe(
        spark, rows, "measure string, percent int, n_values bigint, quantile double"
    )


def trip_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean distance and mean duration of the cleaned trips by pickup hour."""
    return (
        clean_trips(read_table(spark, data_dir, "taxi_trips"))
        .groupBy("pickup_hour")
        .agg(
            F.count("*").alias("n_trips"),
            F.avg(DISTANCE).alias("mean_distance_km"),
            F.avg(DURATION).alias("mean_duration"),
        )
    )


def train_scoring_feature_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare features between the cleaned trips and all scorable requests, to show where a model extrapolates."""
    training = clean_trips(read_table(spark, data_dir, "taxi_trips"))
    scoring = with_features(
        read_table(spark, data_dir, "trip_requests").filter(is_scorable())
    )
    return compare_features(training, scoring, FEATURES)


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    train_share: float = TRAIN_FRACTION,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Assign trips to a reproducible train/test split, keyed by id so duplicates cannot leak into the test set."""
    dataset = assign_split("id", train_share, seed).alias("dataset")
    return read_table(spark, data_dir, "taxi_trips").select(
        "id", "pickup_datetime", DURATION, dataset
    )


def kfold_assign(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS, seed: int = SPLIT_SEED
) -> DataFrame:
    """Assign each trip to a reproducible cross-validation fold. Rows with the same id are in the same fold."""
    fold = assign_fold("id", n_folds, seed).alias("fold")
    return read_table(spark, data_dir, "taxi_trips").select(
        "id", "pickup_datetime", DURATION, fold
    )
