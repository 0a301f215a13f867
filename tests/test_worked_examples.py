"""Test reports against hand-computed expected values on a small dataset."""

import math
from datetime import datetime

import pytest

from fitmill.domains.trips import DURATION, clean_trips
from fitmill.operators.trees.model import TreeLimits
from fitmill.operators.trees.split_listing import score_all_splits
from fitmill.plans import tree_scoring, tree_training, trip_preparation
from fitmill.runtime import create_local_dataframe
from fitmill.sources.tables import SCHEMAS, read_table, table_path
from tests.comparison import assert_same_rows

KM_PER_DEGREE = 6371 * math.pi / 180


def trip(fleet, month, passengers, duration, degrees=0.01):
    return (
        "id",
        fleet,
        datetime(2024, month, 1, 8),
        None,
        passengers,
        0.0,
        0.0,
        0.0,
        degrees,
        "N",
        duration,
    )


# Twelve typical trips; the last two fall in the latest month.
TYPICAL_TRIPS = [
    *(trip(1, 1, 1, duration) for duration in (100, 100, 100, 200, 200)),
    *(trip(2, 1, 3, duration) for duration in (300, 300, 400, 400, 400)),
    trip(1, 4, 1, 200),
    trip(2, 4, 3, 300),
]
EDGE_CASE_TRIPS = [
    trip(1, 1, 1, None),
    trip(1, 1, 0, 250),
    trip(2, 1, 3, 5000),
    trip(None, 1, 1, 250, degrees=1.0),
]
STUMP = [
    (1, "passenger_count", 2.0, None),
    (2, None, None, 100.0),
    (3, None, None, 400.0),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by-hand")
    for table, rows in (
        ("taxi_trips", TYPICAL_TRIPS + EDGE_CASE_TRIPS),
        ("duration_trees", [("stump", STUMP)]),
    ):
        create_local_dataframe(spark, rows, SCHEMAS[table]).write.parquet(
            table_path(data_dir, table)
        )
    return str(data_dir)


def test_running_label_moments(spark, folder):
    moments_df = (
        tree_training.running_label_moments(spark, folder)
        .filter("feature = 'passenger_count'")
        .drop("feature")
    )
    totals = (12, 3000.0, 900_000.0)
    assert_same_rows(
        moments_df.collect(),
        [(1.0, 6, 900.0, 150_000.0, *totals), (3.0, *totals, *totals)],
    )


def test_split_scores(spark, folder):
    # Splitting on passenger count leaves each trip 50 seconds from its child node's mean. Splitting on month gives
    # sums of squared errors of 145,000 and 5,000, but one child has only two trips.
    by_passengers = ("passenger_count", 2.0, 6, 6, 2500.0)
    by_month = ("pickup_month", 2.5, 10, 2, 150_000 / 12)
    assert_same_rows(
        tree_training.split_scores(spark, folder).collect(), [by_passengers]
    )
    trips_df = clean_trips(read_table(spark, folder, "taxi_trips"))
    relaxed_splits_df = score_all_splits(
        trips_df, ["passenger_count", "pickup_month"], DURATION, min_rows=2
    )
    assert_same_rows(relaxed_splits_df.collect(), [by_passengers, by_month])


def test_split_scores_are_invariant_to_label_offset(spark):
    df = spark.range(500).selectExpr(
        "id % 37 AS a", "pmod(hash(id), 1000) AS y", "y + 10000000000 AS far"
    )
    assert_same_rows(
        *(score_all_splits(df, ["a"], label, 5).collect() for label in ("y", "far"))
    )


def test_tree_depth_holdout(spark, folder):
    # January's mean duration is 250, or 140 and 360 by passenger count. The April holdout durations are 200 and 300.
    expected = [
        (0, 1, 10, 2, math.sqrt(14_500), 50.0, 50.0),
        (1, 2, 10, 2, math.sqrt(2400), 60.0, 60.0),
    ]
    assert_same_rows(
        tree_training.tree_depth_holdout(spark, folder, TreeLimits(1, 5)).collect(),
        expected,
    )


def test_route_rows(spark, folder):
    # Valid trips include both outliers. Each node ID maps to the (count, sum, sum of squares) of its durations.
    node_stats = {
        1: (14, 8250, 25_962_500),
        2: (7, 1150, 212_500),
        3: (7, 7100, 25_750_000),
    }
    expected = [
        (
            "stump",
            node_id,
            node_id > 1,
            n,
            total / n,
            sum_squares / n - (total / n) ** 2,
        )
        for node_id, (n, total, sum_squares) in node_stats.items()
    ]
    assert_same_rows(tree_scoring.route_rows(spark, folder).collect(), expected)


def test_regression_error_by_fleet(spark, folder):
    # Both fleets have three exact predictions and three absolute errors of 100. Fleet 2 also has an error of 4,600.
    expected = [
        ("stump", 1, 6, math.sqrt(5000), 50.0, 50.0, 100.0),
        ("stump", 2, 7, math.sqrt(21_190_000 / 7), 700.0, 100.0, 1900.0),
        ("stump", None, 1, 150.0, 150.0, 150.0, 150.0),
    ]
    assert_same_rows(
        tree_scoring.regression_error_by_fleet(spark, folder).collect(), expected
    )


def test_trip_cleaning_funnel(spark, folder):
    # Duration Q1 and Q3 are 200 and 375 while a 250-second trip remains, and 200 and 400 otherwise.
    complete = ("complete", 16, 15, None, None)
    positive = ("positive", 15, 14, None, None)
    bounds_km = (0.01 * KM_PER_DEGREE,) * 2
    recipes = {
        "duration_first": [
            complete,
            positive,
            ("duration", 14, 13, -62.5, 637.5),
            ("distance", 13, 12, *bounds_km),
        ],
        "distance_first": [
            complete,
            positive,
            ("distance", 14, 13, *bounds_km),
            ("duration", 13, 12, -100.0, 700.0),
        ],
        "fences_only": [
            complete,
            ("distance", 15, 14, *bounds_km),
            ("duration", 14, 13, -62.5, 637.5),
        ],
    }
    expected = [
        (name, step, *stage)
        for name, stages in recipes.items()
        for step, stage in enumerate(stages, 1)
    ]
    assert_same_rows(
        trip_preparation.trip_cleaning_funnel(spark, folder).collect(), expected
    )
