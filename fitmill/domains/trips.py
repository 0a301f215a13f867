"""Duration prediction features and validation rules for taxi trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.errors import wrap_read_errors
from fitmill.functions.calendar import calendar_parts
from fitmill.functions.columns import with_column_no_pushdown
from fitmill.functions.geo import haversine_km
from fitmill.functions.numeric import all_finite
from fitmill.operators.outliers import drop_outliers
from fitmill.operators.trees.model import RegressionTree
from fitmill.sources.csv_files import read_csv
from fitmill.sources.layouts import PlainLayout
from fitmill.sources.models import load_trees
from fitmill.sources.numbering import with_row_numbers
from fitmill.sources.tables import read_table

DURATION = "trip_duration"
DISTANCE = "distance_km"
COORDINATES = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)
CALENDAR_FEATURES = (
    "pickup_hour",
    "pickup_weekday",
    "pickup_month",
    "pickup_day_of_year",
)
# Order matters: trees break ties between equally good splits by choosing the earlier feature.
FEATURES = (*CALENDAR_FEATURES, "passenger_count", *COORDINATES, DISTANCE)
# A stored tree may use either weekday numbering.
TREE_FEATURES = (*FEATURES, "pickup_day_of_week")

SPLIT_SEED = 42
TRAIN_FRACTION = 0.8
N_FOLDS = 5

TRIP_HEADER = ",".join(
    [
        "id",
        "fleet_id",
        "pickup_datetime",
        "dropoff_datetime",
        "passenger_count",
        *COORDINATES,
        "meter_flag",
        DURATION,
    ]
)
LOADED_REQUEST_COLUMNS = ("line_id", "id", "pickup_datetime", *FEATURES)
LOADED_TRIP_COLUMNS = (*LOADED_REQUEST_COLUMNS, DURATION)

# Positions of the fields parsed from a raw line. Requests have no dropoff time, so later fields shift left by one.
_TRIP_FIELDS = PlainLayout(
    texts={"id": 0},
    times={"pickup_datetime": 2},
    numbers={
        "passenger_count": 4,
        **dict(zip(COORDINATES, (5, 6, 7, 8))),
        DURATION: 10,
    },
)
_REQUEST_FIELDS = PlainLayout(
    texts={"id": 0},
    times={"pickup_datetime": 2},
    numbers={"passenger_count": 3, **dict(zip(COORDINATES, (4, 5, 6, 7)))},
)


def with_features(trips: DataFrame) -> DataFrame:
    """Add the calendar and distance features. Used for both completed trips and requests."""
    calendar_df = trips.withColumns(calendar_parts("pickup_datetime", prefix="pickup_"))
    return with_column_no_pushdown(calendar_df, DISTANCE, haversine_km(*COORDINATES))


def trip_layout(lines: DataFrame) -> DataFrame:
    """Parse raw lines of completed trips into features and duration."""
    return with_features(_TRIP_FIELDS(lines))


def request_layout(lines: DataFrame) -> DataFrame:
    """Parse raw lines of trip requests into features."""
    return with_features(_REQUEST_FIELDS(lines))


def load_trip_csv(spark: SparkSession, path: str, *, labelled: bool) -> DataFrame:
    """Parse CSV files with headers once into a scratch table, adding features and the row number as ``row_key``."""
    schema = ", ".join(
        ["id string", "pickup_datetime timestamp_ntz", "passenger_count int"]
        + [f"{name} double" for name in COORDINATES]
        + ([f"{DURATION} bigint"] if labelled else [])
    )
    # CSV cannot distinguish an empty id from a null one. An id is never missing, so treat null as empty.
    df = read_csv(spark, path, schema).fillna({"id": ""})
    with wrap_read_errors(path):
        return with_row_numbers(with_features(df), "row_key")


def stored_trees(spark: SparkSession, data_dir: str) -> dict[str, RegressionTree]:
    """Load the duration trees from a data directory, keyed by model name."""
    return load_trees(read_table(spark, data_dir, "duration_trees"), TREE_FEATURES)


def is_scorable() -> Column:
    """Check that all feature inputs are non-null and finite."""
    return F.col("pickup_datetime").isNotNull() & all_finite(
        ["passenger_count", *COORDINATES]
    )


def is_complete() -> Column:
    """Check that a trip is scorable and has a non-null, finite duration."""
    return is_scorable() & all_finite([DURATION])


def has_positive_measures() -> Column:
    """Check that passenger count, duration and distance are all positive."""
    return F.expr(f"passenger_count > 0 AND {DURATION} > 0 AND {DISTANCE} > 0")


def valid_trips(trips: DataFrame) -> DataFrame:
    """Add features and keep complete trips with a positive passenger count, duration and distance."""
    return with_features(trips).filter(is_complete() & has_positive_measures())


def clean_trips(trips: DataFrame) -> DataFrame:
    """Build the standard training set: keep valid trips, then drop distance outliers, then duration outliers."""
    return drop_outliers(valid_trips(trips), [DISTANCE, DURATION])
