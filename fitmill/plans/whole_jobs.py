"""End-to-end jobs that run on the tables in a data directory.

Each job query returns rows with their dataset assignment and prediction so its metrics can be verified.
For jobs that read CSV, the typed table is first exported with a header. Predictions are written to
``output``, which defaults to a new folder under the data directory's persistent output path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.domains.payments import DESCENT_FEATURES, KEY, LABEL
from fitmill.domains.trips import (
    DISTANCE,
    DURATION,
    request_layout,
    trip_layout,
    with_features,
)
from fitmill.jobs.fraud import (
    NO_INTERCEPT,
    STANDARD,
    FraudTrainingConfig,
    run_descent_job,
    run_fraud_job,
)
from fitmill.jobs.trip_comparison import compare_training_configs
from fitmill.jobs.trips import (
    CROSS_VALIDATED,
    EXACT,
    fit_trip_outlier_bounds,
    run_binned_job,
    run_cross_validated_job,
    run_exact_job,
    train_trip_model,
)
from fitmill.operators.outliers import within_fences
from fitmill.operators.trees.binned import fit_binned_tree
from fitmill.operators.trees.reports import split_table
from fitmill.runtime import with_constants
from fitmill.sources.csv_files import export_csv
from fitmill.sources.lines import load_lines
from fitmill.sources.predictions import PredictionFolder
from fitmill.sources.tables import read_table, with_row_id


def fraud_job_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic model with an intercept from CSV input, using a balanced sample and an 80/20 split."""
    return _run_fraud_job(spark, data_dir, STANDARD)


def fraud_job_no_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic model without an intercept from CSV input, using a balanced sample and a 75/25 split."""
    return _run_fraud_job(spark, data_dir, NO_INTERCEPT)


def fraud_job_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw payment lines and train a model by gradient descent on a balanced sample."""
    run = run_descent_job(
        read_table(spark, data_dir, "card_lines"), features=DESCENT_FEATURES
    )
    return with_constants(
        run.scored.select("line_id", LABEL, "chosen", "probability", "prediction"),
        run.metrics,
    )


def trip_job_cross_validated(
    spark: SparkSession, data_dir: str, output: PredictionFolder | None = None
) -> DataFrame:
    """From CSV files to a cross-validated tree and a published prediction for every request."""
    trips_path = export_csv(read_table(spark, data_dir, "taxi_trips"))
    requests_path = export_csv(read_table(spark, data_dir, "trip_requests"))
    output = output or PredictionFolder.standing(spark, data_dir, "cross-validated")
    run = run_cross_validated_job(spark, trips_path, requests_path, output)
    combined_df = _union_trips_and_requests(run.trips, run.requests)
    return combined_df.select(
        "origin", "id", "pickup_datetime", DISTANCE, "actual", "dataset", "prediction"
    )


def trip_job_binned(
    spark: SparkSession, data_dir: str, output: PredictionFolder | None = None
) -> DataFrame:
    """Train a binned tree from raw lines without the distance feature and publish a prediction for every request."""
    trip_lines, request_lines = (
        read_table(spark, data_dir, name) for name in ("trip_lines", "request_lines")
    )
    run = run_binned_job(
        trip_lines,
        request_lines,
        output or PredictionFolder.standing(spark, data_dir, "binned"),
    )
    combined_df = _union_trips_and_requests(
        run.trips.filter("dataset != 'outlier'"), run.requests
    )
    return combined_df.select(
        "origin", "line_id", "id", "actual", "dataset", "prediction"
    )


def trip_job_exact_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tree from raw trip lines using exhaustive split search and report its test metrics."""
    run = run_exact_job(read_table(spark, data_dir, "trip_lines"))
    inliers_df = run.trips.filter("dataset != 'outlier'")
    result_df = inliers_df.select(
        "line_id", "id", F.col(DURATION).alias("actual"), "dataset", "prediction"
    )
    return with_constants(
        result_df,
        {name: run.metrics.get("test", {}).get(name) for name in ("rmse", "mae", "r2")},
    )


def trip_job_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three trip training configs on the same input and holdout set, and recommend one."""
    trips = load_lines(read_table(spark, data_dir, "trip_lines"), trip_layout).accepted
    requests = load_lines(
        read_table(spark, data_dir, "request_lines"), request_layout
    ).accepted
    return compare_training_configs(trips, requests, "line_id")


def preview_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact-tree job's first ten test rows with features, actuals and predictions for spot checks."""
    trips = load_lines(read_table(spark, data_dir, "trip_lines"), trip_layout).accepted
    return train_trip_model(trips, EXACT, "line_id").preview("line_id")


def tree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cross-validated recipe's report as a table: errors per dataset, the tree's size, limits and importances."""
    trips = with_features(
        with_row_id(read_table(spark, data_dir, "taxi_trips"), "row_key")
    )
    return train_trip_model(trips, CROSS_VALIDATED, "row_key").summary()


def cross_validated_tree_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each feature splits the cross-validated recipe's final tree, and its share of the variance removed.

    Every row repeats the number of trips fitted and the quartiles that cleaned them. The recipe has a single
    setting, so the folds could not change its final tree and are not grown.
    """
    trips, bounds = fit_trip_outlier_bounds(
        with_features(read_table(spark, data_dir, "taxi_trips")), CROSS_VALIDATED
    )
    (tree_params,) = CROSS_VALIDATED.grid
    tree = fit_binned_tree(
        trips.filter(within_fences(bounds)),
        CROSS_VALIDATED.features,
        DURATION,
        tree_params,
    )
    duration, distance = bounds
    return with_constants(
        split_table(spark, tree).withColumn(
            "n_rows", F.lit(tree.root.n_rows).cast("bigint")
        ),
        dict(
            duration_q1=duration.q1,
            duration_q3=duration.q3,
            distance_q1=distance.q1,
            distance_q3=distance.q3,
        ),
    )


def _run_fraud_job(
    spark: SparkSession, data_dir: str, recipe: FraudTrainingConfig
) -> DataFrame:
    run = run_fraud_job(
        spark, export_csv(read_table(spark, data_dir, "card_transactions")), recipe
    )
    result_df = run.scored.select(
        KEY, LABEL, "amount_scaled", "dataset", "margin", "prediction"
    )
    return with_constants(result_df, run.metrics)


def _union_trips_and_requests(trips: DataFrame, requests: DataFrame) -> DataFrame:
    trips = trips.withColumn("origin", F.lit("trip")).withColumnRenamed(
        DURATION, "actual"
    )
    requests = requests.withColumns(
        {"origin": F.lit("request"), "dataset": F.lit("scoring")}
    )
    return trips.unionByName(requests, allowMissingColumns=True)
