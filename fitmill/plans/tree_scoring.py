"""Score trips and requests with the stored duration trees, and evaluate those trees."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.domains.trips import (
    DISTANCE,
    DURATION,
    clean_trips,
    stored_trees,
    valid_trips,
    with_features,
)
from fitmill.operators.metrics.regression import (
    error_quantiles,
    largest_errors,
    regression_metrics,
)
from fitmill.operators.outliers import fit_fences, within_fences
from fitmill.operators.trees.scoring import node_statistics, score_with_trees
from fitmill.sources.predictions import PredictionFolder
from fitmill.sources.tables import read_table


def tree_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every trip with each tree, returning the trip id, actual duration, leaf and prediction."""
    scored = score_with_trees(
        with_features(read_table(spark, data_dir, "taxi_trips")),
        stored_trees(spark, data_dir),
    )
    return scored.select(
        "model_name", "id", F.col(DURATION).alias("actual"), "leaf_id", "prediction"
    )


def write_predictions_csv(
    spark: SparkSession, data_dir: str, output: PredictionFolder | None = None
) -> DataFrame:
    """Write predictions for all requests as CSV, with one subfolder per tree, and read them back.

    ``output`` defaults to a location in the data directory's output folder, where each run supersedes the last.
    """
    output = replace(
        output or PredictionFolder.standing(spark, data_dir, "stored-trees"),
        per_model=True,
    )
    trees = stored_trees(spark, data_dir)
    output.write(
        score_with_trees(
            with_features(read_table(spark, data_dir, "trip_requests")), trees
        ),
        trees,
    )
    return output.read(spark)


def route_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-node statistics of valid trips for each tree, to find unused branches and refresh leaf values."""
    trips = valid_trips(read_table(spark, data_dir, "taxi_trips"))
    node_stats = node_statistics(trips, stored_trees(spark, data_dir), DURATION)
    return node_stats.withColumnsRenamed(
        {"mean": "mean_duration", "variance": "variance_duration"}
    )


def regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tree's MSE, RMSE, MAE and R2, separately for cleaned trips and the outliers cleaning removes."""
    trips = valid_trips(read_table(spark, data_dir, "taxi_trips"))
    dataset = F.when(
        within_fences(fit_fences(trips, [DISTANCE, DURATION])), "inlier"
    ).otherwise("outlier")
    scored = score_with_trees(
        trips.withColumn("dataset", dataset), stored_trees(spark, data_dir)
    )
    return regression_metrics(scored, DURATION, ["model_name", "dataset"])


def regression_error_by_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics by fleet, with exact median and p90 absolute error, to show where a tree underperforms."""
    scored = score_with_trees(
        valid_trips(read_table(spark, data_dir, "taxi_trips")),
        stored_trees(spark, data_dir),
    )
    quantiles = {"median_abs_error": 0.5, "p90_abs_error": 0.9}
    return error_quantiles(scored, DURATION, ["model_name", "fleet_id"], quantiles)


def largest_prediction_errors(
    spark: SparkSession, data_dir: str, n_rows: int = 10
) -> DataFrame:
    """Return each tree's top ``n_rows`` cleaned trips by absolute error, with actual and predicted durations."""
    trips = clean_trips(read_table(spark, data_dir, "taxi_trips")).withColumnRenamed(
        DURATION, "actual"
    )
    output_cols = ["id", "pickup_datetime", DISTANCE, "actual", "prediction"]
    scored = score_with_trees(trips, stored_trees(spark, data_dir)).select(
        "model_name", *output_cols
    )
    tie_breakers = ["id", "pickup_datetime", "actual", "prediction", DISTANCE]
    top_errors = largest_errors(scored, "actual", ["model_name"], tie_breakers, n_rows)
    return top_errors.select("model_name", "error_rank", *output_cols)
