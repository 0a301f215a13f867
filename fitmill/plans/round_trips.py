"""Train a model, persist it as a table row, reload it, and use it for scoring.

Each model is upserted under the name 'trained' into the table at ``model_path``, which defaults to a table
in the data directory's output folder. Models with other names are left unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.domains import payments, trips
from fitmill.jobs.deployment import (
    TRAINED,
    load_payments_to_score,
    predict_requests,
    score_payments,
)
from fitmill.jobs.fraud import STANDARD, train_fraud_model
from fitmill.operators.trees.exact import fit_exact_tree
from fitmill.runtime import output_path
from fitmill.sources.models import logistic_model_table, store_models, tree_table
from fitmill.sources.tables import read_table


def trip_prediction_after_training(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit an exact tree on the cleaned trips, save and reload it, and predict each request's leaf and duration."""
    model_path = model_path or output_path(spark, data_dir, "duration_trees.parquet")
    cleaned = trips.clean_trips(read_table(spark, data_dir, "taxi_trips"))
    store_models(
        tree_table(
            spark, {TRAINED: fit_exact_tree(cleaned, trips.FEATURES, trips.DURATION)}
        ),
        model_path,
    )
    scored = predict_requests(
        trips.with_features(read_table(spark, data_dir, "trip_requests")), model_path
    )
    return scored.select(
        "model_name",
        "id",
        "pickup_datetime",
        "leaf_id",
        F.col("prediction").alias(trips.DURATION),
    )


def fraud_scoring_after_training(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Train, save and reload the standard fraud model, then score the training payments and a new raw batch.

    Scaling is built into the saved weights, so scoring needs no separate scaler. The batch's parsed and
    malformed lines are written to ``folder``.
    """
    model_path = model_path or output_path(spark, data_dir, "fraud_models.parquet")
    transactions, lines = (
        read_table(spark, data_dir, name)
        for name in ("card_transactions", "card_lines")
    )
    model, sampled = train_fraud_model(
        payments.filter_complete_payments(transactions), payments.FEATURES, STANDARD
    )
    store_models(
        logistic_model_table(spark, {TRAINED: model}, payments.FEATURES), model_path
    )

    input_exprs = [f"double({payments.LABEL}) AS label", *payments.FEATURES]
    historical = sampled.selectExpr(
        "'transaction' AS origin",
        f"{payments.KEY} AS record_id",
        "dataset",
        *input_exprs,
    )
    incoming = load_payments_to_score(lines, folder).selectExpr(
        "'line'", "line_id", "'scoring'", *input_exprs
    )
    scored = score_payments(historical.union(incoming), model_path)
    return scored.select(
        "origin", "record_id", "label", "dataset", "margin", "probability", "prediction"
    )
