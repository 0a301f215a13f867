"""Model deployment: score data with a model stored by name in the current run or an earlier one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitmill.domains import payments, trips
from fitmill.functions.numeric import sigmoid
from fitmill.jobs.fraud import with_prediction
from fitmill.operators.trees.scoring import score_with_trees
from fitmill.sources.lines import load_lines
from fitmill.sources.models import load_logistic_models, load_trees, read_stored_model

TRAINED = "trained"


def predict_requests(
    requests: DataFrame, model_path: str, model_name: str = TRAINED
) -> DataFrame:
    """Add model_name, leaf_id and prediction using a stored duration tree. Requests must already have features."""
    model_df = read_stored_model(
        requests.sparkSession, model_path, "duration_trees", model_name
    )
    return score_with_trees(requests, load_trees(model_df, trips.TREE_FEATURES))


def score_payments(
    df: DataFrame, model_path: str, model_name: str = TRAINED
) -> DataFrame:
    """Add margin, probability and prediction using a stored fraud model. All are null if a feature is missing."""
    model_df = read_stored_model(
        df.sparkSession, model_path, "fraud_models", model_name
    )
    scored = with_prediction(
        df, load_logistic_models(model_df, payments.FEATURES)[model_name]
    )
    return scored.withColumn("probability", sigmoid(F.col("margin")))


def load_payments_to_score(lines: DataFrame, lines_dir: str | None = None) -> DataFrame:
    """Parse raw payment lines and return accepted rows with all features. Rejected lines are saved in ``lines_dir``."""
    return load_lines(lines, payments.timed_payment_layout, lines_dir).accepted
