"""On empty tables, each query returns an empty or default result, or raises TrainingDataError."""

import pytest

from fitmill.domains.trips import FEATURES
from fitmill.errors import TrainingDataError
from fitmill.plans.catalog import find_queries

QUERIES_REQUIRING_TRAINING_DATA = {
    "cross_validate_grid",
    "cross_validated_tree_importances",
    "fraud_cross_validate",
    "fraud_holdout_true_rate",
    "fraud_job_descent",
    "fraud_job_no_intercept",
    "fraud_job_standard",
    "fraud_learner_backtest",
    "fraud_scoring_after_training",
    "logistic_fit",
    "logistic_fit_no_intercept",
    "tree_fit_binned",
    "tree_summary",
    "trip_job_binned",
    "trip_job_comparison",
    "trip_job_cross_validated",
    "undersample_majority",
}
# Queries that still return rows, mapped to (row count, trailing column values of each row).
EXPECTED_EMPTY_INPUT_ROWS = {
    "class_counts": (1, (0, 0, 0, 0, None)),
    "feature_importances": (len(FEATURES), (0, 0.0, 0, 1, 1)),
    "label_moments": (1, (0, 0.0, None)),
    "missing_value_profile": (52, (0, 0, 0, 0, 0)),
    "quantiles_approx": (6, (0, None)),
    "quantiles_exact": (6, (0, None)),
    "route_rows": (325, (0, 0.0, None)),
    "train_scoring_feature_comparison": (
        len(FEATURES),
        (0, 0, None, None, None, None, 0),
    ),
    "tree_depth_holdout": (6, (1, 0, 0, None, None, None)),
    "tree_fit_exact": (1, (1, 0, None, None, 0, 0.0)),
    "trip_cleaning_funnel": (11, (0, 0, None, None)),
}


@pytest.mark.parametrize("name", sorted(QUERIES_REQUIRING_TRAINING_DATA))
def test_training_query_raises_training_data_error(spark, empty_dir, name):
    with pytest.raises(TrainingDataError):
        find_queries()[name](spark, empty_dir)


@pytest.mark.parametrize(
    "name", sorted(set(find_queries()) - QUERIES_REQUIRING_TRAINING_DATA)
)
def test_query_returns_empty_or_default_result(spark, empty_dir, name):
    n_rows, trailing_values = EXPECTED_EMPTY_INPUT_ROWS.get(name, (0, ()))
    rows = find_queries()[name](spark, empty_dir).collect()
    assert [row[len(row) - len(trailing_values) :] for row in rows] == [
        trailing_values
    ] * n_rows
