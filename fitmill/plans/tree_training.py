"""Train and tune trip duration regression trees on the cleaned trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.domains.trips import (
    DISTANCE,
    DURATION,
    FEATURES,
    N_FOLDS,
    SPLIT_SEED,
    clean_trips,
)
from fitmill.operators.sampling import assign_fold
from fitmill.operators.trees.binned import fit_binned_tree
from fitmill.operators.trees.exact import best_split_by_feature, fit_exact_tree
from fitmill.operators.trees.groups import fit_trees_by_group
from fitmill.operators.trees.model import DEFAULT_LIMITS, TreeLimits
from fitmill.operators.trees.reports import importance_table, node_table
from fitmill.operators.trees.split_listing import (
    label_totals_by_value,
    score_all_splits,
)
from fitmill.operators.trees.tuning import cross_validate_tree, errors_by_depth
from fitmill.runtime import output_path
from fitmill.sources.models import store_models, tree_table
from fitmill.sources.tables import read_table, with_row_id

FLEET_LIMITS = TreeLimits(max_depth=2)
GRID = tuple(
    TreeLimits(max_depth, min_rows) for max_depth in (3, 5, 7) for min_rows in (5, 50)
)


def running_label_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative count, sum and sum of squares of duration by feature value, used to score splits."""
    totals = label_totals_by_value(
        _trips_with_rounded_distance(spark, data_dir), FEATURES, DURATION
    )
    return totals.select(
        "feature",
        "feature_value",
        "n_upto",
        "sum_upto",
        "sum_sq_upto",
        "n_total",
        "sum_total",
        "sum_sq_total",
    )


def split_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid candidate split of each feature by the weighted duration variance of its children."""
    return score_all_splits(
        _trips_with_rounded_distance(spark, data_dir),
        FEATURES,
        DURATION,
        DEFAULT_LIMITS.min_rows,
    )


def best_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's best split and flag the best overall, to rank features by explained variance."""
    return best_split_by_feature(
        _training_trips(spark, data_dir), FEATURES, DURATION, DEFAULT_LIMITS.min_rows
    )


def tree_fit_exact(
    spark: SparkSession, data_dir: str, limits: TreeLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Fit a tree by evaluating every candidate split of every feature, and return its nodes."""
    return node_table(
        spark,
        fit_exact_tree(_training_trips(spark, data_dir), FEATURES, DURATION, limits),
    )


def tree_fit_binned(
    spark: SparkSession, data_dir: str, limits: TreeLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Fit a tree with at most 32 bins per feature and return its nodes. Takes half the passes of an exact fit."""
    return node_table(
        spark,
        fit_binned_tree(_training_trips(spark, data_dir), FEATURES, DURATION, limits),
    )


def tree_fit_by_fleet(
    spark: SparkSession, data_dir: str, limits: TreeLimits = FLEET_LIMITS
) -> DataFrame:
    """Fit a shallow exact tree per fleet and return the nodes."""
    return fit_trees_by_group(
        _training_trips(spark, data_dir), "fleet_id", FEATURES, DURATION, limits
    )


def feature_importances(
    spark: SparkSession, data_dir: str, limits: TreeLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return each feature's share of the exact tree's total variance reduction, along with the tree's size."""
    return importance_table(
        spark,
        fit_exact_tree(_training_trips(spark, data_dir), FEATURES, DURATION, limits),
    )


def cross_validate_grid(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Cross-validate six combinations of maximum depth and minimum child size, and return the RMSE per fold.

    The best tree is refitted on all cleaned trips and saved as 'cross_validated' in the duration tree table
    at ``model_path``, which defaults to a table in the data directory's output folder.
    """
    trips = clean_trips(
        with_row_id(read_table(spark, data_dir, "taxi_trips"), "row_key")
    )
    trips_with_fold = trips.withColumn(
        "fold", assign_fold("row_key", N_FOLDS, SPLIT_SEED)
    )
    cv_result = cross_validate_tree(
        trips_with_fold, FEATURES, DURATION, GRID, "fold", N_FOLDS
    )
    model_path = model_path or output_path(spark, data_dir, "duration_trees.parquet")
    store_models(
        tree_table(spark, {"cross_validated": cv_result.best_tree}), model_path
    )
    return cv_result.table(spark)


def tree_depth_holdout(
    spark: SparkSession, data_dir: str, limits: TreeLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Fit an exact tree with the latest month held out, and return training and holdout errors at each depth."""
    trips = _training_trips(spark, data_dir)
    month_index = F.expr("12 * year(pickup_datetime) + pickup_month")
    is_holdout = month_index == trips.agg(F.max(month_index)).first()[0]
    tree = fit_exact_tree(trips.filter(~is_holdout), FEATURES, DURATION, limits)
    return errors_by_depth(trips, tree, DURATION, is_holdout, limits.max_depth)


def _training_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_trips(read_table(spark, data_dir, "taxi_trips"))


def _trips_with_rounded_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round distances to whole metres so that reports grouped by feature value do not have one row per trip."""
    return _training_trips(spark, data_dir).withColumn(DISTANCE, F.round(DISTANCE, 3))
