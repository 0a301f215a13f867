"""Train a trip duration regression tree with one of three configs and use it to score requests."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, astuple, dataclass, replace
from statistics import fmean
from typing import Literal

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
    is_complete,
    has_positive_measures,
    load_trip_csv,
    request_layout,
    trip_layout,
)
from fitmill.operators.metrics.regression import regression_metrics
from fitmill.operators.outliers import Fence, fit_fences, within_fences
from fitmill.operators.sampling import assign_fold, assign_split
from fitmill.operators.trees.binned import fit_binned_tree
from fitmill.operators.trees.exact import fit_exact_tree
from fitmill.operators.trees.model import DEFAULT_LIMITS, RegressionTree, TreeLimits
from fitmill.operators.trees.scoring import predict
from fitmill.operators.trees.tuning import cross_validate_tree
from fitmill.runtime import create_local_dataframe
from fitmill.sources.lines import load_lines
from fitmill.sources.predictions import PredictionFolder

logger = logging.getLogger(__name__)

METRICS = ("n_rows", "mse", "rmse", "mae", "r2")
PREVIEW_ROWS = 10


@dataclass(frozen=True)
class TripTrainingConfig:
    """Data cleaning and training settings for a trip duration model.

    The 'cross_validated' learner selects the best limits from ``grid`` and refits on all cleaned trips, so its
    holdout metrics are in-sample. The other learners use the first grid entry and fit on the train split only.
    """

    learner: Literal["exact", "binned", "cross_validated"]
    features: tuple[str, ...] = FEATURES
    positive_only: bool = True
    fence_order: tuple[str, ...] = (DISTANCE, DURATION)
    approximate_fences: bool = False
    grid: tuple[TreeLimits, ...] = (DEFAULT_LIMITS,)
    holdout: str = "validation"
    train_share: float = TRAIN_FRACTION
    seed: int = SPLIT_SEED


CROSS_VALIDATED = TripTrainingConfig(
    "cross_validated",
    features=(
        *COORDINATES,
        "pickup_day_of_year",
        "pickup_day_of_week",
        "pickup_hour",
        "pickup_month",
        DISTANCE,
        "passenger_count",
    ),
    fence_order=(DURATION, DISTANCE),
    approximate_fences=True,
)
BINNED = TripTrainingConfig(
    "binned", features=(*CALENDAR_FEATURES, "passenger_count", *COORDINATES)
)
EXACT = TripTrainingConfig("exact", positive_only=False, holdout="test")


@dataclass(frozen=True)
class TripRun:
    """Results of a trip training job.

    ``trips`` holds the cleaned rows, including outliers, with their prediction and dataset: 'train',
    the config's holdout name or 'outlier'. ``metrics`` is keyed by dataset. ``fold_rmse`` is empty
    without cross-validation, and ``requests`` is None if none were scored.
    """

    recipe: TripTrainingConfig
    fences: Sequence[Fence]
    tree: RegressionTree
    limits: TreeLimits
    fold_rmse: Sequence[float]
    metrics: Mapping[str, Mapping[str, float | None]]
    trips: DataFrame
    requests: DataFrame | None = None

    def report(self) -> dict:
        """Return the run's metrics and tree diagnostics as plain Python values."""
        return {
            "fences": {
                bounds.column: [bounds.lower, bounds.upper] for bounds in self.fences
            },
            "metrics": self.metrics,
            "fold_rmse": self.fold_rmse,
            "limits": asdict(self.limits),
            "depth": self.tree.depth,
            "n_nodes": len(self.tree.nodes),
            "n_features": len(self.tree.features),
            "importances": self.tree.importances(),
            "splits": {
                node.node_id: f"{node.feature} <= {node.threshold}"
                for node in self.tree.splits
            },
        }

    def summary(self) -> DataFrame:
        """Return one row per dataset with its error metrics, an in-sample flag and the tree diagnostics."""
        tree = self.tree
        is_refitted = self.recipe.learner == "cross_validated"
        mean_fold_rmse = fmean(self.fold_rmse) if is_refitted else None
        diagnostics = (
            mean_fold_rmse,
            tree.depth,
            len(tree.nodes),
            len(tree.features),
            *astuple(self.limits),
        )
        importances = list(tree.importances().items())
        return create_local_dataframe(
            self.trips.sparkSession,
            (
                (
                    dataset,
                    is_refitted or dataset == "train",
                    *metrics.values(),
                    *diagnostics,
                    importances,
                )
                for dataset, metrics in self.metrics.items()
            ),
            "dataset string, in_sample boolean, n_rows bigint, mse double, rmse double, mae double, r2 double, "
            "mean_fold_rmse double, tree_depth int, n_nodes int, n_features int, max_depth int, min_rows int, "
            "importances array<struct<feature: string, importance: double>>",
        )

    def preview(self, key: str, n_rows: int = PREVIEW_ROWS) -> DataFrame:
        """Return the first holdout rows ordered by ``key``, with their features, actual duration and prediction."""
        holdout_df = self.trips.filter(F.col("dataset") == self.recipe.holdout)
        preview_df = holdout_df.select(
            key, *self.recipe.features, F.col(DURATION).alias("actual"), "prediction"
        )
        return preview_df.orderBy(key).limit(n_rows)


def fit_trip_outlier_bounds(
    trips: DataFrame, config: TripTrainingConfig
) -> tuple[DataFrame, list[Fence]]:
    """Return the trips that are valid under ``config``, including outliers, and the outlier bounds fitted to them."""
    trips = trips.filter(
        is_complete() & has_positive_measures()
        if config.positive_only
        else is_complete()
    )
    return trips, fit_fences(
        trips, config.fence_order, approximate=config.approximate_fences
    )


def train_trip_model(trips: DataFrame, config: TripTrainingConfig, key: str) -> TripRun:
    """Clean and split featurized trips, then fit and evaluate a tree. ``key`` determines each row's split and fold."""
    trips, bounds = fit_trip_outlier_bounds(trips, config)
    split = assign_split(key, config.train_share, config.seed, config.holdout)
    trips = trips.withColumn(
        "dataset", F.when(within_fences(bounds), split).otherwise("outlier")
    )

    limits, fold_rmse = config.grid[0], []
    if config.learner == "cross_validated":
        folds_df = trips.filter(within_fences(bounds)).withColumn(
            "fold", assign_fold(key, N_FOLDS, config.seed)
        )
        cv_result = cross_validate_tree(
            folds_df, config.features, DURATION, config.grid, "fold", N_FOLDS
        )
        tree = cv_result.best_tree
        limits = cv_result.best_limits
        fold_rmse = cv_result.fold_rmse[cv_result.best_limits]
    else:
        fit_tree = {"exact": fit_exact_tree, "binned": fit_binned_tree}[config.learner]
        tree = fit_tree(
            trips.filter("dataset = 'train'"), config.features, DURATION, limits
        )

    scored_df = predict(trips, tree)
    metric_rows = regression_metrics(
        scored_df.filter(within_fences(bounds)), DURATION, ["dataset"]
    ).collect()
    metrics = {
        row.dataset: {name: row[name] for name in METRICS} for row in metric_rows
    }
    run = TripRun(config, bounds, tree, limits, fold_rmse, metrics, scored_df)
    logger.info("Trained the %s tree: %s", config.learner, run.report())
    return run


def run_cross_validated_job(
    spark: SparkSession,
    trips_path: str,
    requests_path: str,
    output: PredictionFolder,
    config: TripTrainingConfig = CROSS_VALIDATED,
) -> TripRun:
    """From headed CSV files of trips and of requests to a cross-validated tree and a prediction per request."""
    output.check(spark)
    trips = load_trip_csv(spark, trips_path, labelled=True)
    requests = load_trip_csv(spark, requests_path, labelled=False)
    return _predict_and_write(
        train_trip_model(trips, config, "row_key"), requests, output
    )


def run_binned_job(
    trip_lines: DataFrame,
    request_lines: DataFrame,
    output: PredictionFolder,
    lines_folder: str | None = None,
    config: TripTrainingConfig = BINNED,
) -> TripRun:
    """Parse raw trip and request lines, train a binned tree and write a prediction per parsed request.

    Parsed and malformed lines are saved under ``lines_folder``, if provided.
    """
    output.check(trip_lines.sparkSession)
    trips = load_lines(
        trip_lines, trip_layout, lines_folder and f"{lines_folder}/trips"
    ).accepted
    requests = load_lines(
        request_lines, request_layout, lines_folder and f"{lines_folder}/requests"
    ).accepted
    return _predict_and_write(
        train_trip_model(trips, config, "line_id"), requests, output
    )


def run_exact_job(
    trip_lines: DataFrame,
    lines_folder: str | None = None,
    config: TripTrainingConfig = EXACT,
) -> TripRun:
    """Parse raw trip lines, train a tree with exhaustive split search, compute test metrics and log a preview."""
    trips = load_lines(
        trip_lines, trip_layout, lines_folder and f"{lines_folder}/trips"
    ).accepted
    run = train_trip_model(trips, config, "line_id")
    for row in run.preview("line_id").collect():
        logger.info("Holdout row: %s", row.asDict())
    return run


def _predict_and_write(
    run: TripRun, requests: DataFrame, output: PredictionFolder
) -> TripRun:
    """Score every request, including outliers, and write the predictions."""
    scored_df = predict(requests, run.tree)
    output.write(scored_df)
    return replace(run, requests=scored_df)
