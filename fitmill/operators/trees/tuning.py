"""Tune tree hyperparameters with cross-validation or a holdout set."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.errors import TrainingDataError
from fitmill.operators.metrics.regression import regression_metrics
from fitmill.operators.trees.binned import TreeSpec, fit_binned_trees
from fitmill.operators.trees.binning import cache_training_rows
from fitmill.operators.trees.model import RegressionTree, TreeLimits
from fitmill.operators.trees.scoring import predict_with_each
from fitmill.runtime import create_local_dataframe


@dataclass(frozen=True)
class CrossValidation:
    """Per-fold RMSE for each hyperparameter setting, and the tree refitted on all rows with the best setting."""

    fold_sizes: Sequence[int]
    fold_rmse: Mapping[TreeLimits, Sequence[float]]
    best_limits: TreeLimits
    best_tree: RegressionTree

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per hyperparameter setting and fold."""
        return create_local_dataframe(
            spark,
            (
                (
                    limits.max_depth,
                    limits.min_rows,
                    fold,
                    sum(self.fold_sizes),
                    fold_size,
                    rmse_by_fold[fold],
                    fmean(rmse_by_fold),
                    limits == self.best_limits,
                )
                for limits, rmse_by_fold in self.fold_rmse.items()
                for fold, fold_size in enumerate(self.fold_sizes)
            ),
            "max_depth int, min_rows int, fold int, n_rows bigint, n_validation bigint, "
            "rmse double, mean_rmse double, is_best boolean",
        )


def cross_validate_tree(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    grid: Sequence[TreeLimits],
    fold_col: str,
    n_folds: int,
) -> CrossValidation:
    """Grid-search for the limits whose binned trees have the lowest mean RMSE across folds; ties go to lower limits.

    The whole grid takes only as many passes as its deepest tree: shallower trees are truncated from
    deeper ones, and the per-fold trees are fitted together with the full-data trees that provide the refit.
    """
    folds = range(n_folds)
    max_depth = max(limits.max_depth for limits in grid)
    full_depth_limits = sorted(
        {replace(limits, max_depth=max_depth) for limits in grid}
    )
    specs = [
        TreeSpec(limits, fold)
        for limits in full_depth_limits
        for fold in (*folds, None)
    ]
    fold_tree_indices = F.sequence(
        F.col(fold_col) * len(grid), (F.col(fold_col) + 1) * len(grid) - 1
    )
    trials = [(limits, fold) for fold in folds for limits in grid]

    def get_tree(limits: TreeLimits, held_out_fold: int | None) -> RegressionTree:
        return trees_by_spec[
            TreeSpec(replace(limits, max_depth=max_depth), held_out_fold)
        ].cut(limits.max_depth)

    with cache_training_rows(df, features, label, keep=[fold_col]) as training_df:
        trees_by_spec = dict(
            zip(specs, fit_binned_trees(training_df, features, label, specs, fold_col))
        )
        scored_df = predict_with_each(
            training_df, [get_tree(*trial) for trial in trials], fold_tree_indices
        )
        metrics = {
            trials[row.tree_index]: row
            for row in regression_metrics(scored_df, label, ["tree_index"]).collect()
        }
    if empty_folds := [fold for fold in folds if (grid[0], fold) not in metrics]:
        raise TrainingDataError(
            f"Too few rows for {n_folds}-fold cross-validation: folds {empty_folds} are empty"
        )
    fold_rmse = {
        limits: [metrics[limits, fold].rmse for fold in folds] for limits in grid
    }
    best = min(grid, key=lambda limits: (fmean(fold_rmse[limits]), limits))
    return CrossValidation(
        [metrics[best, fold].n_rows for fold in folds],
        fold_rmse,
        best,
        get_tree(best, None),
    )


def errors_by_depth(
    df: DataFrame, tree: RegressionTree, label: str, is_holdout: Column, max_depth: int
) -> DataFrame:
    """Compute training and holdout errors for the tree truncated at each depth from 0 to ``max_depth``, in one pass."""
    subtrees = [tree.cut(depth) for depth in range(max_depth + 1)]
    scored_df = predict_with_each(df.withColumn("is_holdout", is_holdout), subtrees)
    metrics_df = (
        regression_metrics(scored_df, label, ["tree_index", "is_holdout"])
        .groupBy(F.col("tree_index").alias("max_depth"))
        .agg(
            F.expr("max(n_rows) FILTER (WHERE NOT is_holdout) AS n_train"),
            F.expr("max(n_rows) FILTER (WHERE is_holdout) AS n_holdout"),
            F.expr("max(rmse) FILTER (WHERE NOT is_holdout) AS train_rmse"),
            F.expr("max(rmse) FILTER (WHERE is_holdout) AS holdout_rmse"),
            F.expr("max(mae) FILTER (WHERE is_holdout) AS holdout_mae"),
        )
    )
    sizes_df = create_local_dataframe(
        df.sparkSession,
        enumerate(len(subtree.leaves) for subtree in subtrees),
        "max_depth int, n_leaves int",
    )
    return sizes_df.join(metrics_df, "max_depth", "left").fillna(
        0, ["n_train", "n_holdout"]
    )
