"""Compare trip training configs on the same dataset to select one for production."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitmill.domains.trips import DISTANCE, DURATION, SPLIT_SEED, has_positive_measures
from fitmill.errors import TrainingDataError
from fitmill.functions.draws import keyed_uniform
from fitmill.jobs.trips import (
    BINNED,
    CROSS_VALIDATED,
    EXACT,
    TripTrainingConfig,
    train_trip_model,
)
from fitmill.operators.metrics.regression import regression_metrics
from fitmill.operators.outliers import fit_fences, within_fences
from fitmill.operators.trees.scoring import predict, score_with_trees
from fitmill.runtime import create_local_dataframe, map_concurrently

TRAINING_CONFIGS = {
    "cross_validated": CROSS_VALIDATED,
    "binned": BINNED,
    "exact_tree": EXACT,
}
COMMON_HOLDOUT_FRACTION = 0.2


def compare_training_configs(
    trips: DataFrame,
    requests: DataFrame,
    key: str,
    configs: Mapping[str, TripTrainingConfig] = TRAINING_CONFIGS,
) -> DataFrame:
    """Return one row per config with its error metrics and request prediction statistics.

    own_rmse is not comparable across configs: each cleans the data differently, and the
    cross-validated one is evaluated in-sample. A common holdout is therefore split off before
    training. The holdout_ metrics are computed on its valid trips within shared outlier bounds,
    and the config with the lowest holdout_rmse is recommended. The request_ metrics show how much
    switching from the recommended tree would change the published predictions.
    """
    spark = trips.sparkSession
    is_holdout = keyed_uniform(key, SPLIT_SEED, "comparison") < COMMON_HOLDOUT_FRACTION
    train_df = trips.filter(~is_holdout)
    results = map_concurrently(
        spark, lambda config: train_trip_model(train_df, config, key), configs.values()
    )
    runs = dict(zip(configs, results))
    trees = {job: run.tree for job, run in runs.items()}

    bounds = fit_fences(train_df.filter(has_positive_measures()), [DISTANCE, DURATION])
    holdout_df = score_with_trees(
        trips.filter(is_holdout & has_positive_measures() & within_fences(bounds)),
        trees,
    )
    metrics = {
        row.model_name: row
        for row in regression_metrics(holdout_df, DURATION, ["model_name"]).collect()
    }
    if not metrics:
        raise TrainingDataError("Too few trips to set a common holdout aside")
    best_job = min(configs, key=lambda job: metrics[job].rmse)

    summary_df = create_local_dataframe(
        spark,
        (
            (
                job,
                run.tree.root.n_rows,
                len(run.tree.leaves),
                run.metrics.get(run.recipe.holdout, {}).get("rmse"),
                *(metrics[job][name] for name in ("n_rows", "rmse", "mae", "r2")),
                job == best_job,
            )
            for job, run in runs.items()
        ),
        "job string, n_fitted bigint, n_leaves int, own_rmse double, n_holdout bigint, "
        "holdout_rmse double, holdout_mae double, holdout_r2 double, is_recommended boolean",
    )
    scored_df = score_with_trees(
        predict(requests, trees[best_job]).withColumnRenamed(
            "prediction", "recommended"
        ),
        trees,
    )
    request_stats_df = scored_df.groupBy(F.col("model_name").alias("job")).agg(
        F.count("prediction").alias("n_requests"),
        F.avg("prediction").alias("request_mean"),
        F.expr("avg(abs(prediction - recommended)) AS request_mean_shift"),
        F.expr("max(abs(prediction - recommended)) AS request_max_shift"),
    )
    return summary_df.join(request_stats_df, "job", "left").fillna({"n_requests": 0})
