"""Unregularized logistic regression, fitted to convergence with Spark ML's L-BFGS."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitmill.operators.cleaning import filter_finite
from fitmill.operators.logistic.model import (
    LogisticFit,
    LogisticModel,
    with_indexed_model_margin,
)
from fitmill.operators.sampling import require_both_classes
from fitmill.operators.scaling import assemble_examples
from fitmill.runtime import MIN_ROWS_PER_TASK, cached, map_concurrently

# Stricter than Spark's defaults, which stop before the minimum loss when the classes are nearly separable.
TOLERANCE = 1e-9
MAX_ITERATIONS = 1000


def fit_logistic(
    df: DataFrame, features: Sequence[str], label: str, *, intercept: bool = True
) -> LogisticFit:
    """Fit a model that minimizes the mean log-loss on rows with finite features and a label of 0 or 1.

    A constant feature gets weight 0.
    """
    with cached(_prepare_examples(df, features, label)) as examples:
        return _fit(examples, features, intercept, "the training set")


def with_out_of_fold_margin(
    df: DataFrame, features: Sequence[str], label: str, fold: str, n_folds: int
) -> DataFrame:
    """Add each row's margin from a model trained only on the other folds. All fits share one scan of the input."""
    with cached(_prepare_examples(df, features, label, keep=[fold])) as examples:
        # Populate the cache first, or each concurrent fit would start its own scan of the input.
        examples.count()

        def fit_fold(held_out_fold: int) -> LogisticModel:
            train_df = examples.filter(F.col(fold) != held_out_fold)
            return _fit(
                train_df, features, True, f"the training set of fold {held_out_fold}"
            ).model

        models = map_concurrently(df.sparkSession, fit_fold, range(n_folds))
    return with_indexed_model_margin(df, models, features, fold)


def _prepare_examples(
    df: DataFrame, features: Sequence[str], label: str, keep: Sequence[str] = ()
) -> DataFrame:
    return assemble_examples(
        filter_finite(df, features).filter(F.col(label).isin(0, 1)),
        features,
        label,
        keep,
    )


def _fit(
    examples: DataFrame, features: Sequence[str], intercept: bool, description: str
) -> LogisticFit:
    class_counts = require_both_classes(examples, "label", description)
    estimator = LogisticRegression(
        family="binomial", fitIntercept=intercept, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    )
    # Filtering a large table leaves many nearly empty partitions, each of which costs a task per iteration.
    coalesced = examples.coalesce(class_counts.n_rows // MIN_ROWS_PER_TASK + 1)
    spark_model = estimator.fit(
        coalesced.withColumn("features", array_to_vector("features"))
    )
    model = LogisticModel(
        dict(zip(features, spark_model.coefficients.toArray().tolist())),
        spark_model.intercept,
    )
    return LogisticFit(
        model, class_counts.n_rows, spark_model.summary.objectiveHistory[-1]
    )
