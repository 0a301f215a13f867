"""Logistic model definition and scoring with one or more models. Scoring never shuffles the input."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.functions.columns import constant_array, quoted, with_column_no_pushdown
from fitmill.functions.numeric import all_finite, sigmoid
from fitmill.operators.scaling import Scaler
from fitmill.operators.summaries import feature_means
from fitmill.runtime import create_local_dataframe


@dataclass(frozen=True)
class LogisticModel:
    """Weights keyed by feature name, plus an intercept. A row's *margin* is its log-odds of label 1."""

    weights: Mapping[str, float]
    intercept: float = 0.0

    def without_scaling(self, scaled_feature: str, scaler: Scaler) -> LogisticModel:
        """Return an equivalent model that uses the raw input column of ``scaler`` instead of ``scaled_feature``."""
        weights = dict(self.weights)
        scaled_weight = weights.pop(scaled_feature)
        weight = scaled_weight / scaler.deviation if scaler.deviation else 0.0
        return LogisticModel(
            weights | {scaler.column: weight}, self.intercept - weight * scaler.mean
        )

    def weight_list(self, features: Sequence[str]) -> list[float]:
        """Return the weights in the given order, with 0 for features that the model doesn't use."""
        if missing := set(self.weights) - set(features):
            raise ValueError(f"The model also needs the features {sorted(missing)}")
        return [self.weights.get(name, 0.0) for name in features]


@dataclass(frozen=True)
class LogisticFit:
    """A fitted model with its training row count and, if the solver reports it, its mean log-loss."""

    model: LogisticModel
    n_rows: int
    log_loss: float | None = None


def with_margin(df: DataFrame, model: LogisticModel) -> DataFrame:
    """Add one model's margin. It is null unless every feature is finite, including those with weight 0."""
    weights = [f"{weight}d" for weight in model.weights.values()]
    return _with_margin(df, list(model.weights), weights, f"{model.intercept}d")


def with_margins(
    df: DataFrame, models: Mapping[str, LogisticModel], features: Sequence[str]
) -> DataFrame:
    """Return one row per input row and named model, with model_name and margin added."""
    exploded = df.select(
        "*",
        F.posexplode(constant_array(models, "string")).alias("_model", "model_name"),
    )
    return with_indexed_model_margin(
        exploded, list(models.values()), features, "_model"
    ).drop("_model")


def with_indexed_model_margin(
    df: DataFrame,
    models: Sequence[LogisticModel],
    features: Sequence[str],
    index_col: str,
) -> DataFrame:
    """Add each row's margin from the model selected by its ``index_col`` value.

    The weights are broadcast as a table, so the generated code is the same for any number of models.
    """
    intercept, *weights = term_cols = [
        f"_term_{position}" for position in range(len(features) + 1)
    ]
    weights_df = create_local_dataframe(
        df.sparkSession,
        (
            (index, model.intercept, *model.weight_list(features))
            for index, model in enumerate(models)
        ),
        ", ".join(
            [
                f"{quoted(index_col)} int not null",
                *(f"{term} double not null" for term in term_cols),
            ]
        ),
    )
    return _with_margin(
        df.join(F.broadcast(weights_df), index_col), features, weights, intercept
    ).drop(*term_cols)


def _with_margin(
    df: DataFrame,
    features: Sequence[str],
    weights_sql: Sequence[str],
    intercept_sql: str,
) -> DataFrame:
    """Add the margin, or null if it is not finite. Non-finite features propagate, so only the sum is checked."""
    terms = [
        f"{weight} * {quoted(name)}" for weight, name in zip(weights_sql, features)
    ]
    scored = with_column_no_pushdown(
        df, "margin", F.expr(" + ".join([intercept_sql, *terms]))
    )
    return scored.withColumn("margin", F.when(all_finite(["margin"]), F.col("margin")))


def label_by_margin(margin: Column) -> Column:
    """Return 1 for a positive margin, otherwise 0."""
    return (margin > 0).cast("int")


def label_by_probability(
    probability: Column, *, inclusive: bool = False, threshold: float = 0.5
) -> Column:
    """Return 1 if the probability exceeds the threshold (or equals it, with ``inclusive``), otherwise 0."""
    return (probability >= threshold if inclusive else probability > threshold).cast(
        "int"
    )


def mean_log_loss(df: DataFrame, model: LogisticModel, label: str) -> float | None:
    """Compute the model's mean log-loss on rows with finite features, using a formula that cannot overflow."""
    loss = f"greatest(margin, 0d) + log1p(exp(-abs(margin))) - {quoted(label)} * margin"
    return with_margin(df, model).selectExpr(f"avg({loss})").first()[0]


def mean_gradients(
    df: DataFrame,
    models: Mapping[str, LogisticModel],
    features: Sequence[str],
    label: str,
) -> DataFrame:
    """Return the gradient of each model's mean log-loss as rows of model_name, feature, gradient and n_rows."""
    residuals = with_margins(df, models, features).withColumn(
        "_residual", sigmoid(F.col("margin")) - F.col(label)
    )
    terms = residuals.selectExpr(
        "model_name",
        *(f"_residual * {name} AS {name}" for name in map(quoted, features)),
    )
    means = feature_means(terms, features, ["model_name"])
    return means.select(
        "model_name", "feature", F.col("mean_value").alias("gradient"), "n_rows"
    )
