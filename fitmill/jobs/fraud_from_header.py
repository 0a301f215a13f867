"""Fit both fraud models on CSV input with any number of columns, inferring the schema from the header."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.domains.payments import HEADER_ALIASES, LABEL
from fitmill.errors import InputError, wrap_read_errors
from fitmill.operators.cleaning import filter_finite
from fitmill.operators.logistic.descent import fit_gradient_descent
from fitmill.operators.logistic.fitting import fit_logistic
from fitmill.operators.logistic.model import LogisticFit, mean_log_loss
from fitmill.runtime import create_local_dataframe, materialize
from fitmill.sources.csv_files import (
    normalize_column_names,
    read_header,
    read_numeric_csv,
)


@dataclass(frozen=True)
class FittedFraudModels:
    """Fit results keyed by learner name. ``fields`` holds the models' internal name for each ``header`` column."""

    header: Sequence[str]
    fields: Sequence[str]
    fits: Mapping[str, LogisticFit]

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return one row per learner and coefficient, with the feature's original header name and position."""
        rows = []
        for learner, fit in self.fits.items():
            indices = map(self.fields.index, fit.model.weights)
            terms = [
                (self.header[index], index, weight)
                for index, weight in zip(indices, fit.model.weights.values())
            ]
            intercept = (
                [("intercept", None, fit.model.intercept)]
                if learner == "with_intercept"
                else []
            )
            rows += [
                (learner, *term, fit.n_rows, fit.log_loss) for term in intercept + terms
            ]
        schema = "learner string, term string, field_no int, weight double, n_rows bigint, log_loss double"
        return create_local_dataframe(spark, rows, schema)


def fit_models_from_csv(spark: SparkSession, path: str) -> FittedFraudModels:
    """Fit both models on all rows that are labelled 0 or 1 and contain only finite values.

    'with_intercept' is fitted to convergence on all columns except the label. 'descent' runs 100 gradient descent
    steps on all columns except the first (time) and the last (label).
    """
    header = read_header(spark, path)
    names = normalize_column_names(header, HEADER_ALIASES)
    fields = [
        LABEL if name == LABEL else f"field_{index}" for index, name in enumerate(names)
    ]
    features, descent_features = (
        [field for field in subset if field != LABEL]
        for subset in (fields, fields[1:-1])
    )
    if fields.count(LABEL) != 1 or not descent_features:
        raise InputError(
            f"Cannot read {path}: its header needs one {LABEL} column and features, but is {header}"
        )
    valid_df = filter_finite(
        read_numeric_csv(spark, path, header).toDF(*fields), features
    ).filter(F.col(LABEL).isin(0, 1))
    with wrap_read_errors(path):
        valid_df = materialize(valid_df, "delivery")
    converged_fit = fit_logistic(valid_df, features, LABEL)
    descent_fit = fit_gradient_descent(valid_df, descent_features, LABEL)
    descent_fit = replace(
        descent_fit, log_loss=mean_log_loss(valid_df, descent_fit.model, LABEL)
    )
    return FittedFraudModels(
        header, fields, {"with_intercept": converged_fit, "descent": descent_fit}
    )
