"""A semi-supervised quality classifier based on co-training (Blum and Mitchell, 1998).

One classifier uses a document's text and the other only its metadata. In each round, both score all
unlabelled documents, and each is refitted with the other's high-confidence pseudo-labels. Held-out
labels are used to calibrate the two views and fit their blending weights.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitmill.llm.common.expressions import hash_uniform
from fitmill.llm.common.labels import sample_by_id, clean_labels
from fitmill.llm.common.linear import LinearModel, fit_logistic_regression, sigmoid
from fitmill.llm.common.tasks import Columns, add_columns
from fitmill.llm.quality.views import CATEGORIES, VIEWS, to_feature_matrix, with_views
from fitmill.runtime import materialize

log = logging.getLogger(__name__)

_PENALTIES = {"text_view": 0.1, "metadata_view": 1.0}
_CALIBRATION_PENALTY = 1.0
_SCORE_COLUMNS = {"text_view": "text_score", "metadata_view": "metadata_score"}


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    Each view is fitted on at most ``max_labelled`` labelled documents and about as many pseudo-labelled ones.
    A pseudo-label requires a calibrated probability of at least ``confidence``. The pseudo-label quota grows
    over the ``n_rounds`` rounds.
    """

    categories: Sequence[str] = CATEGORIES
    n_rounds: int = 3
    confidence: float = 0.9
    calibration_share: float = 0.3
    max_labelled: int = 15_000


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier per view, their ``blend``, and each view's pseudo-label count per round."""

    categories: Sequence[str]
    views: Mapping[str, LinearModel]
    blend: LinearModel
    exchanged: Sequence[Mapping[str, int]] = ()

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the probability that each document is good: ``text_score``, ``metadata_score`` and blended ``score``."""
        return self.score_views(with_views(docs, self.categories)).drop(*VIEWS)

    def score_views(self, features_df: DataFrame) -> DataFrame:
        """Add the same columns as ``score`` to rows that already have their view features."""

        def score_batch(*packed_features: pa.Array) -> Columns:
            log_odds = _log_odds(self.views, dict(zip(VIEWS, packed_features)))
            return dict(zip(_SCORE_COLUMNS.values(), sigmoid(log_odds.T))) | {
                "score": sigmoid(self.blend.log_odds(log_odds))
            }

        return add_columns(
            features_df,
            score_batch,
            "text_score double, metadata_score double, score double",
            *VIEWS,
        )


def fit_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Co-train a quality model on ``labels.quality`` and all unlabelled documents.

    Labels that are null, neither 0 nor 1, or conflicting are ignored, and rows with a null id are treated as
    unlabelled. With no labels, every score is 0.5.
    """
    return _co_train(_materialize_views(docs, config), labels, config)


def score_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Fit a model as in ``fit_quality`` and return ``doc_id`` and the three scores for each input row.

    Each text is read only once.
    """
    features_df = _materialize_views(docs, config)
    return _co_train(features_df, labels, config).score_views(features_df).drop(*VIEWS)


def _materialize_views(docs: DataFrame, config: CoTrainingConfig) -> DataFrame:
    return materialize(
        with_views(docs, config.categories).select("doc_id", *VIEWS), "views"
    )


def _co_train(
    features_df: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> QualityModel:
    """Run co-training. Documents whose labels are not sampled count as unlabelled, so the joins need no shuffle."""
    sampled_labels = sample_by_id(
        clean_labels(labels, "quality"), config.max_labelled, "quality-labels"
    )
    is_calibration = (
        hash_uniform("quality-calibration", "doc_id") < config.calibration_share
    )
    labelled = (
        features_df.join(sampled_labels, "doc_id")
        .distinct()
        .withColumn("calibrates", is_calibration)
    )
    labelled = labelled.limit(config.max_labelled).toArrow()
    training_set = labelled.filter(~pc.field("calibrates"))
    calibration_set = labelled.filter(pc.field("calibrates"))
    unlabelled_df = features_df.join(sampled_labels, "doc_id", "left_anti")

    model = _fit({view: [training_set] for view in VIEWS}, calibration_set, config, ())
    class_counts = np.bincount(training_set["label"].to_numpy(), minlength=2)
    for round_number in range(1, config.n_rounds + 1):
        quotas = np.ceil(class_counts * round_number / config.n_rounds)
        pseudo_labels = _select_pseudo_labels(
            model.score_views(unlabelled_df), quotas, config.confidence
        )
        labels_by_teacher = {
            view: pseudo_labels.filter(pc.field("teacher") == view) for view in VIEWS
        }
        training_tables = {
            student: [training_set, labels_by_teacher[teacher]]
            for student, teacher in (VIEWS, VIEWS[::-1])
        }
        pseudo_label_counts = (
            *model.exchanged,
            {view: len(rows) for view, rows in labels_by_teacher.items()},
        )
        model = _fit(training_tables, calibration_set, config, pseudo_label_counts)
    log.info("Pseudo-labels given per round: %s", model.exchanged)
    return model


def _select_pseudo_labels(
    scored_df: DataFrame, quotas: np.ndarray, min_confidence: float
) -> pa.Table:
    """Sample about ``quotas[label]`` high-confidence predictions for each view and class."""

    def predict_label(view: str):
        score = F.col(_SCORE_COLUMNS[view])
        label = F.when(score >= min_confidence, 1).when(score <= 1 - min_confidence, 0)
        return F.struct(F.lit(view).alias("teacher"), label.alias("label"))

    confident_df = scored_df.select(
        "doc_id", *VIEWS, F.inline(F.array(*map(predict_label, VIEWS)))
    ).filter("label IS NOT NULL")
    sample_rate = F.lit(0.0)
    for teacher, label, count in (
        confident_df.groupBy("teacher", "label").count().collect()
    ):
        in_group = (F.col("teacher") == teacher) & (F.col("label") == label)
        sample_rate = F.when(in_group, float(quotas[label] / count)).otherwise(
            sample_rate
        )
    sampled_df = confident_df.filter(
        hash_uniform("pseudo-label", "teacher", "doc_id", *VIEWS) < sample_rate
    ).distinct()
    return sampled_df.limit(2 * len(VIEWS) * int(quotas.sum())).toArrow()


def _fit(
    training_tables: Mapping[str, Sequence[pa.Table]],
    calibration_set: pa.Table,
    config: CoTrainingConfig,
    pseudo_label_counts: Sequence[Mapping[str, int]],
) -> QualityModel:
    y_true = calibration_set["label"].to_numpy()
    packed_features = {view: calibration_set[view].combine_chunks() for view in VIEWS}
    view_models = {}
    for view, tables in training_tables.items():
        features = np.concatenate(
            [to_feature_matrix(view, table[view].combine_chunks()) for table in tables]
        )
        base_model = fit_logistic_regression(
            features,
            np.concatenate([table["label"].to_numpy() for table in tables]),
            _PENALTIES[view],
        )
        view_models[view] = _calibrate(
            base_model, to_feature_matrix(view, packed_features[view]), y_true
        )
    # The prior assumes conditionally independent views: their log-odds add up, with the base rate counted once.
    blend_prior = LinearModel(
        np.ones(len(VIEWS)),
        -math.log((y_true.sum() + 1) / (len(y_true) - y_true.sum() + 1)),
    )
    blend = fit_logistic_regression(
        _log_odds(view_models, packed_features),
        y_true,
        _CALIBRATION_PENALTY,
        blend_prior,
    )
    return QualityModel(config.categories, view_models, blend, pseudo_label_counts)


def _calibrate(
    model: LinearModel, features: np.ndarray, y_true: np.ndarray
) -> LinearModel:
    """Calibrate a model with Platt scaling, folding the scaling into its weights and intercept."""
    scaling = fit_logistic_regression(
        model.log_odds(features)[:, None],
        y_true,
        _CALIBRATION_PENALTY,
        LinearModel(np.ones(1)),
    )
    return LinearModel(
        model.weights * scaling.weights[0],
        model.intercept * scaling.weights[0] + scaling.intercept,
    )


def _log_odds(
    view_models: Mapping[str, LinearModel], packed_features: Mapping[str, pa.Array]
) -> np.ndarray:
    return np.column_stack(
        [
            view_models[view].log_odds(to_feature_matrix(view, packed_features[view]))
            for view in VIEWS
        ]
    )
