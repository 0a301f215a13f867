"""Train a toxicity classifier from many noisy labeling functions and a few labels, and score a corpus with it.

1. Lexicons are mined from the labeled documents, if any, and added to the hand-written labeling functions.
2. The labeling functions vote on every document, and a label model is fitted to the vote pattern counts.
3. The label model's posteriors become the soft labels of a linear classifier. Its terms are mined from those
   posteriors, so it learns words that no labeling function covers.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitmill.llm.common.labels import sample_by_id, clean_labels
from fitmill.llm.common.linear import LinearModel, fit_logistic_regression, sigmoid
from fitmill.llm.common.tasks import add_columns
from fitmill.llm.toxicity.label_model import LabelModel, fit_label_model
from fitmill.llm.toxicity.lexicon import (
    Lexicon,
    WordCounts,
    mine_lexicon,
    drop_near_duplicates,
)
from fitmill.llm.toxicity.voters import PATTERNS, LabelingFunctions, match_patterns
from fitmill.runtime import materialize

log = logging.getLogger(__name__)

MAX_SAMPLE_DOCUMENTS = 20_000
# The top-ranked terms each get their own weight; all terms also contribute to the aggregate features.
OWN_WEIGHT_TERMS = 128
PENALTY = 1.0

_SAMPLE_TASKS = 8
_DENSITY_SCALES = (0.003, 0.01, 0.03)
_N_FEATURES = OWN_WEIGHT_TERMS + 2 + len(_DENSITY_SCALES) + len(PATTERNS)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear ``classifier`` over a ``lexicon``, with the labeling functions and label model used to train it."""

    voters: LabelingFunctions
    label_model: LabelModel
    lexicon: Lexicon
    classifier: LinearModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the whole text is toxic. Null or empty text is scored as non-toxic."""
        lexicon = self.lexicon
        classifier = self.classifier

        def score_texts(texts: pa.Array) -> dict[str, np.ndarray]:
            return {
                "score": sigmoid(classifier.log_odds(_extract_features(texts, lexicon)))
            }

        return add_columns(docs, score_texts, "score double", "text")


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_sample: int = MAX_SAMPLE_DOCUMENTS
) -> ToxicityModel:
    """Fit a toxicity model on ``text`` and ``labels.toxic``. The labels may cover few documents or none.

    Vote patterns are counted over all documents. Lexicons and the classifier are fitted on at most ``max_sample``
    documents each, sampled by a hash of their id; rows with a null id are never sampled. Null, non-binary and
    conflicting labels are ignored. If there are no documents, every score is 0.5.
    """
    docs = docs.select("doc_id", "text")
    gold_labels = sample_by_id(
        clean_labels(labels, "toxic"), max_sample, "toxicity-labels"
    )
    lfs = LabelingFunctions.with_mined(
        mine_lexicon(
            _materialize_and_deduplicate(
                _repartition_sample(docs.join(gold_labels, "doc_id"))
            )
        )
    )
    label_model = _fit_label_model(docs.join(gold_labels, "doc_id", "left"), lfs)
    log.info(
        "Voter accuracies: %s",
        dict(zip(lfs.names, label_model.accuracies.round(3).tolist())),
    )

    def predict_soft_labels(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"posterior": label_model.posterior(lfs.ballots(texts))}

    sampled_ids = sample_by_id(
        docs.select("doc_id").dropna(), max_sample, "toxicity-training"
    )
    sample = add_columns(
        _repartition_sample(docs.join(sampled_ids, "doc_id", "left_semi")),
        predict_soft_labels,
        "posterior double",
        "text",
    )
    sample = _materialize_and_deduplicate(
        sample.join(gold_labels, "doc_id", "left").withColumn(
            "label", F.coalesce("label", "posterior")
        )
    )
    terms = [
        *mine_lexicon(sample).terms,
        *lfs.trusted(label_model.accuracies).all_terms.terms,
    ]
    lexicon = Lexicon(tuple(dict.fromkeys(terms)))
    return ToxicityModel(
        lfs, label_model, lexicon, _fit_classifier(sample, lexicon, max_sample)
    )


def _repartition_sample(sample: DataFrame) -> DataFrame:
    """Rebalance a sample, which has many tiny partitions for a large corpus and only one for a small corpus."""
    return sample.repartition(_SAMPLE_TASKS)


def _materialize_and_deduplicate(sample: DataFrame) -> DataFrame:
    return drop_near_duplicates(materialize(sample, "toxicity-sample"))


def _fit_label_model(docs: DataFrame, lfs: LabelingFunctions) -> LabelModel:
    with_votes = add_columns(
        docs, lambda texts: {"ballot": lfs.ballots(texts)}, "ballot bigint", "text"
    )
    vote_counts = (
        with_votes.groupBy("ballot", F.col("label").cast("double").alias("label"))
        .count()
        .toArrow()
    )
    vote_masks, labels, counts = (
        column.to_numpy() for column in vote_counts.sort_by("ballot").columns
    )
    return fit_label_model(vote_masks, counts, labels, len(lfs.names))


def _fit_classifier(
    sample: DataFrame, lexicon: Lexicon, max_sample: int
) -> LinearModel:
    def featurize(texts: pa.Array) -> dict[str, list]:
        return {"features": list(_extract_features(texts, lexicon))}

    with_features = add_columns(sample, featurize, "features array<float>", "text")
    examples = (
        with_features.select("doc_id", "features", "label")
        .distinct()
        .limit(max_sample)
        .toArrow()
    )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _N_FEATURES)
    )
    return fit_logistic_regression(features, examples["label"].to_numpy(), PENALTY)


def _extract_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Build the feature matrix: top-term indicators, lexicon match count and density, and regex matches."""
    counts = WordCounts(texts)
    term_indices = lexicon.first_terms(counts)
    hits = lexicon.hits(counts)
    top_term_entries = np.flatnonzero(
        term_indices < min(OWN_WEIGHT_TERMS, len(lexicon.terms))
    )
    has_term = np.zeros((len(texts), OWN_WEIGHT_TERMS), np.float32)
    has_term[counts.texts[top_term_entries], term_indices[top_term_entries]] = 0.5
    aggregates = [
        hits.distinct >= 2,
        np.log1p(hits.distinct),
        *(np.tanh(hits.density / s) for s in _DENSITY_SCALES),
    ]
    return np.column_stack([has_term, *aggregates, *match_patterns(texts)]).astype(
        np.float32
    )
