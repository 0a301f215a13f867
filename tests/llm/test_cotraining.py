import random
from dataclasses import replace

import numpy as np
import pytest

from fitmill.llm.quality.cotraining import CoTrainingConfig, fit_quality, score_quality
from fitmill.llm.quality.views import with_views
from fitmill.llm.tables import SCHEMAS
from fitmill.runtime import create_local_dataframe
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

# Synthetic test data: clean text and two dissimilar kinds of low-quality text.
TEXT_TRANSFORMS = {
    "good": lambda text: text,
    "symbols": lambda text: text.replace(" ", "## "),
    "accents": lambda text: text.replace("w", "é"),
}


def make_corpus(spark, kinds, first_id=0, source=None):
    def make_row(doc_id, kind):
        text = TEXT_TRANSFORMS[kind](
            generate_text(doc_id, random.Random(doc_id).randint(60, 200))
        )
        return (
            doc_id,
            text,
            "en",
            source or ("journal" if kind == "good" else "farm"),
            len(text),
        )

    return create_local_dataframe(
        spark,
        (make_row(*pair) for pair in enumerate(kinds, first_id)),
        SCHEMAS["documents"],
    )


def test_text_and_metadata_views_are_independent(spark):
    rows = [
        (1, "ab cd", "en", "x", 5),
        (2, "ab cd", "de", None, 5),
        (3, "AB #1", "en", "x", 5),
    ]
    original, metadata_changed, text_changed = (
        with_views(create_local_dataframe(spark, rows, SCHEMAS["documents"]))
        .orderBy("doc_id")
        .collect()
    )
    assert original.text_view == metadata_changed.text_view != text_changed.text_view
    assert (
        original.metadata_view
        == text_changed.metadata_view
        != metadata_changed.metadata_view
    )


def test_text_view_learns_unlabelled_noise_type_from_metadata_pseudo_labels(spark):
    kinds = ["good", "good", "symbols"] * 100 + [
        "good",
        "good",
        "symbols",
        "accents",
    ] * 200
    labels_df = create_local_dataframe(
        spark, [(i, int(kinds[i] == "good"), 0) for i in range(300)], SCHEMAS["labels"]
    )
    train_df = make_corpus(spark, kinds)
    holdout_df = make_corpus(
        spark, list(TEXT_TRANSFORMS) * 40, first_id=3000, source="new"
    )

    def get_text_scores(model):
        scored_pdf = model.score(holdout_df).orderBy("doc_id").toPandas()
        return dict(
            zip(
                TEXT_TRANSFORMS,
                scored_pdf.text_score.to_numpy().reshape(-1, len(TEXT_TRANSFORMS)).T,
            )
        )

    baseline_model, cotrained_model = (
        fit_quality(train_df, labels_df, CoTrainingConfig(n_rounds=n_rounds))
        for n_rounds in (0, 3)
    )
    baseline_scores = get_text_scores(baseline_model)
    cotrained_scores = get_text_scores(cotrained_model)
    assert baseline_scores["accents"].min() > 0.5 > cotrained_scores["accents"].max()
    assert cotrained_scores["good"].min() > 0.5 > cotrained_scores["symbols"].max()
    for view in ("text_view", "metadata_view"):
        counts = [round_counts[view] for round_counts in cotrained_model.exchanged]
        assert 0 < counts[0] < counts[1] < counts[2] < 300


def test_edge_case_rows_are_scored_and_sample_size_limits_pseudo_labels(spark):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(0, 30_000),
                *(generate_text(seed, 60) for seed in range(200)),
            ]
        ),
        *[(None, "x")] * 300,
    ]
    docs_df = with_conflicting_columns(documents(spark, rows + rows[:3]))
    labels = [
        (None, 1, 0),
        (1, None, 0),
        (2, 7, 0),
        *((i, int(i > 9), 0) for i in range(3, 150)),
    ]
    labels = create_local_dataframe(spark, labels, SCHEMAS["labels"])
    config = CoTrainingConfig(n_rounds=1, max_labelled=30)
    scored_rows = score_quality(docs_df, labels, config).collect()
    assert_same_rows(
        [row[:1] for row in scored_rows], [row[:1] for row in rows + rows[:3]]
    )
    assert all(0 < score < 1 for row in scored_rows for score in row[1:])
    assert (
        max(
            fit_quality(docs_df, labels, replace(config, confidence=0.6))
            .exchanged[0]
            .values()
        )
        <= 2 * 30
    )


@pytest.mark.parametrize("texts", [[], ["some text", None]])
def test_scores_default_to_half_without_labels(spark, texts):
    scored_df = score_quality(
        documents(spark, enumerate(texts)),
        create_local_dataframe(spark, [], SCHEMAS["labels"]),
    )
    assert np.array_equal(
        [row.score for row in scored_df.collect()], [0.5] * len(texts)
    )
