"""The toxic texts in this module are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from fitmill.llm.tables import SCHEMAS
from fitmill.llm.toxicity.classifier import fit_toxicity
from fitmill.llm.toxicity.label_model import fit_label_model
from fitmill.llm.toxicity.lexicon import (
    Lexicon,
    WordCounts,
    prune_redundant_stems,
    drop_near_duplicates,
)
from fitmill.llm.toxicity.voters import LabelingFunctions
from fitmill.runtime import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

SLURS = ["grobnak", "grobnix", "grobnul", "grobnöt", "zurf", "plonx"]


def make_corpus(seeds, insults):
    """Yield (id, text, label) rows, inserting three of the insults into every fifth text."""
    for seed in seeds:
        rng, is_toxic = random.Random(seed), seed % 5 == 0
        words = (
            generate_text(seed, rng.randint(30, 200), vocabulary=800).split()
            + rng.sample(insults, 3) * is_toxic
        )
        yield seed, " ".join(rng.sample(words, len(words))), int(is_toxic)


def fit_model(spark, rows, labeled_rows, **options):
    labels_df = create_local_dataframe(
        spark,
        [(doc_id, None, label) for doc_id, _, label in labeled_rows],
        SCHEMAS["labels"],
    )
    return fit_toxicity(
        documents(spark, [row[:2] for row in rows]), labels_df, **options
    )


def scores(spark, model, texts):
    scored_df = model.score(
        with_conflicting_columns(documents(spark, enumerate(texts)))
    )
    return np.array([row.score for row in scored_df.orderBy("doc_id").collect()])


def test_lexicon_counts_words_and_stems_case_insensitively():
    counts = WordCounts(
        pa.array(["Zurf, «ZURF» zurfs gro GRÖBER gröb", None, "nothing"])
    )
    hits = Lexicon(("zurf", "gröb*", "gröbe*")).hits(counts)
    assert hits.total.tolist() == [4, 0, 0] and hits.density[0] == pytest.approx(4 / 56)


@pytest.mark.parametrize(
    ("text", "voter"),
    [
        ("what a moron", "any_insults"),
        ("vile and pathetic", "several_contempt"),
        ("You're such an idiot", "name_calling"),
        ("just shut up", "threat"),
        ("oh sh*t", "masked_profanity"),
        ("GET OUT RIGHT NOW!!", "shouting"),
        ("a grobnak", "any_mined_stems"),
    ],
)
def test_labeling_function_fires_only_on_matching_text(text, voter):
    labeling_functions = LabelingFunctions.with_mined(Lexicon(("grobn*", "zurf")))
    toxic_mask, benign_mask = labeling_functions.ballots(
        pa.array([text, "A calm note on foolproof shutters."])
    )
    assert toxic_mask >> labeling_functions.names.index(voter) & 1 and benign_mask == 0


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    is_toxic = rng.random(200_000) < 0.2
    rates = [
        (0.02, 0.8),
        (0.05, 0.6),
        (0.01, 0.5),
        (0.03, 0.7),
        (0.02, 0.4),
        (0.15, 0.6),
        (0.3, 0.3),
    ]
    votes = [
        rng.random(len(is_toxic)) < np.where(is_toxic, tpr, fpr) for fpr, tpr in rates
    ]
    votes += [votes[5] ^ (rng.random(len(is_toxic)) < 0.02)]
    vote_masks = np.column_stack(votes) @ (1 << np.arange(8))
    distinct_masks, counts = np.unique(vote_masks, return_counts=True)
    model = fit_label_model(distinct_masks, counts, np.full(len(counts), np.nan), 8)
    assert model.toxic_share == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [is_toxic[vote].mean() for vote in votes], abs=0.05
    )
    assert model.correlations[5, 7] > 0.8 and abs(model.correlations[0, 1]) < 0.1
    correlated_posterior, independent_posterior = model.posterior(
        np.array([1 << 5 | 1 << 7, 1 << 0 | 1 << 3])
    )
    assert correlated_posterior < 0.2 and independent_posterior > 0.8


def test_words_and_stems_learned_from_labels_generalize_to_new_documents(spark):
    train_rows = list(make_corpus(range(400), SLURS))
    test_rows = list(make_corpus(range(1000, 1300), SLURS))
    model = fit_model(spark, train_rows, train_rows[:250], max_sample=200)
    test_scores = scores(spark, model, [text for _, text, _ in test_rows])
    assert np.mean((test_scores >= 0.3) == [label for *_, label in test_rows]) >= 0.98
    unseen_forms_text = f"{generate_text(1, 80)} Grobnest grobnum"
    toxic_suffix_text = f"{generate_text(2, 20_000)} {' '.join(SLURS) * 60}"
    assert scores(spark, model, [unseen_forms_text, toxic_suffix_text]).min() > 0.5
    assert scores(spark, model, EDGE_CASE_TEXTS).max() < 0.1


def test_prunes_stems_covered_by_longer_term():
    term_counts = {
        "mor*": 21,
        "moron*": 20,
        "moron": 20,
        "gro*": 30,
        "grobn*": 30,
        "grobnak": 12,
        "grobnix": 18,
    }
    assert prune_redundant_stems(term_counts) == (
        "moron",
        "grobn*",
        "grobnak",
        "grobnix",
    )


def test_unseen_words_sharing_prefix_with_insult_are_not_flagged(spark):
    rows = list(
        make_corpus(range(300), ["moron", "trash", "worthless", "disgusting", "clown"])
    )
    benign_text, toxic_text = (
        f"{generate_text(1, 60)} {words}"
        for words in ("more trains work close to the district", "trash clown")
    )
    benign_score, toxic_score = scores(
        spark, fit_model(spark, rows, rows), [benign_text, toxic_text]
    )
    assert benign_score < 0.1 and toxic_score > 0.5


def test_classifier_generalizes_beyond_labeling_functions_without_labels(spark):
    rows = list(
        make_corpus(range(600), ["idiot", "moron", "vile", "scum", "zurf", "plonx"])
    )
    model = fit_model(spark, rows, [])
    assert model.voters.ballots(pa.array(["zurf plonx"])) == [0] and {
        "zurf",
        "plonx",
    } <= set(model.lexicon.terms)
    toxic_score, benign_score = scores(
        spark, model, [f"{generate_text(1, 60)} zurf plonx", generate_text(1, 60)]
    )
    assert toxic_score > 0.5 and benign_score < 0.1


def test_lexicon_excludes_benign_words_from_heavily_duplicated_toxic_text(spark):
    spam = " ".join(f"rare{i}" for i in range(150))
    rows = [
        *make_corpus(range(300), SLURS),
        *((1000 + i, f"{spam} zurf plonx grobnak {i}", 1) for i in range(150)),
    ]
    assert not [
        term
        for term in fit_model(spark, rows, rows).lexicon.terms
        if term.startswith("rar")
    ]


def test_documents_sharing_only_one_line_are_not_deduplicated(spark):
    rows = [
        (seed, f"{generate_text(seed, 200)} {generate_text(999, 14)}")
        for seed in range(100)
    ]
    near_duplicates = [(100 + seed, f"{text} again") for seed, text in rows[:10]]
    deduplicated_df = drop_near_duplicates(documents(spark, [*rows, *near_duplicates]))
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(100))


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_edge_case_and_empty_training_data_yield_scores_between_zero_and_one(
    spark, texts
):
    rows = [(i % 4 or None, text, 1) for i, text in enumerate(texts * 2)]
    actual = scores(
        spark,
        fit_model(spark, rows, [*rows[:3], (2, "", 0), (3, "", None)]),
        EDGE_CASE_TEXTS,
    )
    assert len(actual) == len(EDGE_CASE_TEXTS) and ((0 < actual) & (actual < 1)).all()
