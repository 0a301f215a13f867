import os
import subprocess
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import fitmill
from fitmill.llm.common import tasks
from fitmill.llm.common.labels import sample_by_id, clean_labels
from fitmill.llm.common.linear import LinearModel, fit_logistic_regression, sigmoid
from fitmill.llm.common.spans import WordSpans
from fitmill.llm.common.words import ALPHANUMERIC, Words, hash_word_spans
from fitmill.runtime import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS


def decode_words(words):
    tokens = [word.decode() for word in words.vocabulary.take(words.ids).to_pylist()]
    return [tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_TEXTS) | st.text(), max_size=6),
    st.integers(0, 2),
)
def test_tokenization_matches_regex_reference(texts, offset):
    sliced = pa.array(texts, pa.string())[offset:]
    assert decode_words(Words(sliced)) == [
        brute_force.words(text) for text in texts[offset:]
    ]
    assert decode_words(Words(sliced, ALPHANUMERIC, lower=True)) == list(
        map(brute_force.plain_words, texts[offset:])
    )


def test_span_hash_depends_only_on_word_sequence():
    words = Words(pa.array(["x a b c", "a  b\nc b a c"]))
    original, duplicate, reordered, shorter = hash_word_spans(
        words, np.array([1, 4, 7, 1]), np.array([4, 7, 10, 3]), seed=0
    )
    assert (
        original
        == duplicate
        == hash_word_spans(
            Words(pa.array(["a b c"])), np.array([0]), np.array([3]), seed=0
        )[0]
    )
    assert len({original, reordered, shorter}) == 3


def test_spans_merge_within_but_not_across_documents():
    spans = WordSpans(np.array([2, 0, 4, 1]), np.array([4, 1, 5, 2])).to_spans(
        Words(pa.array(["a b é d", None, " e f"]))
    )
    assert [
        [tuple(span.values()) for span in doc_spans] for doc_spans in spans.to_pylist()
    ] == [[(0, 4, 0, 8)], [], [(0, 1, 1, 2)]]


def test_slice_batches_limits_size_and_isolates_oversized_text():
    batch = pa.record_batch({"text": ["ab", None, "cde", "f", "x" * 9, "", "g"]})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in tasks.slice_batches([batch], "text", size=5)
    ]
    assert chunks == [["ab", None, "cde"], ["f"], ["x" * 9], ["", "g"]]


def test_clean_labels_drops_invalid_and_conflicting_labels(spark):
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 2),
        (None, 1),
        (5, 0),
        (5, None),
    ]
    assert sorted(
        clean_labels(
            create_local_dataframe(spark, rows, "doc_id bigint, y int"), "y"
        ).collect()
    ) == [(1, 1), (5, 0)]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    ids_df = spark.range(5000).toDF("doc_id")
    sample = sorted(sample_by_id(ids_df, 100, "test").collect())
    assert len(sample) == 100 and sample == sorted(
        sample_by_id(ids_df.repartition(5), 100, "test").collect()
    )
    assert sample_by_id(ids_df.filter("doc_id < 40"), 100, "test").count() == 40


def test_logistic_regression_fits_soft_targets_and_falls_back_to_prior():
    features = np.random.default_rng(1).normal(size=(500, 3))
    model = fit_logistic_regression(
        features, sigmoid(features @ [2, -1, 0] + 0.5), penalty=1e-6
    )
    assert [*model.weights, model.intercept] == pytest.approx([2, -1, 0, 0.5], abs=1e-3)
    assert np.isfinite(
        fit_logistic_regression(features, np.ones(500), penalty=1).intercept
    )
    assert (
        fit_logistic_regression(
            features[:0], np.ones(0), 1, LinearModel(np.ones(3), 4)
        ).intercept
        == 4
    )


def test_workers_import_package_without_installation(tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(fitmill.__file__).parents[1])!r})
from pyspark.sql import SparkSession
from fitmill.llm.dedup.simhash import with_fingerprints
settings = {{"spark.ui.enabled": "false", "spark.checkpoint.dir": {str(tmp_path)!r}}}
spark = SparkSession.builder.master("local[1]").config(map=settings).getOrCreate()
print(with_fingerprints(spark.sql("SELECT 'a b' AS text")).first().fingerprint % 2**64)
"""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [sys.executable, "-c", script]
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, timeout=300
    )
    assert result.stdout.split()[-1:] == [
        b"%d" % brute_force.fingerprint("a b")
    ], result.stderr.decode()[-2000:]
