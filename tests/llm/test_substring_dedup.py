import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fitmill.llm.common.expressions import split_words
from fitmill.llm.dedup import substrings
from fitmill.llm.dedup.substrings import find_repeats, remove_repeats
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def assert_equals_brute_force(spark, rows, window, **options):
    result_rows = find_repeats(
        with_conflicting_columns(documents(spark, rows)), window, **options
    ).collect()
    expected = [
        (*row, tuple(positions))
        for row, positions in zip(
            rows, brute_force.find_duplicate_positions(rows, window)
        )
    ]
    actual = [
        (
            row.doc_id,
            row.text,
            tuple(brute_force.get_covered_positions(row.repeat_spans)),
        )
        for row in result_rows
    ]
    assert Counter(actual) == Counter(expected) and any(
        positions for *_, positions in expected
    )
    assert all(
        row.n_removed == len(positions)
        for row, (*_, positions) in zip(result_rows, actual)
    )


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 400), (4, 6), (12, 2)])
def test_find_repeats_matches_brute_force_on_random_text(spark, window, vocabulary):
    texts = [
        generate_text(seed, random.Random(seed).randrange(120), vocabulary)
        for seed in range(30)
    ]
    assert_equals_brute_force(
        spark, list(enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS], -5)), window
    )


def test_handles_injected_duplicates_edge_case_ids_and_periodic_text(spark):
    passage = generate_text(1, 50)
    other_passage = generate_text(2, 70)
    rows = [
        (5, f"{generate_text(3, 80)} {passage} {generate_text(4, 30)}"),
        (6, passage.replace(" ", "\n\t")),
        (
            7,
            f"{generate_text(5, 20)} {passage.rpartition(' ')[0]} {generate_text(6, 60)}",
        ),
        (8, passage.upper()),
        (9, f"{other_passage} and {other_passage}"),
        (9, f"{other_passage} and {other_passage}"),
        (9, f"also {other_passage}"),
        (None, passage),
        (None, generate_text(7, 60)),
        (10, generate_text(7, 60)),
        (11, "la " * 60),
        (2**63 - 1, "la " * 30_000),
        (-(2**63), generate_text(3, 55)),
    ]
    assert_equals_brute_force(spark, rows, 50)


@pytest.fixture
def loads(monkeypatch):
    """Record the word count of the largest shard in each search run by the test."""
    max_shard_sizes = []
    original_map_groups = substrings.map_groups

    def spy_map_groups(passages_df, key, *args):
        max_shard_sizes.append(
            passages_df.groupBy(key)
            .agg(F.sum(F.size(split_words("text"))).alias("n"))
            .agg(F.max("n"))
            .first()[0]
        )
        return original_map_groups(passages_df, key, *args)

    monkeypatch.setattr(substrings, "map_groups", spy_map_groups)
    return max_shard_sizes


def test_identical_rows_are_sent_to_shard_once(spark, loads):
    rows = [
        *[(1, generate_text(1, 40))] * 300,
        (2, f"{generate_text(2, 20)} {generate_text(1, 40)}"),
    ]
    assert_equals_brute_force(spark, rows, 12, words_per_shard=200)
    assert max(loads) <= 200


def test_shard_size_is_bounded_with_duplicates_and_boilerplate(spark, loads):
    base_words = generate_text(1, 40).split()
    rng = random.Random(2)
    near_duplicates = [
        " ".join(f"x{rng.random()}" if rng.random() < 0.06 else w for w in base_words)
        for _ in range(150)
    ]
    boilerplate_texts = [
        f"{generate_text(seed, 15)} {generate_text(9, 8)} {generate_text(-seed - 1000, 15)}"
        for seed in range(10, 160)
    ]
    rows = list(
        enumerate([*near_duplicates, *boilerplate_texts, *[generate_text(3, 40)] * 150])
    )
    assert_equals_brute_force(spark, rows, 12, words_per_shard=200)
    assert len(loads) > 1 and max(filter(None, loads)) < 5 * 200


def test_remove_repeats_removes_only_duplicate_spans(spark):
    rows = [
        (1, "a b c d"),
        (2, "é\n\nb  c d\tz"),
        (3, " a b c "),
        (4, None),
        (5, " "),
        (6, "c  d\n"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = remove_repeats(docs, window=3)
    assert deduped_df.dtypes == docs.dtypes
    assert deduped_df.filter("doc_id = 2").select("text", "n_chars").collect() == [
        ("é\n\n\tz", 5)
    ]
    assert_same_rows(
        deduped_df.filter("doc_id != 2").collect(),
        docs.filter("doc_id NOT IN (2, 3)").collect(),
    )


def test_handles_empty_table_and_rejects_invalid_window(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="window"):
        find_repeats(documents(spark, []), window=0)
