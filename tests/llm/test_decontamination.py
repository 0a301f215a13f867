import pytest

from fitmill.llm.decontamination import decontaminate, find_contamination
from fitmill.llm.tables import SCHEMAS
from fitmill.runtime import create_local_dataframe
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_final_plan,
    generate_text,
    with_conflicting_columns,
)

# Synthetic benchmark data.
QUESTION = "Which of the nine rivers in Öland runs north for most of its course?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, QUESTION),
    (2, "two words"),
    (None, "äpfel und"),
    (None, "再见"),
    (3, None),
    (4, " ?! "),
    (5, "la " * 12),
    *((20 + seed, generate_text(seed, 14, vocabulary=2)) for seed in range(6)),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_local_dataframe(spark, items, SCHEMAS["benchmark"])


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(10, 2**20), (10, 200), (1, 2**20)]
)
def test_find_contamination_matches_brute_force(spark, window, block_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        f"Before. {QUESTION} After, 再见!",
        QUESTION.upper(),
        QUESTION.replace(" ", " --\n").replace("nine", "NINE"),
        "which of the nine rivers in Öland runs north",
        "for most of its course",
        "la " * 40_000,
        *(generate_text(100 + seed, 300, vocabulary=2) for seed in range(8)),
    ]
    rows = [*enumerate(texts), (None, QUESTION), (7, QUESTION), (7, QUESTION)]
    docs = with_conflicting_columns(documents(spark, rows))
    actual = find_contamination(docs, benchmark(spark), window, block_bytes).collect()
    assert_same_rows([(row.doc_id, row.text) for row in actual], rows)
    for row in actual:
        positions, item_ids = brute_force.contamination(
            row.text, BENCHMARK_ITEMS, window
        )
        assert (
            brute_force.get_covered_positions(row.hit_spans),
            row.n_hit,
            row.item_ids,
        ) == (positions, len(positions), item_ids)
        assert row.n_words == len(brute_force.plain_words(row.text))
        assert all(
            left.word_end < right.word_start
            for left, right in zip(row.hit_spans, row.hit_spans[1:])
        )


def test_decontaminate_removes_only_contaminated_spans(spark):
    rows = [
        (1, f"Größe:\n\n{QUESTION}\tEnd"),
        (2, "Two words"),
        (3, None),
        (4, " "),
        (5, "clean  text\n"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    clean_df = decontaminate(docs, benchmark(spark))
    assert clean_df.dtypes == docs.dtypes
    assert clean_df.filter("doc_id = 1").select("text", "n_chars").collect() == [
        ("Größe:\n\n?\tEnd", 13)
    ]
    assert_same_rows(
        clean_df.filter("doc_id > 1").collect(), docs.filter("doc_id > 2").collect()
    )


def test_handles_empty_tables(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).collect() == []
    result_df = find_contamination(
        documents(spark, [(1, QUESTION)]), benchmark(spark, [])
    )
    assert result_df.select("n_words", "n_hit", "item_ids").collect() == [(14, 0, [])]


def test_plan_evaluates_udf_once_without_shuffle(spark):
    docs = spark.range(4).selectExpr("id AS doc_id", "string(id) AS text")
    plan = get_final_plan(
        find_contamination(docs, benchmark(spark)).filter("n_hit = 0")
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
