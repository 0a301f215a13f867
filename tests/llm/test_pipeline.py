import json

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from fitmill.llm.tables import SCHEMAS, read_corpus_table
from fitmill.llm.tokens.vocabularies import PIECE_MODEL, tokenizer_path
from fitmill.runtime import create_local_dataframe, materialize
from fitmill.sources.tables import table_path
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))


def write_folder(spark, data_dir, rows, benchmark_items):
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        table_path(data_dir, "documents")
    )
    create_local_dataframe(spark, benchmark_items, SCHEMAS["benchmark"]).write.parquet(
        table_path(data_dir, "benchmark")
    )
    create_local_dataframe(spark, [], SCHEMAS["labels"]).write.parquet(
        table_path(data_dir, "labels")
    )
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, processor):
    shared_text = generate_text(1, 60)
    benchmark_text = generate_text(2, 15)
    low_quality_prefix = generate_text(3, 60)
    rows = [
        (1, f"{low_quality_prefix} {'la ' * 200}"),
        (2, f"{generate_text(4, 70)} {shared_text}"),
        (3, f"{generate_text(4, 70)}\n{shared_text}".upper()),
        (4, f"{shared_text} {generate_text(5, 200)}"),
        (5, f"{generate_text(6, 60)} {benchmark_text}"),
        (6, low_quality_prefix),
        (6, low_quality_prefix),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    result = corpus_pipeline.run(
        spark, write_folder(spark, tmp_path, rows, [(0, benchmark_text)])
    ).collect()
    assert sorted((row.doc_id, processor.decode(row.token_ids)) for row in result) == [
        (2, rows[1][1]),
        (4, f" {generate_text(5, 200)}"),
        (5, f"{generate_text(6, 60)} "),
        (6, low_quality_prefix),
    ]


def test_each_stage_matches_reference_implementation(spark, tiny_dir, processor):
    docs = source_df = read_corpus_table(spark, tiny_dir, "documents")
    snapshots = [dict(docs.select("doc_id", "text").collect())]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, tiny_dir), "test")
        assert (
            docs.dtypes == source_df.dtypes
            and docs.filter("n_chars != length(text)").isEmpty()
        )
        snapshots.append(dict(docs.select("doc_id", "text").collect()))
    raw, filtered, near_deduped, substring_deduped, clean = snapshots
    assert all(before != after for before, after in zip(snapshots, snapshots[1:]))

    assert filtered.items() <= raw.items() and not any(
        brute_force.compute_quality_counts(text)[-1] for text in filtered.values()
    )
    assert near_deduped == {
        min_id: filtered[min_id]
        for *_, min_id in brute_force.near_duplicates(filtered.items())
    }
    for (doc_id, text), positions in zip(
        near_deduped.items(),
        brute_force.find_duplicate_positions(near_deduped.items(), 50),
    ):
        assert brute_force.words(substring_deduped.get(doc_id)) == remove_words_at(
            brute_force.words(text), positions
        )
    benchmark_items = read_table_rows(tiny_dir, "benchmark", "item_id", "text")
    for doc_id, text in substring_deduped.items():
        positions, _ = brute_force.contamination(text, benchmark_items, 10)
        assert brute_force.plain_words(clean.get(doc_id)) == remove_words_at(
            brute_force.plain_words(text), positions
        )
    encoded_rows = corpus_pipeline.STAGES[-1][1](spark, docs, tiny_dir).collect()
    assert {row.doc_id: row.token_ids for row in encoded_rows} == dict(
        zip(clean, processor.encode(list(clean.values())))
    )


def remove_words_at(words, positions):
    return [
        words[position] for position in sorted(set(range(len(words))) - set(positions))
    ]


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("quality_rules", [3, 3, None]),
        ("simhash_near_dedup", [1, 3, None]),
        ("substring_dedup", [1, 2, 3, 3, None]),
        ("benchmark_decontamination", [1, 2, 3, 3, None]),
        ("sentencepiece_encoding", [1, 2, 3, 3, None]),
    ],
)
def test_stage_handles_unfiltered_edge_case_rows(spark, tmp_path, name, kept_ids):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(1, 60)),
        (3, generate_text(1, 60)),
        (None, generate_text(2, 20_000)),
    ]
    data_dir = write_folder(spark, tmp_path, rows, [(None, None)])
    docs = read_corpus_table(spark, data_dir, "documents")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    assert_same_rows(result_df.select("doc_id").collect(), zip(kept_ids))
    assert name == "sentencepiece_encoding" or result_df.exceptAll(docs).isEmpty()


def test_empty_tables_produce_empty_output(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_folder(spark, tmp_path, [], []))
    assert result_df.collect() == [] and result_df.columns == [
        "doc_id",
        "token_ids",
        "n_tokens",
    ]


def test_cli_reports_each_stage_and_reuses_output_on_rerun(
    spark, tmp_path, capsys, processor
):
    rows = [
        (1, "too short"),
        (2, generate_text(1, 60)),
        (3, generate_text(1, 60)),
        (4, generate_text(2, 60)),
    ]
    argv = [
        write_folder(spark, tmp_path, rows, [(0, generate_text(2, 60))]),
        str(tmp_path / "run"),
    ]
    assert corpus_pipeline.main(argv) == corpus_pipeline.main(argv) == 0
    reports = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [report["rows_out"] for report in reports] == [3, 2, 2, 1, 1] * 2
    assert [report["reused"] for report in reports] == [False] * 5 + [True] * 5
    assert spark.read.parquet(
        reports[-1]["path"]
    ).first().token_ids == processor.encode(generate_text(1, 60))
