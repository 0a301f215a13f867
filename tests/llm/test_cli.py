import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fitmill.llm.cli import main
from fitmill.llm.tokens.token_files import read_token_files
from fitmill.llm.tokens.vocabularies import PIECE_MODEL, WORD_TOKENIZER, tokenizer_path
from tests.llm.corpora import generate_text

# Synthetic test data.
TEXTS = {
    1: generate_text(1, 60),
    2: generate_text(1, 60).upper(),
    3: "one two three four",
    4: "zero one two three",
}


@pytest.fixture
def folder(spark, tmp_path):
    metadata = {"lang": ["en"] * 4, "source": ["a", "a", "b", "b"]}
    tables = {
        "docs": {"doc_id": list(TEXTS), "text": list(TEXTS.values()), **metadata},
        "labels": {"doc_id": [1, 3], "quality": [1, 0], "toxic": [0, 1]},
        "items": {"item_id": [1], "text": ["three four"]},
        "pages": {
            "doc_id": [1],
            "html": ["<nav>Home</nav><article><p>Fish &amp; chips.</p></article>"],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / name)
    return tmp_path


def run(folder, command, *options, source="docs", target="out"):
    return main(
        [
            command,
            str(folder / source),
            str(folder / target),
            *(option.format(folder) for option in options),
        ]
    )


def read_output_column(folder, column):
    return {
        row["doc_id"]: row[column] for row in pq.read_table(folder / "out").to_pylist()
    }


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        (
            ["filter-quality", "--labels", "{}/labels", "--strata", "source"],
            {1: TEXTS[1], 2: TEXTS[2]},
        ),
        (["drop-near-duplicates"], {doc_id: TEXTS[doc_id] for doc_id in (1, 3, 4)}),
        (["remove-repeats", "--window", "3"], TEXTS | {4: "zero "}),
        (["decontaminate", "--benchmark", "{}/items"], TEXTS | {3: "one two "}),
    ],
)
def test_cleaning_command_writes_cleaned_documents(folder, arguments, expected):
    assert (
        run(folder, *arguments) == 0 and read_output_column(folder, "text") == expected
    )


@pytest.mark.parametrize("command", ["score-quality", "score-toxicity"])
def test_scoring_command_scores_every_document(folder, command):
    assert run(folder, command, "--labels", "{}/labels") == 0
    scores = read_output_column(folder, "score")
    assert scores.keys() == TEXTS.keys() and all(
        0 <= score <= 1 for score in scores.values()
    )


def test_extracts_main_text_from_html(folder):
    assert run(folder, "extract", source="pages") == 0 and read_output_column(
        folder, "text"
    ) == {1: "Fish & chips."}


def test_encode_decode_round_trip(folder):
    model_args = ["--model", tokenizer_path(PIECE_MODEL)]
    assert (
        run(folder, "encode", *model_args, target="ids") == 0
        and run(folder, "decode", *model_args, source="ids") == 0
    )
    assert read_output_column(folder, "text") == TEXTS


def test_token_files_and_shards_contain_every_document(spark, folder):
    assert (
        run(
            folder,
            "write-tokens",
            "--tokenizer",
            tokenizer_path(WORD_TOKENIZER),
            "--end-id=1",
            target="ids",
        )
        == 0
    )
    assert sorted(
        row.doc_id for row in read_token_files(spark, str(folder / "ids")).collect()
    ) == list(TEXTS)
    assert run(folder, "shard", "--shards", "2", "--dimensions", "source") == 0
    assert read_output_column(folder, "text") == TEXTS and set(
        read_output_column(folder, "shard").values()
    ) == {0, 1}


def test_reports_existing_output_and_missing_column(folder, capsys):
    assert (
        run(folder, "remove-repeats", target="items") == 1
        and "already exists" in capsys.readouterr().err
    )
    assert (
        run(folder, "remove-repeats", source="labels") == 1
        and "columns ['text']" in capsys.readouterr().err
    )
