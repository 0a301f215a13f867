import logging
import math
from datetime import datetime
from functools import partial

import pytest

from fitmill.errors import InputError, OutputError
from fitmill.operators.logistic.model import LogisticModel
from fitmill.operators.trees.model import Node, RegressionTree
from fitmill.plans.tree_scoring import write_predictions_csv
from fitmill.runtime import create_local_dataframe
from fitmill.sources import models
from fitmill.sources.csv_files import export_csv, read_csv, read_csv_inferred
from fitmill.sources.predictions import PredictionFolder
from fitmill.sources.tables import read_table
from tests.comparison import assert_same_rows

# Synthetic edge-case strings that naive CSV handling would corrupt.
TEXTS = [
    " padded ",
    "a,b",
    'say "x"',
    '"',
    "back\\",
    '\\"',
    "#hash",
    "Größe 再",
    "id",
    "NaN",
    "null",
    " ",
    "x" * 30_000,
]


def predictions(spark, rows):
    return create_local_dataframe(
        spark, rows, "model_name string, id string, prediction double"
    ).repartition(3)


def test_csv_round_trip_with_schema_inference_preserves_values(spark, caplog):
    numbers = [
        math.nan,
        math.inf,
        -math.inf,
        None,
        0.1 + 0.2,
        1e300,
        5e-324,
        12345678.0,
    ]
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 1, 30, 0, 123456),
        datetime(2024, 1, 1),
        None,
    ]
    rows = [
        (text, 2**62 + i, numbers[i % 8], timestamps[i % 4])
        for i, text in enumerate(TEXTS)
    ] + [(None,) * 4] * 2
    df = create_local_dataframe(
        spark, rows, "id string, n bigint, x double, t timestamp_ntz"
    ).repartition(3)
    with caplog.at_level(logging.INFO, "fitmill"):
        result_df = read_csv_inferred(spark, export_csv(df))
    assert result_df.dtypes == df.dtypes
    assert_same_rows(result_df.collect(), rows)
    assert "t:timestamp_ntz" in caplog.text


def test_explicit_schema_overrides_inferred_types(spark):
    rows = [("007", "TRUE", None, 1e10), ("1e3", "false", None, 12345678.0)]
    df = create_local_dataframe(
        spark, rows, "id string, flag string, t timestamp_ntz, x double"
    )
    assert_same_rows(
        read_csv_inferred(spark, export_csv(df), df.schema).collect(), rows
    )


def test_schema_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "in.csv").write_text('"Class",unused.field,V1\n"1",junk,2.5\n')
    schema = "key bigint, v1 double, label int"
    df = read_csv(
        spark, str(tmp_path), schema, aliases={"class": "label"}, optional=["key"]
    )
    assert [row.asDict() for row in df.collect()] == [{"v1": 2.5, "label": 1}]
    with pytest.raises(InputError, match=r"lacks the columns \['key', 'label'\]"):
        read_csv(spark, str(tmp_path), schema)


def test_reads_alternate_spellings_of_nan_and_infinity(spark, tmp_path):
    (tmp_path / "in.csv").write_text("x,n\nnan,1\nNaN,2\ninf,3\n-Infinity,4\n,5\n")
    expected = [(math.nan, 1), (math.nan, 2), (math.inf, 3), (-math.inf, 4), (None, 5)]
    assert_same_rows(
        read_csv(spark, str(tmp_path), "x double, n int").collect(), expected
    )


@pytest.mark.parametrize(
    "read",
    [
        read_csv_inferred,
        partial(read_csv, schema="x int"),
        partial(read_table, name="taxi_trips"),
    ],
)
def test_missing_path_raises_input_error(spark, tmp_path, read):
    with pytest.raises(InputError, match="Cannot read .*absent"):
        read(spark, str(tmp_path / "absent"))


def test_predictions_round_trip(spark, tmp_path):
    rows = [
        (model, text, value)
        for model in ("007", "a/b", "")
        for text in [*TEXTS, ""]
        for value in (1 / 3, None)
    ]
    output = PredictionFolder(str(tmp_path / "out"), per_model=True)
    output.write(predictions(spark, rows))
    assert_same_rows(output.read(spark).collect(), rows)
    assert {
        file.read_text().partition("\n")[0] for file in tmp_path.glob("out/*/*.csv")
    } == {"id,trip_duration"}


def test_existing_predictions_are_fully_replaced_only_with_supersede(spark, tmp_path):
    output = PredictionFolder(str(tmp_path / "out"), supersede=True, per_model=True)
    output.write(predictions(spark, [("old", "a", 1.0), ("kept", "b", 2.0)]))
    output.write(predictions(spark, [("kept", "c", 3.0)]))
    with pytest.raises(OutputError, match="already exists"):
        PredictionFolder(output.path, per_model=True).write(
            predictions(spark, [("new", "d", 4.0)])
        )
    assert output.read(spark).collect() == [("kept", "c", 3.0)]


def test_supersede_preserves_existing_files_and_reader_snapshot(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    output = PredictionFolder(str(tmp_path), supersede=True)
    output.write(predictions(spark, [("m", "a", 1.0)]))
    previous_files = set(tmp_path.rglob("*"))
    previous_df = output.read(spark)
    output.write(predictions(spark, [("m", "b", 2.0)]))
    assert previous_files < set(
        tmp_path.rglob("*")
    ) and "/edition-00000002-" in output.current(spark)
    assert (previous_df.collect(), output.read(spark).collect()) == (
        [("a", 1.0)],
        [("b", 2.0)],
    )


def test_failed_write_keeps_last_committed_version_current(spark, tmp_path):
    output = PredictionFolder(str(tmp_path / "out"), supersede=True)
    output.write(predictions(spark, [("m", "a", 1.0)]))
    with pytest.raises(OutputError, match="Cannot write"):
        output.write(
            spark.range(4).selectExpr(
                "string(id) AS id", "if(id < 3, 1d, raise_error('lost')) AS prediction"
            )
        )
    assert output.read(spark).collect() == [("a", 1.0)]
    output.write(predictions(spark, []))
    assert output.read(spark).collect() == []


@pytest.mark.parametrize(("per_model", "n_files"), [(False, 1), (True, 2)])
def test_single_file_option_writes_one_file_per_directory(
    spark, tmp_path, per_model, n_files
):
    output = PredictionFolder(
        str(tmp_path / "out"), single_file=True, per_model=per_model
    )
    output.write(
        predictions(spark, [(model, str(i), 1.0) for model in "ab" for i in range(20)])
    )
    assert len(list(tmp_path.rglob("*.csv"))) == n_files


def test_model_without_rows_gets_header_only_partition(spark, tmp_path):
    model_names = ["a/b", "", "é %=:"]
    populated_output, empty_output = (
        PredictionFolder(str(tmp_path / name), single_file=True, per_model=True)
        for name in ("a", "b")
    )
    populated_output.write(
        predictions(spark, [(name, "x", 1.0) for name in model_names]), model_names
    )
    empty_output.write(predictions(spark, []), model_names)
    partition_dirs = [
        sorted(file.parent.name for file in tmp_path.glob(f"{name}/*/*.csv"))
        for name in ("a", "b")
    ]
    assert (
        partition_dirs[0] == partition_dirs[1]
        and empty_output.read(spark).collect() == []
    )
    assert [file.read_text() for file in tmp_path.glob("b/*/*.csv")] == [
        "id,trip_duration\n"
    ] * 3


@pytest.mark.parametrize("folder", ["tiny_dir", "empty_dir"])
def test_writes_one_partition_per_stored_tree(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    result_df = write_predictions_csv(
        spark, data_dir, PredictionFolder(str(tmp_path / "out"))
    )
    model_names = [
        row.model_name
        for row in read_table(spark, data_dir, "duration_trees").collect()
    ]
    assert {path.name for path in tmp_path.glob("out/*/")} == {
        f"model_name={name}" for name in model_names
    }
    assert (
        result_df.count()
        == len(model_names) * read_table(spark, data_dir, "trip_requests").count()
    )


def test_failed_write_raises_output_error(spark, tmp_path):
    (tmp_path / "file").write_text("")
    with pytest.raises(OutputError, match="Cannot write"):
        PredictionFolder(str(tmp_path / "file" / "out")).write(
            predictions(spark, [("m", "a", 1.0)])
        )


def test_stored_models_round_trip(spark):
    logistic_models = {"m": LogisticModel({"a": 0.1, "b": -2.0}, 3.0)}
    assert (
        models.load_logistic_models(
            models.logistic_model_table(spark, logistic_models, "ab"), "ab"
        )
        == logistic_models
    )
    trees = {
        "t": RegressionTree.of(
            "ab",
            [Node(1, None, feature="b", threshold=0.5), Node(2, 1.0), Node(3, 2.0)],
        )
    }
    assert models.load_trees(models.tree_table(spark, trees), ["a", "b"]) == trees
    with pytest.raises(InputError, match="unknown feature 'b'"):
        models.load_trees(models.tree_table(spark, trees), ["a"])


def test_oversized_model_table_is_rejected_not_truncated(spark, monkeypatch, tiny_dir):
    monkeypatch.setattr(models, "MAX_TREE_NODES", 10)
    with pytest.raises(InputError, match="more than 10 tree nodes"):
        models.load_trees(read_table(spark, tiny_dir, "duration_trees"), [])
