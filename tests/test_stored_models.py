"""Tests for persisting models by name and loading them for scoring."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from fitmill.domains.payments import FEATURES
from fitmill.errors import InputError, OutputError
from fitmill.jobs.deployment import load_payments_to_score, score_payments
from fitmill.operators.logistic.model import LogisticModel
from fitmill.plans import ingest_sql, round_trips, whole_jobs
from fitmill.runtime import create_local_dataframe
from fitmill.sources.models import (
    load_logistic_models,
    load_trees,
    logistic_model_table,
    store_models,
    read_stored_model,
)
from fitmill.sources.tables import SCHEMAS
from tests.brute_force import sigmoid
from tests.comparison import assert_same_rows
from tests.folders import run_sql

SPLIT = (1, "a", 0.5, None)
LEFT = (2, None, None, 1.0)
RIGHT = (3, None, None, 2.0)


def make_constant_models(spark, **intercepts):
    return logistic_model_table(
        spark,
        {name: LogisticModel({}, value) for name, value in intercepts.items()},
        FEATURES,
    )


def read_intercepts(spark, path):
    return sorted(
        spark.read.parquet(str(path)).select("model_name", "intercept").collect()
    )


@pytest.mark.parametrize("layout", ["new", "one file", "folder of files"])
def test_store_models_upserts_by_model_name(spark, tmp_path, layout):
    path = tmp_path / "my models"
    existing_df = make_constant_models(spark, a=1.0, b=2.0)
    if layout == "new":
        store_models(existing_df, str(path))
    elif layout == "one file":
        pq.write_table(existing_df.toArrow(), path)
    else:
        existing_df.repartition(2).write.parquet(str(path))
    original_paths = set(tmp_path.rglob("*"))
    for intercepts in ({"b": 3.0}, {"c": 4.0}, {"c": 5.0}):
        store_models(make_constant_models(spark, **intercepts), str(path))
    assert read_intercepts(spark, path) == [("a", 1.0), ("b", 3.0), ("c", 5.0)]
    assert original_paths <= set(tmp_path.rglob("*")) and not list(
        tmp_path.rglob("_staging*")
    )


def test_store_models_rejects_target_with_mismatched_schema(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/numbers")
    with pytest.raises(OutputError, match="not a table with the columns"):
        store_models(make_constant_models(spark, a=1.0), f"{tmp_path}/numbers")


def test_read_stored_model_raises_on_missing_or_duplicate_model(spark, tmp_path):
    make_constant_models(spark, a=1.0).union(
        make_constant_models(spark, a=2.0)
    ).write.parquet(f"{tmp_path}/models")
    cases = [
        ("absent", "a", "Cannot read"),
        ("models", "b", "0 models"),
        ("models", "a", "2 models"),
    ]
    for table, name, message in cases:
        with pytest.raises(InputError, match=message):
            read_stored_model(spark, f"{tmp_path}/{table}", "fraud_models", name)


@pytest.mark.parametrize(
    "nodes",
    [
        None,
        [],
        [LEFT],
        [SPLIT, LEFT],
        [SPLIT, LEFT, RIGHT, RIGHT],
        [SPLIT, LEFT, RIGHT, (4, None, None, 1.0)],
        [SPLIT, LEFT, RIGHT, (None, None, None, 1.0)],
        [(1, "a", math.nan, None), LEFT, RIGHT],
        [(1, "a", 0.5, 7.0), LEFT, RIGHT],
        [SPLIT, LEFT, (3, None, None, math.inf)],
        [(1, None, 0.5, 1.0)],
    ],
)
def test_rejects_malformed_tree(spark, nodes):
    with pytest.raises(InputError, match="The tree 'broken'"):
        load_trees(
            create_local_dataframe(
                spark, [("broken", nodes)], SCHEMAS["duration_trees"]
            ),
            ["a"],
        )


@pytest.mark.parametrize(
    "terms", [(0.0, None), (0.0, [1.0]), (None, [1.0, 2.0]), (0.0, [1.0, math.nan])]
)
def test_rejects_malformed_logistic_model(spark, terms):
    with pytest.raises(InputError, match="needs an intercept and 2 weights"):
        load_logistic_models(
            create_local_dataframe(
                spark, [("broken", *terms)], SCHEMAS["fraud_models"]
            ),
            ["a", "b"],
        )


def test_scoring_requires_only_stored_model_and_parses_time_from_first_field(
    spark, tmp_path
):
    models = {"trained": LogisticModel({"time_sec": 2.0}, -5.0)}
    store_models(logistic_model_table(spark, models, FEATURES), str(tmp_path))
    expected_margins = {"1": -3.0, '"4"': 3.0, " +2.5e0 ": 0.0} | dict.fromkeys(
        ["", "NaN", "1e999", '"1,5"', "1.5d"]
    )
    csv_lines = [
        "a header",
        *(time_field + ",0" * 30 for time_field in expected_margins),
        "cut,short",
    ]
    lines_df = create_local_dataframe(
        spark,
        [(i, "f.csv", line) for i, line in enumerate(csv_lines)],
        SCHEMAS["card_lines"],
    )
    scored_rows = (
        score_payments(load_payments_to_score(lines_df), str(tmp_path))
        .orderBy("line_id")
        .collect()
    )
    assert [row.margin for row in scored_rows] == list(expected_margins.values())
    assert [row.prediction for row in scored_rows] == [0, 1, 0, *[None] * 5]


def test_retraining_is_idempotent_and_stores_one_tree(spark, tiny_dir, tmp_path):
    expected = round_trips.trip_prediction_after_training(
        spark, tiny_dir, str(tmp_path)
    ).collect()
    assert_same_rows(
        round_trips.trip_prediction_after_training(
            spark, tiny_dir, str(tmp_path)
        ).collect(),
        expected,
    )
    assert [row.model_name for row in spark.read.parquet(str(tmp_path)).collect()] == [
        "trained"
    ]


def test_stored_fraud_model_matches_fitted_model_and_scores_all_parseable_lines(
    spark, awkward_dir, tmp_path
):
    result_df = round_trips.fraud_scoring_after_training(
        spark, awkward_dir, str(tmp_path)
    )
    expected = (
        whole_jobs.fraud_job_standard(spark, awkward_dir).orderBy("txn_id").toPandas()
    )
    actual = result_df.where("origin = 'transaction'").orderBy("record_id").toPandas()
    assert np.array_equal(
        actual[["record_id", "label", "dataset"]],
        expected[["txn_id", "label", "dataset"]],
    )
    np.testing.assert_allclose(actual.margin, expected.margin, rtol=1e-3, atol=1e-3)

    (model,) = spark.read.parquet(str(tmp_path)).collect()
    parsed_lines_sql = f"""
        SELECT l.*, try_cast(trim(regexp_extract(line_text, '^("[^"]*"|[^,]*)'), '"') AS DOUBLE) AS time_sec
        FROM ({ingest_sql.LOAD_TRANSACTIONS}) l JOIN card_lines USING (line_id) ORDER BY line_id
    """
    inputs = run_sql(awkward_dir, parsed_lines_sql)
    scored_lines = result_df.where("origin = 'line'").orderBy("record_id").toPandas()
    expected_margins = (
        inputs[list(FEATURES)].to_numpy(float) @ model.weights + model.intercept
    )
    assert list(scored_lines.record_id) == list(inputs.line_id) and set(
        scored_lines.dataset
    ) == {"scoring"}
    np.testing.assert_allclose(
        scored_lines.margin,
        np.where(np.isfinite(expected_margins), expected_margins, np.nan),
    )
    np.testing.assert_allclose(scored_lines.probability, sigmoid(scored_lines.margin))
