"""CLI tests using plain CSV files in the layouts delivered by external suppliers."""

import json
import subprocess
import sys
from pathlib import Path

import pytest

import fitmill
from fitmill.cli import main
from fitmill.domains.payments import load_fraud_models
from fitmill.domains.trips import stored_trees
from fitmill.plans import shared_sql
from tests.folders import connect


@pytest.fixture(scope="module")
def delivery(spark, tiny_dir, awkward_dir, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("delivery")
    components = ", ".join(f'v{i} AS "V{i}"' for i in range(1, 29))
    select_list = (
        f'time_sec AS "Time", {components}, amount AS "Amount", label AS "Class"'
    )
    cards_sql = f"WITH {shared_sql.PAYMENT_CTES} SELECT {select_list} FROM usable"
    connect(awkward_dir).execute(f"COPY ({cards_sql}) TO '{input_dir}/cards.csv'")
    has_finite_coordinates = shared_sql.all_finite_sql(shared_sql.COORDINATES)
    for name, table in (("trips", "taxi_trips"), ("requests", "trip_requests")):
        export_sql = f"SELECT * RENAME (fleet_id AS operator, meter_flag AS delayed) FROM {table} WHERE {has_finite_coordinates}"
        connect(tiny_dir).execute(f"COPY ({export_sql}) TO '{input_dir}/{name}.csv'")
    return input_dir


@pytest.mark.parametrize(
    ("recipe", "metric"),
    [("standard", "auc"), ("no-intercept", "hard_auc"), ("descent", "train_accuracy")],
)
def test_fraud_job_prints_metrics_and_saves_usable_model(
    spark, delivery, tmp_path, capsys, recipe, metric
):
    model_path = f"{tmp_path}/fraud_models.parquet"
    assert (
        main(
            [
                "fraud",
                f"{delivery}/cards.csv",
                "--recipe",
                recipe,
                "--model",
                model_path,
            ]
        )
        == 0
    )
    assert 0 < json.loads(capsys.readouterr().out)[metric] <= 1
    assert list(load_fraud_models(spark, str(tmp_path))) == [recipe]
    score_args = [
        "score-payments",
        f"{delivery}/cards.csv",
        "--model",
        model_path,
        "--name",
        recipe,
    ]
    assert main([*score_args, "--output", f"{tmp_path}/scores"]) == 0
    n_payments = len((delivery / "cards.csv").read_text().splitlines()) - 1
    assert spark.read.parquet(f"{tmp_path}/scores").dropna().count() == n_payments


@pytest.mark.parametrize("recipe", ["cross-validated", "binned"])
def test_trip_job_writes_predictions_and_saves_usable_tree(
    spark, delivery, tmp_path, capsys, recipe
):
    job_args = [
        "trips",
        f"{delivery}/trips.csv",
        "--recipe",
        recipe,
        "--requests",
        f"{delivery}/requests.csv",
    ]
    output_args = [
        "--predictions",
        f"{tmp_path}/out",
        "--single-file",
        "--model",
        f"{tmp_path}/duration_trees.parquet",
    ]
    assert main(job_args + output_args) == 0
    report = json.loads(capsys.readouterr().out)
    (file,) = tmp_path.glob("out/*.csv")
    assert file.read_text().startswith("id,trip_duration\n")
    assert len(stored_trees(spark, str(tmp_path))[recipe].nodes) == report["n_nodes"]


def test_exact_job_writes_rejected_lines(delivery, tmp_path, capsys):
    assert (
        main(
            [
                "trips",
                f"{delivery}/trips.csv",
                "--recipe",
                "exact",
                "--lines",
                f"{tmp_path}/lines",
            ]
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out)["metrics"]["test"]["r2"] > 0.3
    assert (tmp_path / "lines" / "trips" / "outcome=rejected").is_dir()


def test_runs_query_by_name_and_writes_result(spark, tiny_dir, tmp_path):
    assert main(["query", "class_counts", tiny_dir, "--output", f"{tmp_path}/out"]) == 0
    assert spark.read.parquet(f"{tmp_path}/out").first().n_fraud > 0


def test_tuned_tree_is_saved_for_prediction_in_another_process(
    spark, delivery, tiny_dir, tmp_path
):
    settings = [
        f"spark.checkpoint.dir={tmp_path}/shared",
        "spark.sql.shuffle.partitions=4",
        "spark.master=local[4]",
    ]
    command = [
        sys.executable,
        "-m",
        "fitmill",
        *(f"--conf={setting}" for setting in settings),
    ]
    root = Path(fitmill.__file__).parents[1]
    subprocess.run(
        [*command, "query", "cross_validate_grid", tiny_dir],
        cwd=root,
        check=True,
        timeout=600,
    )
    (model_path,) = tmp_path.glob("shared/fitmill-output/*/duration_trees.parquet")
    predict_args = [
        "predict-trips",
        f"{delivery}/requests.csv",
        "--model",
        str(model_path),
        "--name",
        "cross_validated",
    ]
    assert (
        main([*predict_args, "--predictions", f"{tmp_path}/out", "--single-file"]) == 0
    )
    (file,) = tmp_path.glob("out/*.csv")
    assert len(file.read_text().splitlines()) == len(
        (delivery / "requests.csv").read_text().splitlines()
    )


def test_options_are_forwarded_to_queries_that_accept_them(
    spark, tiny_dir, awkward_dir, tmp_path, capsys
):
    assert (
        main(
            [
                "query",
                "write_predictions_csv",
                tiny_dir,
                "--predictions",
                f"{tmp_path}/csv",
                "--single-file",
            ]
        )
        == 0
    )
    assert len(list(tmp_path.glob("csv/*/*.csv"))) == len(stored_trees(spark, tiny_dir))
    assert (
        main(["query", "stream_fraud_alerts", tiny_dir, "--folder", f"{tmp_path}/job"])
        == 0
    )
    assert (tmp_path / "job" / "alerts" / "checkpoint").is_dir()
    assert main(["query", "load_transactions", awkward_dir, "--strict"]) == 1
    assert "Cannot load line" in capsys.readouterr().err


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    assert main(["fraud", f"{tmp_path}/absent.csv"]) == 1
    assert "Cannot read" in capsys.readouterr().err


def test_existing_output_is_reported_before_reading_input(spark, tmp_path, capsys):
    assert (
        main(
            [
                "trips",
                "absent.csv",
                "--requests",
                "absent.csv",
                "--predictions",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert "already exists" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["trips", "trips.csv"], "needs --requests"),
        (["predict-trips", "requests.csv", "--model", "trees"], "needs --predictions"),
        (["query", "class_counts", "tables", "--strict"], "has no use for --strict"),
        (["--conf", "x", "fraud", "cards.csv"], "expected KEY=VALUE"),
    ],
)
def test_invalid_arguments_print_usage_error(capsys, arguments, message):
    with pytest.raises(SystemExit):
        main(arguments)
    assert message in capsys.readouterr().err
