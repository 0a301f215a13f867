"""The command line: run a whole job on files, score with a stored model, or run a query on a data folder."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fitmill.commands import build_command_parser, run_command
from fitmill.domains import payments
from fitmill.domains.trips import load_trip_csv
from fitmill.errors import wrap_write_errors
from fitmill.jobs import deployment, fraud, trips
from fitmill.jobs.fraud_from_header import fit_models_from_csv
from fitmill.plans.catalog import find_queries
from fitmill.sources.lines import read_lines
from fitmill.sources.models import logistic_model_table, store_models, tree_table
from fitmill.sources.predictions import PredictionFolder

# Maps each query parameter to the option of the query subcommand that sets it.
_QUERY_OPTIONS = {
    "model_path": "--model",
    "output": "--predictions",
    "folder": "--folder",
    "strict": "--strict",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if error_message := _validate_args(args):
        parser.error(error_message)
    return run_command(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = build_command_parser("fitmill", __doc__)
    subparsers = parser.add_subparsers(required=True)

    input_opts, lines_opts, save_opts, load_opts, predict_opts, output_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    input_opts.add_argument(
        "input", help="a CSV file with a header, or a folder of such files"
    )
    lines_opts.add_argument(
        "--lines",
        help="a new folder for the parsed and rejected lines of a load by position",
    )
    save_opts.add_argument(
        "--model",
        help="the model table that gets the fitted model, in place of one of its name",
    )
    load_opts.add_argument("--model", required=True, help="the table of stored models")
    load_opts.add_argument(
        "--name", default=deployment.TRAINED, help="the model's name in that table"
    )
    predict_opts.add_argument(
        "--predictions", help="the folder for the id,trip_duration CSV"
    )
    predict_opts.add_argument(
        "--supersede",
        action="store_true",
        help="publish them as that folder's next edition",
    )
    predict_opts.add_argument(
        "--single-file", action="store_true", help="write the predictions as one file"
    )
    output_opts.add_argument(
        "--output",
        help="a new folder for the result as Parquet; otherwise its first rows are shown",
    )

    def add_command(
        name: str, handler: Callable, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=summary)
        subparser.set_defaults(command=handler)
        return subparser

    fraud_parser = add_command(
        "fraud",
        _run_fraud,
        "train and test a fraud classifier",
        input_opts,
        lines_opts,
        save_opts,
    )
    fraud_parser.add_argument(
        "--recipe", choices=["standard", "no-intercept", "descent"], default="standard"
    )
    trips_parser = add_command(
        "trips",
        _run_trips,
        "train a duration tree and predict requests",
        input_opts,
        lines_opts,
        save_opts,
        predict_opts,
    )
    trips_parser.add_argument(
        "--recipe",
        choices=["cross-validated", "binned", "exact"],
        default="cross-validated",
    )
    trips_parser.add_argument("--requests", help="CSV of the trips to predict")
    add_command(
        "fit-payments",
        _fit_payments,
        "fit both fraud learners to all rows of a delivery",
        input_opts,
        output_opts,
    )
    add_command(
        "score-payments",
        _score_payments,
        "score raw payments with a stored model",
        input_opts,
        lines_opts,
        load_opts,
        output_opts,
    )
    add_command(
        "predict-trips",
        _predict_trips,
        "predict requests with a stored tree",
        input_opts,
        load_opts,
        predict_opts,
    )

    query_parser = add_command(
        "query",
        _run_query,
        "run a ready-made query on a data folder",
        output_opts,
        save_opts,
        predict_opts,
    )
    query_parser.add_argument(
        "name",
        choices=sorted(find_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("data_dir", help="the folder of Parquet tables")
    query_parser.add_argument(
        "--folder",
        help="where a stream keeps its tables and resumes, or a loader its lines",
    )
    query_parser.add_argument(
        "--strict",
        action="store_true",
        help="make a loader fail on a line that it cannot accept",
    )
    return parser


def _validate_args(args: argparse.Namespace) -> str | None:
    if (
        args.command is _run_trips
        and args.recipe != "exact"
        and not (args.requests and args.predictions)
    ):
        return f"the {args.recipe} recipe needs --requests and --predictions"
    if args.command is _predict_trips and not args.predictions:
        return "predict-trips needs --predictions"
    if args.command is _run_query:
        query_params = inspect.signature(find_queries()[args.name]).parameters
        if unsupported := [
            _QUERY_OPTIONS[name]
            for name in _build_query_kwargs(args)
            if name not in query_params
        ]:
            return f"{args.name} has no use for {' or '.join(unsupported)}"
    return None


def _run_fraud(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.recipe == "descent":
        run = fraud.run_descent_job(read_lines(spark, args.input), args.lines)
    else:
        config = fraud.STANDARD if args.recipe == "standard" else fraud.NO_INTERCEPT
        run = fraud.run_fraud_job(spark, args.input, config)
    print(
        json.dumps(
            {
                **run.metrics,
                "intercept": run.model.intercept,
                "weights": run.model.weights,
            },
            indent=2,
        )
    )
    if args.model:
        store_models(
            logistic_model_table(spark, {args.recipe: run.model}, payments.FEATURES),
            args.model,
        )


def _run_trips(spark: SparkSession, args: argparse.Namespace) -> None:
    output = _build_prediction_folder(args)
    if args.recipe == "cross-validated":
        run = trips.run_cross_validated_job(spark, args.input, args.requests, output)
    elif args.recipe == "binned":
        run = trips.run_binned_job(
            read_lines(spark, args.input),
            read_lines(spark, args.requests),
            output,
            args.lines,
        )
    else:
        run = trips.run_exact_job(read_lines(spark, args.input), args.lines)
    if args.model:
        store_models(tree_table(spark, {args.recipe: run.tree}), args.model)
    print(json.dumps(run.report(), indent=2))


def _fit_payments(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(fit_models_from_csv(spark, args.input).terms(spark), args.output)


def _score_payments(spark: SparkSession, args: argparse.Namespace) -> None:
    loaded = deployment.load_payments_to_score(
        read_lines(spark, args.input), args.lines
    )
    scored = deployment.score_payments(loaded, args.model, args.name)
    _write_or_show(
        scored.select("line_id", payments.LABEL, "margin", "probability", "prediction"),
        args.output,
    )


def _predict_trips(spark: SparkSession, args: argparse.Namespace) -> None:
    requests = load_trip_csv(spark, args.input, labelled=False)
    _build_prediction_folder(args).write(
        deployment.predict_requests(requests, args.model, args.name)
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(
        find_queries()[args.name](spark, args.data_dir, **_build_query_kwargs(args)),
        args.output,
    )


def _build_query_kwargs(args: argparse.Namespace) -> dict[str, object]:
    kwargs = {
        "model_path": args.model,
        "output": _build_prediction_folder(args),
        "folder": args.folder,
        "strict": args.strict,
    }
    return {name: value for name, value in kwargs.items() if value}


def _build_prediction_folder(args: argparse.Namespace) -> PredictionFolder | None:
    return (
        PredictionFolder(args.predictions, args.supersede, args.single_file)
        if args.predictions
        else None
    )


def _write_or_show(df: DataFrame, path: str | None) -> None:
    if path:
        with wrap_write_errors(path):
            df.write.parquet(path)
    else:
        df.show(truncate=False)
