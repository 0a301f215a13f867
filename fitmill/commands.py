"""Shared CLI helpers for Spark configuration, logging and error reporting."""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from fitmill.errors import FitmillError


def build_command_parser(program: str, description: str) -> argparse.ArgumentParser:
    """Build a parser with a ``--conf`` option. The caller must set ``command`` to a ``(spark, args)`` handler."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    parser.add_argument(
        "--conf",
        type=_parse_conf_entry,
        action="append",
        default=[],
        help="a Spark setting as KEY=VALUE",
    )
    return parser


def run_command(args: argparse.Namespace) -> int:
    """Run the parsed command in a SparkSession configured from ``--conf``, and return its exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fitmill").setLevel(logging.INFO)
    spark_conf = {"spark.ui.enabled": "false"} | dict(args.conf)
    try:
        args.command(
            SparkSession.builder.appName("fitmill")
            .config(map=spark_conf)
            .getOrCreate(),
            args,
        )
    except FitmillError as error:
        print(f"fitmill: {error}", file=sys.stderr)
        return 1
    return 0


def _parse_conf_entry(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value
