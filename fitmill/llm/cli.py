"""Apply one corpus operator to a Parquet table, and write its texts, scores, ids or files to a new folder."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fitmill.commands import build_command_parser, run_command
from fitmill.errors import OutputError, wrap_write_errors
from fitmill.llm import decontamination
from fitmill.llm.dedup import substrings
from fitmill.llm.dedup.simhash import SimHashConfig, drop_near_duplicates
from fitmill.llm.extraction.main_text import (
    extract_main_text,
    fit_content_model,
    fit_from_markup,
)
from fitmill.llm.quality.cotraining import CoTrainingConfig, score_quality
from fitmill.llm.quality.rules import FalseRejectionBound, filter_by_quality
from fitmill.llm.sharding import shards
from fitmill.llm.tables import read_parquet
from fitmill.llm.tokens.pieces import decode_pieces, encode_pieces
from fitmill.llm.tokens.text_encoder import TextEncoder
from fitmill.llm.tokens.token_files import write_token_files
from fitmill.llm.toxicity.classifier import fit_toxicity
from fitmill.runtime import path_exists


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    return run_command(_build_parser().parse_args(argv))


def _build_parser() -> argparse.ArgumentParser:
    parser = build_command_parser("fitmill.llm", __doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, operator: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, formatter_class=argparse.ArgumentDefaultsHelpFormatter
        )
        subparser.add_argument("input", help="a Parquet file or folder")
        subparser.add_argument("output", help="a new folder")
        subparser.set_defaults(command=_run_operator, operator=operator)
        return subparser

    extract_parser = add_command(
        "extract", _extract, "replace the html of each page by its main text"
    )
    extract_parser.add_argument(
        "--labelled",
        help="pages with html and main_text to train on, instead of declared markup",
    )

    filter_parser = add_command(
        "filter-quality",
        _filter_quality,
        "drop the documents that fail the quality rules",
    )
    filter_parser.add_argument(
        "--labels", required=True, help="a table of doc_id and quality"
    )
    filter_parser.add_argument(
        "--strata",
        nargs="+",
        default=FalseRejectionBound.strata,
        help="columns whose values get own cutoffs",
    )
    filter_parser.add_argument(
        "--max-false-rejection",
        type=float,
        default=FalseRejectionBound.max_false_rejection,
        help="of a stratum's good documents",
    )

    quality_parser = add_command(
        "score-quality", _score_quality, "give each document its chance of being good"
    )
    quality_parser.add_argument(
        "--labels", required=True, help="a table of doc_id and quality"
    )

    toxicity_parser = add_command(
        "score-toxicity",
        _score_toxicity,
        "give each document its chance of being toxic",
    )
    toxicity_parser.add_argument(
        "--labels", required=True, help="a table of doc_id and toxic"
    )

    simhash_parser = add_command(
        "drop-near-duplicates",
        _drop_near_duplicates,
        "keep one document of each group of near copies",
    )
    simhash_parser.add_argument(
        "--shingle-words",
        type=int,
        default=SimHashConfig.shingle_words,
        help="words that are hashed together",
    )
    simhash_parser.add_argument(
        "--max-distance",
        type=int,
        default=SimHashConfig.max_distance,
        help="bits in which copies may differ",
    )

    repeats_parser = add_command(
        "remove-repeats",
        _remove_repeats,
        "cut out passages that an earlier document has",
    )
    repeats_parser.add_argument(
        "--window",
        type=int,
        default=substrings.WINDOW_WORDS,
        help="fewest words of such a passage",
    )

    decontaminate_parser = add_command(
        "decontaminate", _decontaminate, "cut out passages of benchmark items"
    )
    decontaminate_parser.add_argument(
        "--benchmark", required=True, help="a table of item_id and text"
    )
    decontaminate_parser.add_argument(
        "--window",
        type=int,
        default=decontamination.WINDOW_WORDS,
        help="words of a searched phrase",
    )

    encode_parser = add_command("encode", _encode, "turn texts into SentencePiece ids")
    decode_parser = add_command(
        "decode", _decode, "turn SentencePiece ids back into texts"
    )
    for subparser in (encode_parser, decode_parser):
        subparser.add_argument(
            "--model", required=True, help="a SentencePiece model file"
        )

    tokens_parser = add_command(
        "write-tokens",
        _write_tokens,
        "write the corpus as compressed files of token ids",
    )
    tokens_parser.add_argument(
        "--tokenizer", required=True, help="a JSON file of the tokenizers library"
    )
    tokens_parser.add_argument(
        "--end-id", type=int, required=True, help="the id that closes each document"
    )

    shard_parser = add_command(
        "shard", _shard, "write the documents as shards of near-equal bytes"
    )
    shard_parser.add_argument(
        "--dimensions",
        nargs="+",
        default=shards.DIMENSIONS,
        help="metadata columns to divide by",
    )
    size_group = shard_parser.add_mutually_exclusive_group()
    size_group.add_argument("--shards", type=int, help="the number of shards")
    size_group.add_argument(
        "--target-bytes",
        type=int,
        default=shards.TARGET_BYTES,
        help="the size of a shard",
    )
    return parser


def _run_operator(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the operator, failing fast if the output exists. Operators that write their own files return None."""
    if path_exists(spark, args.output):
        raise OutputError(f"Cannot write {args.output}: it already exists")
    if (result_df := args.operator(spark, args)) is not None:
        with wrap_write_errors(args.output):
            result_df.write.parquet(args.output)


def _documents(
    spark: SparkSession, args: argparse.Namespace, *metadata_cols: str
) -> DataFrame:
    return read_parquet(spark, args.input, "doc_id", "text", *metadata_cols)


def _extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    pages = read_parquet(spark, args.input, "html")
    if args.labelled:
        model = fit_content_model(
            read_parquet(spark, args.labelled, "html", "main_text")
        )
    else:
        model = fit_from_markup(pages)
    return extract_main_text(pages, model).drop("html")


def _filter_quality(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    docs = _documents(spark, args, *args.strata)
    labels = read_parquet(spark, args.labels, "doc_id", "quality")
    return filter_by_quality(
        docs, labels, FalseRejectionBound(args.strata, args.max_false_rejection)
    )


def _score_quality(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    docs = _documents(spark, args, *CoTrainingConfig.categories)
    return score_quality(docs, read_parquet(spark, args.labels, "doc_id", "quality"))


def _score_toxicity(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    docs = _documents(spark, args)
    labels = read_parquet(spark, args.labels, "doc_id", "toxic")
    return fit_toxicity(docs, labels).score(docs).select("doc_id", "score")


def _drop_near_duplicates(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return drop_near_duplicates(
        _documents(spark, args), SimHashConfig(args.shingle_words, args.max_distance)
    )


def _remove_repeats(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return substrings.remove_repeats(_documents(spark, args), args.window)


def _decontaminate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    benchmark = read_parquet(spark, args.benchmark, "item_id", "text")
    return decontamination.decontaminate(
        _documents(spark, args), benchmark, args.window
    )


def _encode(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return encode_pieces(_documents(spark, args), args.model).select(
        "doc_id", "token_ids"
    )


def _decode(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return decode_pieces(read_parquet(spark, args.input, "token_ids"), args.model).drop(
        "token_ids"
    )


def _write_tokens(spark: SparkSession, args: argparse.Namespace) -> None:
    write_token_files(
        _documents(spark, args), args.output, TextEncoder(args.tokenizer, args.end_id)
    )


def _shard(spark: SparkSession, args: argparse.Namespace) -> None:
    docs = _documents(spark, args, *args.dimensions)
    shards.write_shards(
        docs,
        shards.assign_shards(docs, args.shards, args.target_bytes, args.dimensions),
        args.output,
    )
