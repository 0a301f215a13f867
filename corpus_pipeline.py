"""Convert raw documents to token IDs for training: filter, deduplicate, decontaminate and tokenize.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
return the ``documents`` columns and pass any extra columns through unchanged, regardless of their names.

Null or empty text fails the quality rules; later stages treat it as text with no words. For duplicate or tied
rows, the near-deduplication stage keeps one, while the other stages treat each row the same way.
Nulls in other columns pass through. Long texts are not truncated, and empty input produces empty output.

When run as a script, it persists each stage's output, reports what each stage dropped, and can resume after a failure.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.commands import build_command_parser, run_command
from fitmill.llm.decontamination import decontaminate
from fitmill.llm.dedup.simhash import SimHashConfig, drop_near_duplicates
from fitmill.llm.dedup.substrings import remove_repeats
from fitmill.llm.quality.rules import filter_by_quality
from fitmill.llm.stages import run_resumably
from fitmill.llm.tables import read_corpus_table
from fitmill.llm.tokens.pieces import encode_pieces
from fitmill.llm.tokens.vocabularies import PIECE_MODEL, tokenizer_path
from fitmill.runtime import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the per-language thresholds validated against ``labels``."""
    return filter_by_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of SimHash fingerprints linked by a Hamming distance of at most 2."""
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, max_distance=2))


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every 50-word span that appears in an earlier document, and drop documents left empty."""
    return remove_repeats(docs)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 10-word span that appears in a ``benchmark`` item, and drop documents left empty."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def sentencepiece_encoding(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Tokenize each document with SentencePiece and return ``doc_id``, ``token_ids`` and ``n_tokens``."""
    encoded = encode_pieces(docs, tokenizer_path(PIECE_MODEL))
    return encoded.select(
        "doc_id", "token_ids", F.size("token_ids").cast("bigint").alias("n_tokens")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", simhash_near_dedup),
    ("substring_dedup", substring_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("sentencepiece_encoding", sentencepiece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in shared scratch storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> int:
    """Run the pipeline with persistent stage outputs, print one JSON line per stage, and return the exit code."""
    parser = build_command_parser(
        "corpus_pipeline", "Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "folder", help="where the stages' results stay; name it again to resume"
    )
    parser.set_defaults(command=_run_and_report)
    return run_command(parser.parse_args(argv))


def _run_and_report(spark: SparkSession, args: argparse.Namespace) -> None:
    for result in run_resumably(
        spark, STAGES, args.data_dir, args.folder, side_tables=("labels", "benchmark")
    ):
        print(json.dumps(asdict(result)), flush=True)


if __name__ == "__main__":
    raise SystemExit(main())
