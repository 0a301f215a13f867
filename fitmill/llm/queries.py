"""Queries that run each corpus operator with its production settings on a full table in a data directory.

Every query returns one row per document or page. Where the operator's output is large, the query
returns counts and digests instead, which are enough to audit a run or to compare two runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.llm.common.expressions import split_words
from fitmill.llm.common.labels import is_held_out
from fitmill.llm.common.spans import cut_spans
from fitmill.llm.decontamination import find_contamination
from fitmill.llm.dedup.simhash import find_near_duplicates
from fitmill.llm.dedup.substrings import find_repeats
from fitmill.llm.extraction.main_text import extract_main_text, fit_from_markup
from fitmill.llm.quality.cotraining import score_quality
from fitmill.llm.quality.measures import COUNT_COLUMNS
from fitmill.llm.quality.rules import evaluate_quality
from fitmill.llm.sharding.shards import assign_shards
from fitmill.llm.tables import read_corpus_table
from fitmill.llm.tokens.pieces import decode_pieces, encode_pieces
from fitmill.llm.tokens.text_encoder import TextEncoder
from fitmill.llm.tokens.token_files import read_token_files, write_token_files
from fitmill.llm.tokens.vocabularies import PIECE_MODEL, WORD_TOKENIZER, tokenizer_path
from fitmill.llm.toxicity.classifier import fit_toxicity
from fitmill.runtime import create_scratch_folder

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.5
END_OF_DOCUMENT_ID = 1
N_SHARDS = 24


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, flagged at 0.3 or above. Held-out labels are not used."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = fit_toxicity(docs, labels.filter(~is_held_out())).score(docs)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, a digest of the decoded text, and whether it matches the input."""
    model_path = tokenizer_path(PIECE_MODEL, tokenizer_dir)
    decoded = decode_pieces(
        encode_pieces(read_corpus_table(spark, data_dir, "documents"), model_path),
        model_path,
    )
    return decoded.select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "n_chunks",
        F.sha2("text", 256).alias("decoded_sha256"),
        (F.xxhash64("text") == F.col("text_hash")).alias("round_trip"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, overall and per view. Held-out labels are not used."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(docs, labels.filter(~is_held_out())).select(
        "doc_id",
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).alias("kept"),
        "text_score",
        "metadata_score",
        is_held_out().alias("held_out"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and hash the matching item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each one's stream offset and a checksum of its ids.

    The files are kept only if ``folder`` is given.
    """
    folder = folder or create_scratch_folder(spark, "tokens")
    encoder = TextEncoder(
        tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT_ID,
        drops_white_space=True,
    )
    write_token_files(read_corpus_table(spark, data_dir, "documents"), folder, encoder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using a model trained on sampled pages whose markup identifies the article."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_from_markup(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and its language's certified thresholds."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return evaluate_quality(docs, labels).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans seen in an earlier document, and return word counts and a digest of the remaining text."""
    deduplicated = cut_spans(
        find_repeats(read_corpus_table(spark, data_dir, "documents")), "repeat_spans"
    )
    return deduplicated.select(
        "doc_id", "n_removed", split_words("text").alias("kept")
    ).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of near-equal byte size. Assignments may not be stable if a shard is added."""
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents"), N_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the lowest id in its connected component (Hamming distance <= 2)."""
    groups = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
