"""SentencePiece encoding and decoding, with very long documents encoded in parallel across tasks.

A long text is split into chunks that are distributed over the cluster. Each yields a transfer matrix between
the states of its two boundaries. A max-plus scan over a document's matrices, only a few numbers per chunk,
resolves every boundary state, and each chunk is then encoded independently. The token ids match those that
the SentencePiece library produces for the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitmill.llm.common.expressions import coalesce_to_empty
from fitmill.llm.common.tasks import Columns, add_columns
from fitmill.llm.tokens.max_plus import find_best_path
from fitmill.llm.tokens.piece_chunks import CHUNK_TYPE, Chunk, PieceModel
from fitmill.llm.tokens.vocabularies import read_tokenizer

CHUNK_CHARS = 16_384

# Use small slices because encoding and decoding may run in the same task, each in its own Python worker.
_add_columns = partial(add_columns, slice_size=2**20)


def encode_pieces(
    docs: DataFrame, model_path: str, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_chunks`` and ``text_hash`` (XXH64 of the text) for each input row.

    Null or empty text yields no tokens, and no BOS or EOS token is added. Document ids may be null or duplicated,
    and other columns are ignored. A text of at most ``chunk_chars`` characters is a single chunk with known
    boundary states, so it is encoded without a shuffle.
    """
    model = PieceModel(read_tokenizer(model_path))
    if chunk_chars < model.longest_piece:
        raise ValueError(
            f"A chunk must hold the longest piece, of {model.longest_piece} characters"
        )
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def encode_short(texts: pa.Array) -> Columns:
        token_ids = model_bc.value.segment(
            model_bc.value.processor.normalize(texts.to_pylist())
        )
        return {"token_ids": token_ids, "n_chunks": np.ones(len(texts), np.int32)}

    texts = docs.select("doc_id", coalesce_to_empty("text").alias("text")).withColumn(
        "text_hash", F.xxhash64("text")
    )
    is_long = F.length("text") > chunk_chars
    short_docs = _add_columns(
        texts.filter(~is_long),
        encode_short,
        "token_ids array<int>, n_chunks int",
        "text",
    )
    columns = ["doc_id", "token_ids", "n_chunks", "text_hash"]
    return short_docs.select(columns).union(
        _encode_in_chunks(texts.filter(is_long), model_bc, chunk_chars).select(columns)
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add a ``text`` column decoded from ``token_ids``. An empty or null array decodes to the empty string.

    The result is the input text as normalized by the model. In particular, the space marker U+2581 becomes a space.
    """
    model_bc = encoded.sparkSession.sparkContext.broadcast(
        PieceModel(read_tokenizer(model_path))
    )

    def decode(token_ids: pa.ListArray) -> Columns:
        rows = token_ids.fill_null([]).to_numpy(zero_copy_only=False)
        return {
            "text": [
                model_bc.value.processor.decode(ids.tolist()) if len(ids) else ""
                for ids in rows
            ]
        }

    return _add_columns(encoded, decode, "text string", "token_ids")


def _encode_in_chunks(
    texts: DataFrame, model_bc: Broadcast[PieceModel], chunk_chars: int
) -> DataFrame:
    def split_into_chunks(long_texts: pa.Array) -> Columns:
        return {
            "chunks": [
                model_bc.value.cut(text, chunk_chars) for text in long_texts.to_pylist()
            ]
        }

    def encode_chunks(*columns: pa.Array) -> Columns:
        *fields, entry_states, exit_states = columns
        return {
            "ids": model_bc.value.trace(
                _iter_chunks(fields), entry_states.to_pylist(), exit_states.to_pylist()
            )
        }

    keyed = texts.withColumn("key", F.concat_ws(":", "doc_id", "text_hash"))
    doc_keys = ["key", "doc_id", "text_hash"]
    exploded = _add_columns(
        keyed, split_into_chunks, f"chunks array<{CHUNK_TYPE}>", "text"
    ).select(*doc_keys, F.posexplode("chunks").alias("number", "chunk"))
    # A single shuffle distributes the chunks, deduplicates those of duplicate rows, and is reused by the state join.
    repartitioned = exploded.select(*doc_keys, "number", "chunk.*").repartition(
        "key", "number"
    )
    chunks = repartitioned.groupBy(*repartitioned.columns).agg(
        F.count("*").cast("int").alias("n_copies")
    )

    resolved = chunks.join(_boundary_states(chunks, model_bc), ["key", "number"])
    encoded = _add_columns(
        resolved, encode_chunks, "ids array<int>", *Chunk._fields, "entry", "leave"
    )
    parts = encoded.groupBy(*doc_keys, "n_copies").agg(
        F.sort_array(F.collect_list(F.struct("number", "ids"))).ids
    )
    return parts.toDF(*doc_keys, "n_copies", "parts").select(
        *doc_keys,
        F.flatten("parts").alias("token_ids"),
        F.size("parts").alias("n_chunks"),
        F.explode(F.array_repeat(F.lit(0), "n_copies")),
    )


def _boundary_states(chunks: DataFrame, model_bc: Broadcast[PieceModel]) -> DataFrame:
    """Return each chunk's entry and exit states on the best path."""

    def compute_matrices(*fields: pa.Array) -> Columns:
        return {
            "matrix": [
                model_bc.value.transfer_matrix(chunk).tolist()
                for chunk in _iter_chunks(fields)
            ]
        }

    def scan(chains: pa.ListArray) -> Columns:
        return {
            "states": [
                find_best_path(list(map(np.array, chain.as_py()))) for chain in chains
            ]
        }

    matrices = _add_columns(
        chunks, compute_matrices, "matrix array<array<double>>", *Chunk._fields
    )
    chain = F.sort_array(F.collect_list(F.struct("number", "matrix"))).matrix
    best_paths = _add_columns(
        matrices.groupBy("key").agg(chain.alias("chain")),
        scan,
        "states array<int>",
        "chain",
    )
    index, states = F.col("number"), F.col("states")
    exploded = best_paths.select(
        "key",
        states,
        F.explode(F.sequence(F.lit(0), F.size(states) - 2)).alias("number"),
    )
    return exploded.select(
        "key", index, states[index].alias("entry"), states[index + 1].alias("leave")
    )


def _iter_chunks(fields: Sequence[pa.Array]) -> Iterator[Chunk]:
    return map(Chunk, *(field.to_pylist() for field in fields))
