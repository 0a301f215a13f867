import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from fitmill.errors import ConfigurationError, InputError
from fitmill.llm.tokens import max_plus
from fitmill.llm.tokens.piece_chunks import PieceModel
from fitmill.llm.tokens.pieces import decode_pieces, encode_pieces
from fitmill.llm.tokens.vocabularies import PIECE_MODEL, read_tokenizer, tokenizer_path
from fitmill.runtime import create_local_dataframe
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    " ",
    " " * 19,
    "\n",
    "=" * 11,
    "a" * 7,
    "the",
    " information",
    "ization",
    "ab",
    "再见",
    "😀",
    "𓀀",
    "▁",
    "0",
]


@pytest.fixture(scope="module")
def model_path():
    return tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def bpe(model_path):
    return PieceModel(read_tokenizer(model_path))


def make_unigram_model(seed, model_type=TrainerSpec.UNIGRAM):
    """Build a synthetic model with random scores, pieces that span word boundaries, and no piece for 'z'."""
    rng, model = random.Random(seed), ModelProto()
    model.trainer_spec.model_type = model_type
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    random_pieces = {
        "".join(rng.choices("ab▁", k=rng.randint(2, 5))) for _ in range(40)
    }
    for piece in ["a", "b", "▁", *sorted(random_pieces)]:
        model.pieces.add(piece=piece, score=-rng.randint(1, 4000) / 256)
    return PieceModel(model.SerializeToString())


def encode_in_chunks(model, text, chunk_chars):
    chunks = model.cut(text, chunk_chars)
    states = max_plus.find_best_path([model.transfer_matrix(chunk) for chunk in chunks])
    return model.trace(chunks, states, states[1:]).flatten().to_pylist()


@pytest.mark.parametrize("n_matrices", [1, 2, 3, 6, 7])
def test_find_best_path_matches_brute_force(n_matrices):
    rng = np.random.default_rng(n_matrices)
    sizes = rng.integers(1, 4, n_matrices + 1)
    matrices = [rng.normal(size=shape) for shape in zip(sizes, sizes[1:])]
    paths = product(*map(range, sizes))
    best_path = max(
        paths,
        key=lambda path: sum(
            matrix[a, b] for matrix, a, b in zip(matrices, path, path[1:])
        ),
    )
    assert max_plus.find_best_path(matrices) == list(best_path)


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=40).map(
        "".join
    ),
    st.integers(16, 70),
)
def test_chunked_bpe_matches_full_text_encoding(bpe, text, chunk_chars):
    assert encode_in_chunks(bpe, text, chunk_chars) == bpe.processor.encode(text)


def test_chunked_bpe_handles_long_range_boundary_dependencies(bpe):
    for text in ("a" * 300, "b" + "a" * 300, " " * 333, "x" + "=" * 301):
        assert encode_in_chunks(bpe, text, 17) == bpe.processor.encode(text)


@pytest.mark.parametrize("seed", range(12))
def test_chunked_unigram_segmentation_is_optimal(seed):
    model = make_unigram_model(seed)
    text = "".join(random.Random(seed).choices(["a", "b", " ", "ab", "zz"], k=150))
    processor = model.processor
    actual = encode_in_chunks(model, text, 5 + seed)
    expected = processor.encode(text)
    assert processor.decode(actual) == processor.decode(expected)
    assert sum(map(processor.get_score, actual)) == sum(
        map(processor.get_score, expected)
    )


def test_encoding_matches_sentencepiece_and_round_trips(spark, model_path):
    long_text = generate_text(1, 20_000)
    texts = [*EDGE_CASE_TEXTS, long_text, " " * 500, "再见" * 200, "y" * 64, "y" * 65]
    rows = [
        *enumerate(texts),
        (None, "z" * 100),
        (None, "z" * 100),
        (3, generate_text(2, 40)),
        (3, generate_text(3, 40)),
    ]
    encoded_df = encode_pieces(
        with_conflicting_columns(documents(spark, rows)), model_path, chunk_chars=64
    )
    decoded_rows = decode_pieces(encoded_df, model_path).collect()
    assert_same_rows(
        [(row.doc_id, row.text) for row in decoded_rows],
        [(doc_id, text or "") for doc_id, text in rows],
    )
    processor = SentencePieceProcessor(model_file=model_path)
    assert all(row.token_ids == processor.encode(row.text) for row in decoded_rows)
    assert max(row.n_chunks for row in decoded_rows) == len(long_text) // 64 + 1


def test_handles_empty_table_and_null_or_empty_token_ids(spark, model_path):
    assert encode_pieces(documents(spark, []), model_path).collect() == []
    decoded_df = decode_pieces(
        create_local_dataframe(spark, [(None,), ([],)], "token_ids array<int>"),
        model_path,
    )
    assert [row.text for row in decoded_df.collect()] == ["", ""]


def test_invalid_models_and_config_raise_descriptive_errors(
    spark, model_path, monkeypatch
):
    with pytest.raises(InputError, match="Only unigram and BPE"):
        make_unigram_model(0, TrainerSpec.WORD)
    with pytest.raises(InputError, match="Cannot read"):
        read_tokenizer(f"{model_path}.absent")
    with pytest.raises(ValueError, match="longest piece"):
        encode_pieces(documents(spark, []), model_path, chunk_chars=3)
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ConfigurationError, match="TOKENIZER_DIR"):
        tokenizer_path(PIECE_MODEL)
