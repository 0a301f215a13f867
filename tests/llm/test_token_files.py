import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fitmill.errors import InputError, OutputError
from fitmill.llm.tokens import text_encoder
from fitmill.llm.tokens.plane_format import Layout, PlaneReader, PlaneWriter
from fitmill.llm.tokens.text_encoder import TextEncoder
from fitmill.llm.tokens.token_files import (
    read_manifest,
    read_token_files,
    write_token_files,
)
from fitmill.llm.tokens.vocabularies import WORD_TOKENIZER, tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(tokenizer_path(WORD_TOKENIZER), end_id=1, drops_white_space=True)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))


def encode_with_reference(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def encode_texts(encoder, texts):
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    return [
        doc_tokens.tolist() for doc_tokens in np.split(ids, np.cumsum(lengths))[:-1]
    ]


def serialize_token_file(id_lists, layout):
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, layout)
    for doc_id, ids in enumerate(id_lists):
        writer.append(
            pa.array([doc_id or None], pa.int64()),
            np.array(ids, np.uint32),
            np.array([len(ids)]),
        )
    writer.finish()
    return stream.getvalue().to_pybytes()


@settings(deadline=None, database=None)
@given(
    st.data(),
    st.integers(1, 20),
    st.sampled_from([1, 9, 16, 32]),
    st.sampled_from([1, 8]),
)
def test_token_file_round_trips(data, chunk_ids, id_bits, plane_bits):
    id_lists = data.draw(
        st.lists(st.lists(st.integers(0, 2**id_bits - 1), max_size=50), max_size=5)
    )
    reader = PlaneReader(
        pa.BufferReader(
            serialize_token_file(id_lists, Layout(chunk_ids, id_bits, plane_bits))
        )
    )
    assert reader.doc_ids.to_pylist() == [
        doc_id or None for doc_id in range(len(id_lists))
    ]
    assert [
        reader.read(*bounds).tolist()
        for bounds in zip(reader.offsets, reader.offsets[1:])
    ] == id_lists


def test_to_planes_returns_expected_byte_and_bit_planes():
    ids = np.array([0x0102, 0x0304, 0x0001], np.uint32)
    assert Layout(id_bits=16, plane_bits=8).to_planes(ids) == [
        b"\x02\x04\x01",
        b"\x01\x03\x00",
    ]
    assert Layout(id_bits=3, plane_bits=1).to_planes(ids) == [b"\x20", b"\x80", b"\x40"]


def test_token_file_is_smaller_than_raw_uint16_ids(encoder, tiny_dir):
    ids, _ = encoder.encode(
        pa.array(text for (text,) in read_table_rows(tiny_dir, "documents", "text"))
    )
    assert len(serialize_token_file([ids], Layout(id_bits=16))) < 0.75 * 2 * len(ids)


@pytest.mark.parametrize("place", [20, -45, -1], ids=["frame", "index", "trailer"])
def test_reader_detects_corruption(place):
    content = bytearray(serialize_token_file([range(300)], Layout(100)))
    # Flip one bit to simulate corruption.
    content[place] ^= 1
    with pytest.raises(InputError, match="token file"):
        PlaneReader(pa.BufferReader(content)).read(0, 300)


def test_writer_rejects_out_of_range_token_id():
    with pytest.raises(ValueError, match="does not fit"):
        serialize_token_file([[256]], Layout(id_bits=8))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_TEXTS) | st.text() | st.text("aΣ' s\u0301\n\u00a01"),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    assert encode_texts(encoder, texts) == [
        encode_with_reference(tokenizer, text) for text in texts
    ]


@pytest.mark.parametrize(
    ("file_name", "drops_white_space"),
    [(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)],
)
def test_encoding_matches_reference_when_cache_is_full_or_disabled(
    monkeypatch, file_name, drops_white_space
):
    monkeypatch.setattr(text_encoder, "MEMO_BYTES", 200)
    encoder = TextEncoder(tokenizer_path(file_name), 1, drops_white_space)
    tokenizer = Tokenizer.from_file(tokenizer_path(file_name))
    assert all(
        encode_texts(encoder, [text]) == [encode_with_reference(tokenizer, text)]
        for text in EDGE_CASE_TEXTS * 2
    )


def test_corpus_round_trips_in_order_ignoring_orphan_files(
    spark, encoder, tokenizer, tmp_path
):
    session = spark.newSession()
    output_dir = tmp_path / "token files"
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        *(generate_text(seed, 40) for seed in range(1, 40)),
    ]
    rows = [
        (None, "no id"),
        (-7, "twice"),
        (-7, "twice"),
        *((3 * i, text) for i, text in enumerate(texts)),
    ]
    docs = with_conflicting_columns(documents(session, rows))
    write_token_files(
        docs,
        str(output_dir),
        encoder,
        Layout(chunk_ids=64, plane_bits=1),
        file_tokens=500,
    )
    (output_dir / "ids" / "000000-0000-lost.planes").write_text(
        "half a file, made up for the test"
    )

    actual = sorted(
        read_token_files(session, str(output_dir)).collect(), key=lambda row: row.start
    )
    start = 0
    for row, (doc_id, text) in zip(actual, rows, strict=True):
        ids = encode_with_reference(tokenizer, text)
        assert (*row[:3], np.frombuffer(row.ids, "<u4").tolist()) == (
            doc_id,
            start,
            len(ids),
            ids,
        )
        start += len(ids)
    manifest = read_manifest(session, str(output_dir)).collect()
    assert len(manifest) > 8 and all(
        (output_dir / "ids" / row.file).stat().st_size == row.n_bytes
        for row in manifest
    )
    with pytest.raises(OutputError, match="already holds"):
        write_token_files(docs, str(output_dir), encoder)


def test_handles_empty_corpus_and_rejects_missing_directory(spark, encoder, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), encoder)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(InputError, match="Cannot read"):
        read_token_files(spark, str(tmp_path / "absent"))
