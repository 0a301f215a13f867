"""Two disjoint feature views of a document: text content and crawl metadata.

Features are in the range [0, 1] and are quantized to one byte each.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitmill.functions.columns import quoted
from fitmill.llm.common.arrays import binary_array, count_pairs, flat_bytes
from fitmill.llm.common.tasks import Columns, add_columns
from fitmill.llm.common.words import Words

VIEWS = ("text_view", "metadata_view")
CATEGORIES = ("lang", "source")

WORD_BUCKETS = 96
CATEGORY_BUCKETS = 96
SIZE_STEPS = 20

# Lowercase, uppercase, digits, space, newline, punctuation and non-ASCII bytes; everything else is a symbol.
_BYTE_CLASSES = (
    rb"[a-z]",
    rb"[A-Z]",
    rb"[0-9]",
    rb" ",
    rb"\n",
    rb"[.,;:?]",
    rb"[\x80-\xFF]",
    rb"(?s).",
)
_BYTE_TO_CLASS = bytes(
    next(
        class_id
        for class_id, pattern in enumerate(_BYTE_CLASSES)
        if re.match(pattern, bytes([byte]))
    )
    for byte in range(256)
)
_VIEW_DIMENSIONS = {
    "text_view": len(_BYTE_CLASSES) ** 2 + WORD_BUCKETS + 3,
    "metadata_view": CATEGORY_BUCKETS + 4 * SIZE_STEPS,
}


def with_views(docs: DataFrame, categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """Add both ``VIEWS`` as binary columns. Null text is treated as empty, and a null category as a regular value."""
    buckets = (
        F.pmod(F.xxhash64(F.lit(name), quoted(name)), F.lit(CATEGORY_BUCKETS))
        for name in categories
    )
    return add_columns(
        docs,
        _extract_view_features,
        "text_view binary, metadata_view binary",
        "text",
        *buckets,
    )


def to_feature_matrix(view: str, packed: pa.Array) -> np.ndarray:
    """Unpack a view's binary column into a feature matrix with one row per document."""
    return np.frombuffer(flat_bytes(packed)[0], np.uint8).reshape(
        -1, _VIEW_DIMENSIONS[view]
    ) / np.float32(255)


def _extract_view_features(texts: pa.Array, *buckets: pa.Array) -> Columns:
    def pack(features: np.ndarray) -> pa.Array:
        content = np.rint(255 * features.clip(0, 1)).astype(np.uint8).tobytes()
        return binary_array(content, np.arange(len(features) + 1) * features.shape[1])

    return {
        "text_view": pack(_content(texts)),
        "metadata_view": pack(_metadata(texts.fill_null(""), buckets)),
    }


def _content(texts: pa.Array) -> np.ndarray:
    """Compute byte-class bigram and hashed-word histograms, word and bigram repeat rates, and the short-word ratio."""
    words = Words(texts)
    n_texts = len(texts)
    n_classes = len(_BYTE_CLASSES)

    def normalized_histogram(
        rows: np.ndarray, values: np.ndarray, n_values: int
    ) -> np.ndarray:
        counts = np.bincount(
            rows * n_values + values, minlength=n_texts * n_values
        ).reshape(n_texts, n_values)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    def word_fraction(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.bincount(rows, weights, n_texts) / np.maximum(words.counts, 1)

    classes = np.frombuffer(words.data.translate(_BYTE_TO_CLASS), np.uint8)
    byte_rows = np.repeat(
        np.arange(n_texts, dtype=np.int32), np.diff(words.text_offsets)
    )
    same_text = byte_rows[1:] == byte_rows[:-1]
    word_rows, _, word_counts = count_pairs(words.text_numbers, words.ids)
    bigram_starts = words.window_starts(2)
    bigram_hashes = (
        words.hashes[bigram_starts] * np.uint64(31) + words.hashes[bigram_starts + 1]
    ).astype(np.uint32)
    bigram_rows, _, bigram_counts = count_pairs(
        words.text_numbers[bigram_starts], bigram_hashes
    )
    return np.column_stack(
        [
            normalized_histogram(
                byte_rows[1:][same_text],
                (classes[:-1] * n_classes + classes[1:])[same_text],
                n_classes**2,
            ),
            normalized_histogram(
                words.text_numbers,
                (words.hashes % WORD_BUCKETS).astype(np.int64),
                WORD_BUCKETS,
            ),
            word_fraction(word_rows, word_counts - 1),
            word_fraction(bigram_rows, bigram_counts - 1),
            word_fraction(words.text_numbers, words.ends - words.starts <= 3),
        ]
    )


def _metadata(texts: pa.Array, buckets: Sequence[pa.Array]) -> np.ndarray:
    """Combine hashed categories with thermometer-encoded size, line count, bytes per line and compression ratio."""
    categories = np.zeros((len(texts), CATEGORY_BUCKETS), np.float32)
    for bucket in buckets:
        categories[np.arange(len(texts)), bucket.to_numpy()] = 0.5
    compressor = zstandard.ZstdCompressor(level=1)
    compressed_size = np.array(
        [
            len(compressor.compress(text))
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
    )
    size = pc.binary_length(texts).to_numpy() + 1
    n_lines = pc.count_substring(texts, "\n").to_numpy() + 1
    levels = (
        np.log2(size),
        2 * np.log2(n_lines),
        1.5 * np.log2(size / n_lines),
        SIZE_STEPS * compressed_size / size,
    )
    return np.column_stack(
        [categories, *(level[:, None] - np.arange(SIZE_STEPS) for level in levels)]
    )
