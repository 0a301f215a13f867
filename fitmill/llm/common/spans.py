"""Represent word spans and remove them from text."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.llm.common.arrays import (
    group_into_lists,
    list_lengths,
    lengths_to_parent_indices,
    run_starts,
)
from fitmill.llm.common.tasks import add_columns, unique_column_name
from fitmill.llm.common.words import Words

# A text's spans are sorted, disjoint and non-adjacent. Word and UTF-8 byte offsets are zero-based and end-exclusive.
SPANS_TYPE = (
    "array<struct<word_start: int, word_end: int, byte_start: int, byte_end: int>>"
)


class WordSpans(NamedTuple):
    """Word ranges ``[start, end)`` indexed into a ``Words``. Spans may overlap but never cross text boundaries."""

    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def from_spans(cls, spans: pa.ListArray, words: Words) -> WordSpans:
        """Build from per-text lists of structs with ``word_start`` and ``word_end`` fields."""
        flat_spans = spans.flatten()
        word_offsets = words.offsets[lengths_to_parent_indices(list_lengths(spans))]
        return cls(
            word_offsets + flat_spans.field("word_start").to_numpy(),
            word_offsets + flat_spans.field("word_end").to_numpy(),
        )

    def union(self, other: WordSpans) -> WordSpans:
        """Concatenate both sets of spans without merging them."""
        return WordSpans(
            np.concatenate([self.starts, other.starts]),
            np.concatenate([self.ends, other.ends]),
        )

    def merged(self, words: Words) -> WordSpans:
        """Return sorted spans, merging those that overlap or are adjacent within the same text."""
        order = np.argsort(self.starts)
        starts = self.starts[order]
        max_ends = np.maximum.accumulate(self.ends[order])
        is_new_span = run_starts(words.text_numbers[starts])
        is_new_span[1:] |= starts[1:] > max_ends[:-1]
        return WordSpans(starts[is_new_span], max_ends[np.roll(is_new_span, -1)])

    def to_spans(self, words: Words) -> pa.ListArray:
        """Return the merged spans as one ``SPANS_TYPE`` value per text."""
        starts, ends = self.merged(words)
        text_indices = words.text_numbers[starts]
        word_offsets = words.offsets[text_indices]
        byte_offsets = words.text_offsets[text_indices]
        fields = {
            "word_start": starts - word_offsets,
            "word_end": ends - word_offsets,
            "byte_start": words.starts[starts] - byte_offsets,
            "byte_end": words.ends[ends - 1] - byte_offsets,
        }
        return group_into_lists(
            pa.record_batch(fields).to_struct_array(), text_indices, len(words.counts)
        )


def count_span_words(spans_col: str) -> Column:
    """Count the words covered by each row's spans in a ``SPANS_TYPE`` column."""
    return F.aggregate(
        spans_col,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.word_end - span.word_start,
    )


def cut_spans(docs: DataFrame, spans_col: str) -> DataFrame:
    """Remove the spans in ``spans_col`` from ``text``, leaving all other bytes unchanged.

    Spans align with word boundaries, so the remaining words are never joined together. Texts without spans,
    including nulls, stay in the JVM.
    """
    remaining_col = unique_column_name(docs, "rest")
    docs = add_columns(
        docs,
        lambda *inputs: {remaining_col: _cut_byte_spans(*inputs)},
        f"{remaining_col} string",
        _when_has_spans(spans_col, "text"),
        spans_col,
    )
    return docs.withColumn("text", F.coalesce(remaining_col, "text")).drop(
        remaining_col
    )


def remove_spans(docs: DataFrame, spans_col: str) -> DataFrame:
    """Apply ``cut_spans``, then drop the span column and any document that the removal left blank.

    If an ``n_chars`` column exists, it is recomputed for modified texts.
    """
    docs = cut_spans(docs, spans_col).filter(
        (F.size(spans_col) == 0) | F.col("text").rlike(r"\S")
    )
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        docs = docs.withColumn(
            "n_chars",
            F.coalesce(
                F.length(_when_has_spans(spans_col, "text")).cast(n_chars_type),
                "n_chars",
            ),
        )
    return docs.drop(spans_col)


def _when_has_spans(spans_col: str, value_col: str) -> Column:
    return F.when(F.size(spans_col) > 0, F.col(value_col))


def _cut_byte_spans(texts: pa.Array, spans: pa.ListArray) -> list[bytes | None]:
    def remove_from_text(text: bytes, text_spans: list[dict]) -> bytes:
        starts = [0, *(span["byte_end"] for span in text_spans)]
        ends = [*(span["byte_start"] for span in text_spans), len(text)]
        return b"".join(text[start:end] for start, end in zip(starts, ends))

    encoded_texts = texts.cast(pa.large_binary()).to_pylist()
    return [
        text and remove_from_text(text, text_spans)
        for text, text_spans in zip(encoded_texts, spans.to_pylist())
    ]
