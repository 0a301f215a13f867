"""Per-task steps of substring deduplication: split texts into passages, extract their text, and match a shard.

A window's *anchor* is the minimum hash of its word n-grams (a minimizer), so identical windows have the
same anchor regardless of position. A *passage* is a sequence of consecutive windows with the same anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from fitmill.llm.common.arrays import (
    list_lengths,
    lengths_to_parent_indices,
    concat_ranges,
    run_starts,
)
from fitmill.llm.common.spans import WordSpans
from fitmill.llm.common.tasks import Columns
from fitmill.llm.common.words import Words, hash_word_spans
from fitmill.llm.fm.matching import MatchingIndex

PASSAGES_SCHEMA = "doc_id bigint, text_key bigint, word_start int, word_end int, anchor bigint, digest bigint"
PASSAGE_TEXTS_SCHEMA = (
    "anchor bigint, digest bigint, first_doc bigint, last_doc bigint, text string"
)
REPEATS_SCHEMA = "doc_id bigint, text_key bigint, word_start int, word_end int"


def cut_passages(texts: pa.RecordBatch, window: int, anchor_words: int) -> Columns:
    """Return ``PASSAGES_SCHEMA`` rows that cover each window once. ``digest`` is a hash of the passage's words."""
    words = Words(texts["text"])
    starts = words.window_starts(window)
    ngram_starts = np.arange(max(len(words.starts) - anchor_words + 1, 0))
    width = window - anchor_words + 1
    anchors = _sliding_minimum(
        hash_word_spans(words, ngram_starts, ngram_starts + anchor_words, seed=0), width
    )[starts]

    is_passage_start = run_starts(anchors) | run_starts(words.text_numbers[starts])
    # Cap the passage length, since the anchor may never change in periodic text.
    window_indices = np.arange(len(starts))
    is_passage_start = (
        window_indices - np.maximum.accumulate(window_indices * is_passage_start)
    ) % width == 0
    passage_starts = starts[is_passage_start]
    passage_ends = starts[np.roll(is_passage_start, -1)] + window
    text_indices = words.text_numbers[passage_starts]
    return {
        "doc_id": texts["doc_id"].take(text_indices),
        "text_key": texts["text_key"].take(text_indices),
        "word_start": passage_starts - words.offsets[text_indices],
        "word_end": passage_ends - words.offsets[text_indices],
        "anchor": anchors[is_passage_start],
        "digest": hash_word_spans(words, passage_starts, passage_ends, seed=1),
    }


def quote_passages(texts: pa.RecordBatch) -> Columns:
    """Extract the text of each passage listed in the ``wanted`` column, as ``PASSAGE_TEXTS_SCHEMA`` rows."""
    words = Words(texts["text"])
    passages = texts["wanted"].flatten()
    starts, ends = WordSpans.from_spans(texts["wanted"], words)
    byte_ranges = zip(words.starts[starts].tolist(), words.ends[ends - 1].tolist())
    return {
        **{name: passages.field(name) for name in ("anchor", "digest", "last_doc")},
        "first_doc": texts["doc_id"].take(
            lengths_to_parent_indices(list_lengths(texts["wanted"]))
        ),
        "text": [words.data[start:end] for start, end in byte_ranges],
    }


def match_shard(quotes: pa.RecordBatch, window: int) -> Columns:
    """Return ``REPEATS_SCHEMA`` rows for spans of at least ``window`` words that also occur in an earlier document.

    Each passage is indexed under its first document, and queried for both its first and last documents.
    The output ``text_key`` is the passage's digest.
    """
    words = Words(quotes["text"])
    first_docs = quotes["first_doc"].to_numpy()
    last_docs = quotes["last_doc"].to_numpy()
    duplicated = np.flatnonzero(last_docs > first_docs)
    passages = np.append(np.arange(len(quotes)), duplicated)
    doc_ids = np.append(first_docs, last_docs[duplicated])
    lengths = words.counts[passages]
    query_positions = concat_ranges(words.offsets[passages], lengths)
    match_lengths = MatchingIndex(words, first_docs).matching_statistics(
        words.ids[query_positions], lengths, doc_ids
    )

    # A match that is one word shorter than the previous match is just a suffix of it.
    is_suffix = np.diff(match_lengths, prepend=0) == -1
    match_positions = np.flatnonzero((match_lengths >= window) & ~is_suffix)
    query_indices = lengths_to_parent_indices(lengths)[match_positions]
    starts = query_positions[match_positions] - words.offsets[passages[query_indices]]
    return {
        "doc_id": doc_ids[query_indices],
        "text_key": quotes["digest"].take(passages[query_indices]),
        "word_start": starts,
        "word_end": starts + match_lengths[match_positions],
    }


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
