"""Matching statistics by backward search, following Ohlebusch, Gog and Kügel (2010)."""

from __future__ import annotations

import numpy as np

from fitmill.llm.common.arrays import lengths_to_offsets
from fitmill.llm.common.words import Words
from fitmill.llm.fm.index import FmIndex
from fitmill.llm.fm.suffixes import Suffixes
from fitmill.llm.fm.wavelet import WaveletTree


class MatchingIndex:
    """An FM-index for finding phrases that occur in an earlier document, meaning one with a lower id.

    A second wavelet tree gives the minimum document id in an interval. The longest common prefix (LCP)
    array gives the parent interval: that of a phrase's longest prefix with more occurrences.
    """

    def __init__(self, words: Words, doc_ids: np.ndarray):
        suffixes = Suffixes(words)
        self._index = FmIndex(suffixes)
        self._doc_ids, ranks = np.unique(doc_ids, return_inverse=True)
        self._doc_ranks = WaveletTree(
            np.repeat(ranks, words.counts + 1)[suffixes.order], len(self._doc_ids)
        )
        self._shared = np.append(suffixes.common_prefixes(), np.int32(0))
        self._enclosing = np.stack(
            [_nearest_smaller(self._shared, -1), _nearest_smaller(self._shared, 1)]
        )

    def matching_statistics(
        self, word_ids: np.ndarray, lengths: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest phrase starting at each word that occurs in an earlier indexed document.

        ``word_ids`` holds the concatenated query texts, described by ``lengths`` and ``doc_ids``. All texts are
        scanned together from right to left. Each step extends a match by the preceding word if possible, and
        otherwise truncates it from the right.
        """
        statistics = np.zeros(len(word_ids), np.int32)
        starts = lengths_to_offsets(lengths)[:-1]
        n_remaining = lengths.astype(np.int64)
        match_lengths = np.zeros(len(lengths), np.int32)
        intervals = self._index.everything(len(lengths))
        while len(active := np.flatnonzero(n_remaining)):
            starts = starts[active]
            n_remaining = n_remaining[active]
            doc_ids = doc_ids[active]
            match_lengths = match_lengths[active]
            intervals = intervals.take(active, axis=1)
            positions = starts + n_remaining - 1
            extended = self._index.prepend(word_ids[positions], intervals)
            can_extend = self._occurs_before(extended, doc_ids)
            statistics[positions[can_extend]] = match_lengths[can_extend] + 1
            n_remaining = n_remaining - (can_extend | (match_lengths == 0))
            parent_lengths, parents = self._shorten(intervals)
            match_lengths = np.where(can_extend, match_lengths + 1, parent_lengths)
            intervals = np.where(can_extend, extended, parents)
        return statistics

    def _occurs_before(self, intervals: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        has_match = intervals[0] < intervals[1]
        min_doc_ids = self._doc_ids[
            self._doc_ranks.minimum(intervals.compress(has_match, axis=1))
        ]
        has_match[np.flatnonzero(has_match)] = min_doc_ids < doc_ids[has_match]
        return has_match

    def _shorten(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and interval of each phrase's longest prefix that occurs more often than the phrase."""
        left_lcp, right_lcp = self._shared[intervals]
        boundary = np.where(left_lcp >= right_lcp, intervals[0], intervals[1])
        return np.maximum(left_lcp, right_lcp), self._enclosing.take(boundary, axis=1)


def _nearest_smaller(values: np.ndarray, direction: int) -> np.ndarray:
    """Return the index of each element's nearest smaller value in ``direction`` (-1 or 1).

    The first and last values must be zero. Zeros map to the end of the array in that direction.
    """
    nearest = np.arange(len(values), dtype=np.int32) + direction
    nearest[values == 0] = 0 if direction < 0 else len(values) - 1
    pending = np.flatnonzero(values)
    while len(pending := pending.compress(values[nearest[pending]] >= values[pending])):
        nearest[pending] = nearest[nearest[pending]]
    return nearest
