"""A word-level FM-index (Ferragina and Manzini, 2000).

A phrase is represented by its suffix array *interval*, the range of sorted suffixes that start with it.
Intervals are passed as a two-row array of inclusive starts and exclusive ends.
"""

from __future__ import annotations

import numpy as np

from fitmill.llm.common.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from fitmill.llm.fm.suffixes import END_OF_TEXT, Suffixes
from fitmill.llm.fm.wavelet import BitVector, WaveletTree

SAMPLE_EVERY = 16


class FmIndex:
    """A shard's Burrows-Wheeler transform (BWT), stored in a wavelet tree, and its sampled suffix array."""

    def __init__(self, suffixes: Suffixes):
        symbols = suffixes.symbols
        suffix_array = suffixes.order
        bwt = symbols[suffix_array - 1]
        self._size = len(symbols)
        self._preceding = WaveletTree(bwt, suffixes.alphabet_size)
        self._first_row = lengths_to_offsets(
            np.bincount(symbols, minlength=suffixes.alphabet_size)
        )
        # Also sample the first word of each text, so that LF-mapping to a sample never crosses a text boundary.
        is_sampled = (suffix_array % SAMPLE_EVERY == 0) | (bwt == END_OF_TEXT)
        sampled_positions = suffix_array[is_sampled]
        self._is_sampled = BitVector(is_sampled)
        self._sampled_words = sampled_positions - np.searchsorted(
            np.flatnonzero(symbols == END_OF_TEXT), sampled_positions
        )

    def everything(self, n_intervals: int) -> np.ndarray:
        """Return ``n_intervals`` copies of the full interval, which represents the empty phrase."""
        return np.repeat([[0], [self._size]], n_intervals, axis=1)

    def prepend(self, word_ids: np.ndarray, intervals: np.ndarray) -> np.ndarray:
        """Run one backward search step, returning the interval of each phrase with its word prepended."""
        symbols = word_ids.astype(np.int64) + 1
        return self._first_row[symbols] + self._preceding.rank(symbols, intervals)

    def search(
        self, word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the interval of each phrase ``word_ids[start:start + length]``.

        An id of -1 marks a word that is not in the shard's vocabulary.
        """
        intervals = self.everything(len(starts))
        n_unknown_before = lengths_to_offsets(word_ids < 0)
        intervals[1, n_unknown_before[starts + lengths] > n_unknown_before[starts]] = 0
        for offset in reversed(range(lengths.max(initial=0))):
            active = np.flatnonzero((offset < lengths) & (intervals[0] < intervals[1]))
            intervals[:, active] = self.prepend(
                word_ids[starts[active] + offset], intervals[:, active]
            )
        return intervals

    def locate(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval index and starting word position of every occurrence."""
        counts = intervals[1] - intervals[0]
        rows = concat_ranges(intervals[0], counts)
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        for n_steps in range(SAMPLE_EVERY):
            is_sampled = self._is_sampled.get(rows) == 1
            positions[pending[is_sampled]] = (
                self._sampled_words[self._is_sampled.rank(rows[is_sampled])] + n_steps
            )
            pending = pending[~is_sampled]
            symbols, ranks = self._preceding.symbols_and_ranks(rows[~is_sampled])
            rows = self._first_row[symbols] + ranks
        return lengths_to_parent_indices(counts), positions
