"""Suffix array construction for a shard's texts, used to build its FM-index."""

from __future__ import annotations

import numpy as np

from fitmill.llm.common.arrays import run_starts
from fitmill.llm.common.words import Words

END_OF_TEXT = 0


class Suffixes:
    """The concatenated texts (``symbols``) and their suffix array (``order``).

    A word's symbol is its id plus one. Each text ends with an ``END_OF_TEXT`` sentinel, where comparisons stop.
    """

    def __init__(self, words: Words):
        self.alphabet_size = len(words.vocabulary) + 1
        self.symbols = np.insert(words.ids + 1, words.offsets[1:], END_OF_TEXT)
        self.order = self._sort()

    def _sort(self) -> np.ndarray:
        """Build the suffix array by prefix doubling. Each pass sorts only the suffixes that are still tied."""
        size = len(self.symbols)
        text_ends = np.flatnonzero(self.symbols == END_OF_TEXT)
        rank = np.append(self.symbols + len(text_ends), 0).astype(np.int64)
        rank[text_ends] = np.arange(len(text_ends))
        suffix_array = np.arange(size)
        tied_rows = np.arange(size)
        prefix_length = 1
        while len(tied_rows):
            suffixes = suffix_array[tied_rows]
            sort_keys = rank[suffixes] << 32 | rank[suffixes + prefix_length]
            sort_order = np.argsort(sort_keys)
            suffix_array[tied_rows] = suffixes = suffixes[sort_order]
            is_group_start = run_starts(sort_keys[sort_order])
            rank[suffixes] = np.maximum.accumulate(tied_rows * is_group_start)
            tied_rows = tied_rows.compress(
                ~(is_group_start & np.roll(is_group_start, -1))
            )
            prefix_length *= 2
        return suffix_array

    def common_prefixes(self) -> np.ndarray:
        """Return the longest common prefix (LCP) length, in words, of each suffix in ``order`` and its predecessor.

        The cost is proportional to the sum of the LCP values.
        """
        lcp = np.zeros(len(self.order), np.int32)
        rows = np.arange(1, len(self.order))
        left = self.order[:-1]
        right = self.order[1:]
        prefix_length = 0
        while len(rows):
            symbols = self.symbols[prefix_length:].take(left)
            matching = np.flatnonzero(
                (symbols == self.symbols[prefix_length:].take(right))
                & (symbols != END_OF_TEXT)
            )
            rows = rows[matching]
            left = left[matching]
            right = right[matching]
            prefix_length = prefix_length + 1
            lcp[rows] = prefix_length
        return lcp
