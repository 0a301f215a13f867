"""Vectorized word tokenization, with words represented as UTF-8 byte offsets."""

from __future__ import annotations

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fitmill.llm.common.arrays import (
    binary_array,
    flat_bytes,
    lengths_to_parent_indices,
    concat_ranges,
)


def _byte_class(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


# Lookup tables of word bytes. Both include all non-ASCII bytes, so multi-byte characters are never split.
NON_SPACE = _byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _byte_class(rb"[0-9A-Za-z\x80-\xFF]")


class Words:
    """The words in a slice of texts, indexed sequentially across the whole slice.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at byte ``text_offsets[t]`` and contains
    ``counts[t]`` words, starting at word index ``offsets[t]``. ``lower`` lowercases ASCII letters only.
    """

    def __init__(
        self, texts: pa.Array, word_bytes: bytes = NON_SPACE, lower: bool = False
    ):
        data, self.text_offsets = flat_bytes(texts)
        self.data = data.lower() if lower else data
        is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(is_word_byte > continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def spellings(self) -> pa.LargeBinaryArray:
        """Return the bytes of each word."""
        words_and_separators = binary_array(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def joined(self) -> bytes:
        """Return all words joined by single spaces."""
        word_list = pa.LargeListArray.from_arrays(
            [0, len(self.starts)], self.spellings()
        )
        return pc.binary_join(word_list, pa.scalar(b" ", pa.large_binary()))[0].as_py()

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.spellings().dictionary_encode()

    @property
    def vocabulary(self) -> pa.LargeBinaryArray:
        """The distinct words."""
        return self._encoded.dictionary

    @property
    def ids(self) -> np.ndarray:
        """The index of each word in ``vocabulary``."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return lengths_to_parent_indices(self.counts)

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every sliding window of ``window_size`` words that fits within one text."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - window_size + 1, 0)
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across slices."""
        distinct_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )[self.ids]


def hash_word_spans(
    words: Words, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Return a signed 64-bit hash of each word span ``[start, end)``, in constant time per span.

    Uses a polynomial rolling hash of the word hashes, computed from prefix sums. Different seeds give unrelated hashes.
    """
    base = xxhash.xxh3_64_intdigest(b"base", seed) & ~7 | 5
    n_words = len(words.hashes)
    powers = np.cumprod(np.full(n_words, base, np.uint64))
    inverse_powers = np.cumprod(np.full(n_words, pow(base, -1, 2**64), np.uint64))
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(words.hashes * powers)]
    )
    return (
        (prefix_sums[ends] - prefix_sums[starts])
        * inverse_powers[starts]
        * np.uint64(base)
    ).view(np.int64)
