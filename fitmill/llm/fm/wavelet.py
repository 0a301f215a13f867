"""A wavelet tree: a compact representation of an integer sequence that supports rank queries.

All queries are vectorized over their input arrays.
"""

from __future__ import annotations

import numpy as np

_BITS_BELOW = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class BitVector:
    """A packed bit vector that stores the cumulative count of set bits before each 64-bit block."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self._blocks = packed.view("<u8")
        popcounts = np.bitwise_count(self._blocks)
        self._ones_before = np.cumsum(popcounts, dtype=np.int32) - popcounts
        self.n_zeros = len(bits) - int(popcounts.sum())

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position as 0 or 1."""
        return self._blocks.view(np.int64).take(positions >> 6) >> (positions & 63) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block_indices = positions >> 6
        lower_bits = self._blocks.take(block_indices) & _BITS_BELOW.take(positions & 63)
        return self._ones_before.take(block_indices) + np.bitwise_count(lower_bits)

    def follow(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map each position into the zeros or ones, as selected by ``bits``, of a stable partition with zeros first."""
        rank1 = self.rank(positions)
        rank0 = positions - rank1
        return rank0 + bits * (rank1 + self.n_zeros - rank0)


class WaveletTree:
    """One bit vector per level, in the pointerless layout of Claude and Navarro ("The Wavelet Matrix", 2012)."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels: list[tuple[int, BitVector]] = []
        symbols = symbols.astype(np.int32)
        for shift in reversed(range(max(alphabet_size - 1, 1).bit_length())):
            bits = symbols & (1 << shift) != 0
            self._levels.append((shift, BitVector(bits)))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        leaf_offsets = np.flatnonzero(np.diff(symbols, prepend=-1))
        self._leaf_starts = np.full(alphabet_size, len(symbols), np.int32)
        self._leaf_starts[symbols[leaf_offsets]] = leaf_offsets

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. ``symbols`` broadcasts over rows of ``positions``."""
        for shift, level in self._levels:
            positions = level.follow(positions, symbols >> shift & 1)
        return np.maximum(positions - self._leaf_starts[symbols], 0)

    def symbols_and_ranks(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros_like(positions)
        for shift, level in self._levels:
            bits = level.get(positions)
            symbols |= bits << shift
            positions = level.follow(positions, bits)
        return symbols, positions - self._leaf_starts[symbols]

    def minimum(self, bounds: np.ndarray) -> np.ndarray:
        """Return the minimum symbol in each non-empty range ``[bounds[0], bounds[1])``."""
        min_symbols = np.zeros(bounds.shape[1], np.int64)
        for shift, level in self._levels:
            rank1 = level.rank(bounds)
            rank0 = bounds - rank1
            bits = (rank0[0] == rank0[1]).astype(np.int64)
            min_symbols |= bits << shift
            bounds = rank0 + bits * (rank1 + level.n_zeros - rank0)
        return min_symbols
