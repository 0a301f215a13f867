"""A hierarchical index for Hamming search, based on Tang et al., "Efficient Processing of Hamming-Distance-Based
Similarity-Search Queries Over MapReduce" (2015)."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FAN_OUT = 4
# A search frontier with more branches than this is split in half, and the halves are processed one at a time.
MAX_BRANCHES = 2**15


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return each 64-bit code's rank in the reflected Gray code sequence, where adjacent codes differ by one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ codes >> np.uint64(shift)
    return codes


class _Level(NamedTuple):
    """Node ``i`` covers ``span`` fingerprints starting at ``i * span``, which match ``patterns[i]`` on ``masks[i]``."""

    span: int
    masks: np.ndarray
    patterns: np.ndarray


class GrayIndex:
    """A tree over Gray-ordered fingerprints. Each bit is stored once, in the highest node whose members all share it.

    The masks along a root-to-leaf path therefore partition the 64 bits, and a query's partial
    distances along that path sum to its Hamming distance from the leaf.
    """

    def __init__(self, fingerprints: np.ndarray):
        self._order = np.argsort(gray_rank(fingerprints))
        self._sorted = and_bits = or_bits = fingerprints[self._order]
        self._levels = [_Level(1, ~np.zeros_like(and_bits), and_bits)]
        while len(and_bits) > 1:
            starts = np.arange(0, len(and_bits), FAN_OUT)
            and_bits = np.bitwise_and.reduceat(and_bits, starts)
            or_bits = np.bitwise_or.reduceat(or_bits, starts)
            shared_masks = ~(and_bits ^ or_bits)
            children = self._levels[0]
            children.masks[:] &= ~np.repeat(shared_masks, FAN_OUT)[
                : len(children.masks)
            ]
            self._levels.insert(
                0, _Level(children.span * FAN_OUT, shared_masks, and_bits)
            )

    def links(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs for all fingerprints within ``max_distance`` bits. Each pair appears once."""
        size = len(self._sorted)
        stack = [
            (0, np.arange(size), np.zeros(size, np.int64), np.zeros(size, np.uint8))
        ]
        while stack:
            depth, *branches = stack.pop()
            if len(branches[0]) > MAX_BRANCHES:
                stack += [
                    (depth, *half)
                    for half in zip(*(np.array_split(part, 2) for part in branches))
                ]
                continue
            queries, nodes, distances = self._prune(
                self._levels[depth], *branches, max_distance
            )
            if depth + 1 == len(self._levels):
                yield self._order[queries], self._order[nodes]
            else:
                children = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                stack.append(
                    (
                        depth + 1,
                        np.repeat(queries, FAN_OUT),
                        children,
                        np.repeat(distances, FAN_OUT),
                    )
                )

    def _prune(
        self,
        level: _Level,
        queries: np.ndarray,
        nodes: np.ndarray,
        distances: np.ndarray,
        max_distance: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Add each node's partial distance, and keep nodes within ``max_distance`` that start before their query."""
        masks = level.masks.take(nodes, mode="clip")
        patterns = level.patterns.take(nodes, mode="clip")
        distances = distances + np.bitwise_count(
            (self._sorted[queries] ^ patterns) & masks
        )
        candidates = np.flatnonzero(
            (distances <= max_distance) & (nodes * level.span < queries)
        )
        return queries[candidates], nodes[candidates], distances[candidates]
