"""Find the best path through a chain of transfer matrices in the max-plus (tropical) semiring."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def max_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the maximum weight from each entry state of ``left`` to each exit state of ``right``. Associative."""
    return (left[:, :, None] + right[None]).max(axis=1)


def find_best_path(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the state at each of the ``len(matrices) + 1`` boundaries on the maximum-weight path.

    The up-sweep multiplies adjacent matrices pairwise until one is left. The down-sweep derives each pair's
    middle state from the states at its two ends. Pairs on the same level are independent.
    """
    if len(matrices) == 1:
        return [
            int(state)
            for state in np.unravel_index(matrices[0].argmax(), matrices[0].shape)
        ]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    outer_states = find_best_path(
        [
            *(max_plus_product(left, right) for left, right in pairs),
            *matrices[2 * len(pairs) :],
        ]
    )
    states = []
    for (left, right), entry_state, exit_state in zip(
        pairs, outer_states, outer_states[1:]
    ):
        states += [
            entry_state,
            int((left[entry_state] + right[:, exit_state]).argmax()),
        ]
    return states + outer_states[len(pairs) :]
