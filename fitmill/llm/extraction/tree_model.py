"""A conditional random field over a page's DOM tree, with exact inference by sum-product message passing.

Each node has one of three states: *frame* (page structure), *content*, or *clutter* (boilerplate).
A node's features determine its unary potential, and a pairwise potential couples its state to its parent's.
This lets the model keep a two-word paragraph inside the article and drop a long comment below it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from fitmill.llm.extraction.cues import PageFeatures
from fitmill.llm.extraction.dom import Page

FRAME, CONTENT, CLUTTER = range(3)

# Feature weights before training, as feature name -> (state, weight).
_PRIOR_WEIGHTS = {
    "page": (FRAME, 3.0),
    "around_landmark": (FRAME, 4.0),
    "landmark": (CONTENT, 8.0),
    "densest": (CONTENT, 4.0),
    "content_name": (CONTENT, 1.0),
    "clutter": (CLUTTER, 8.0),
    "text": (CONTENT, -0.5),
    "log_length": (CONTENT, 0.5),
    "link_share": (CONTENT, -3.0),
    "ends_sentence": (CONTENT, 0.3),
    "copyright": (CONTENT, -2.0),
    "in_text_block": (CONTENT, 0.7),
    "headline": (CONTENT, 3.0),
    "repeats_title": (CONTENT, 3.5),
    "in_densest": (CONTENT, 1.0),
    "in_landmark": (CONTENT, 3.0),
    "beside_landmark": (CONTENT, -3.0),
    "in_clutter": (CLUTTER, 4.0),
}
# Transition probabilities from parent state (row) to child state (column): for elements, then for text nodes.
_PRIOR_TRANSITIONS = [
    [[0.8, 0.1, 0.1], [0.001, 0.979, 0.02], [0.001, 0.001, 0.998]],
    [[0.8, 0.1, 0.1], [0.002, 0.996, 0.002], [0.001, 0.001, 0.998]],
]
# Number of feature hashing buckets for tags and class names, which have no prior weights.
NAME_BUCKETS = 1024

TRAINING_STEPS = 40
LEARNING_RATE = 0.4
# L2 regularization towards the prior. It applies per page, so that many pages with one site's template
# cannot override the weights that other sites need.
PRIOR_STRENGTH = 0.01

_FEATURE_INDICES = {name: index for index, name in enumerate(_PRIOR_WEIGHTS)}
_N_FEATURES = len(_FEATURE_INDICES) + NAME_BUCKETS
_MASKED_LOG_POTENTIAL = -1e4


class Forest:
    """A batch of DOM trees with consecutively indexed nodes and a sparse feature matrix."""

    def __init__(self, pages: Iterable[tuple[Page, PageFeatures]]):
        parents, depths, is_text, entries = [], [], [], []
        for page, page_features in pages:
            offset = len(parents)
            for index, node in enumerate(page.nodes):
                parents.append(offset + node.parent)
                depths.append(depths[offset + node.parent] + 1 if index else 0)
                is_text.append(bool(node.text))
                entries += [
                    (offset + index, _feature_index(name), value)
                    for name, value in page_features.features(index)
                    if value
                ]
        self.parents = np.array(parents, int)
        self.is_text = np.array(is_text, bool)
        self.levels = np.split(
            np.argsort(depths), np.cumsum(np.bincount(np.array(depths, int)))[:-1]
        )
        nodes, features, self.values = np.array(entries, float).reshape(-1, 3).T
        self.nodes = nodes.astype(int)
        self.features = features.astype(int)


@dataclass(frozen=True)
class ContentModel:
    """CRF log-potentials: ``weights[feature, state]`` and ``transitions[child is text, parent state, child state]``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def prior(cls) -> ContentModel:
        """Return an untrained model initialized with the prior weights and transitions."""
        weights = np.zeros((_N_FEATURES, 3))
        for name, (state, weight) in _PRIOR_WEIGHTS.items():
            weights[_FEATURE_INDICES[name], state] = weight
        return cls(weights, np.log(_PRIOR_TRANSITIONS))

    def node_potentials(self, forest: Forest) -> np.ndarray:
        """Return the unary log-potential for each node and state."""
        terms = (
            self.weights[forest.features, state] * forest.values for state in range(3)
        )
        return np.column_stack(
            [np.bincount(forest.nodes, term, len(forest.parents)) for term in terms]
        )

    def content_marginals(self, forest: Forest) -> np.ndarray:
        """Return the marginal probability that each node is content, conditioned on its whole page."""
        return sum_product(forest, self.node_potentials(forest), self.transitions)[0][
            :, CONTENT
        ]


def sum_product(
    forest: Forest, potentials: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute node marginals and expected transition counts, vectorized over the nodes at each depth.

    In the upward pass, each node marginalizes out its own state and sends its parent the log-potential of its
    subtree for each parent state. In the downward pass, it combines the parent's marginals with its own
    distribution conditioned on the parent state.
    """
    beliefs = potentials.astype(float)
    node_types = forest.is_text.astype(int)
    conditionals = np.zeros((len(beliefs), 3, 3))
    roots, *child_levels = forest.levels
    for nodes in reversed(child_levels):
        conditionals[nodes], message = _softmax_with_logsumexp(
            transitions[node_types[nodes]] + beliefs[nodes, None, :]
        )
        np.add.at(beliefs, forest.parents[nodes], message)
    marginals = np.zeros_like(beliefs)
    joint = conditionals
    marginals[roots], _ = _softmax_with_logsumexp(beliefs[roots])
    for nodes in child_levels:
        joint[nodes] *= marginals[forest.parents[nodes], :, None]
        marginals[nodes] = joint[nodes].sum(axis=1)
    return marginals, np.stack(
        [joint[~forest.is_text].sum(axis=0), joint[forest.is_text].sum(axis=0)]
    )


def train(forest: Forest, is_content: np.ndarray) -> ContentModel:
    """Maximize the likelihood of the text node labels with AdaGrad, treating element states as latent.

    The gradient is the expected feature counts with the labels clamped, minus the unclamped expected counts.
    """
    prior = ContentModel.prior()
    n_pages = len(forest.levels[0])
    contradicts_label = forest.is_text[:, None] & (
        is_content[:, None] != (np.arange(3) == CONTENT)
    )
    model = ContentModel.prior()
    weight_sq_grads = np.full_like(prior.weights, 1e-3)
    transition_sq_grads = np.full_like(prior.transitions, 1e-3)
    for _ in range(TRAINING_STEPS if n_pages else 0):
        potentials = model.node_potentials(forest)
        free_marginals, free_counts = sum_product(forest, potentials, model.transitions)
        clamped_marginals, clamped_counts = sum_product(
            forest,
            potentials + _MASKED_LOG_POTENTIAL * contradicts_label,
            model.transitions,
        )
        gradient_terms = (clamped_marginals - free_marginals)[
            forest.nodes
        ].T * forest.values
        weight_gradient = np.column_stack(
            [
                np.bincount(forest.features, terms, _N_FEATURES)
                for terms in gradient_terms
            ]
        )
        _adagrad_step(
            model.weights, prior.weights, weight_gradient / n_pages, weight_sq_grads
        )
        _adagrad_step(
            model.transitions,
            prior.transitions,
            (clamped_counts - free_counts) / n_pages,
            transition_sq_grads,
        )
    return model


def _adagrad_step(
    parameters: np.ndarray,
    prior: np.ndarray,
    gradient: np.ndarray,
    sum_sq_grads: np.ndarray,
) -> None:
    gradient = gradient - PRIOR_STRENGTH * (parameters - prior)
    sum_sq_grads += gradient**2
    parameters += LEARNING_RATE * gradient / np.sqrt(sum_sq_grads)


def _softmax_with_logsumexp(log_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax and log-sum-exp along the last axis."""
    max_log_weight = log_weights.max(axis=-1, keepdims=True)
    weights = np.exp(log_weights - max_log_weight)
    total = weights.sum(axis=-1, keepdims=True)
    return weights / total, (max_log_weight + np.log(total))[..., 0]


@lru_cache(maxsize=2**16)
def _feature_index(name: str) -> int:
    if name in _FEATURE_INDICES:
        return _FEATURE_INDICES[name]
    return len(_FEATURE_INDICES) + zlib.crc32(name.encode()) % NAME_BUCKETS
