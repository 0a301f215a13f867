"""A generative model of labeling function (LF) votes on toxic and non-toxic texts, following Ratner et al. (2016).

LFs that match the same words are correlated, and treating them as independent would overcount their evidence. So,
given the latent class, each LF depends on one parent, along the tree that maximizes mutual information
(Chow and Liu, 1968). Expectation-maximization learns the tree and its conditional probability tables from the
counts of distinct vote patterns, of which there are at most ``2 ** n_lfs`` regardless of corpus size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from fitmill.llm.common.linear import sigmoid

MAX_EM_STEPS = 500
EM_TOLERANCE = 1e-5
# Smoothing prior: the pseudocount per class and parent vote, and the prior firing rates (non-toxic, toxic).
# With it, an LF that never fired during fitting counts as moderate evidence rather than none.
_PRIOR_PSEUDOCOUNT = 1.0
_PRIOR_RATES = np.array([0.01, 0.2])


@dataclass(frozen=True)
class LabelModel:
    """``rates[c, v, p]`` is the probability that LF ``v`` fires in class ``c`` when its parent's vote is ``p``.

    The first LF is the root, with a placeholder parent -1 that never fires. ``accuracies`` holds each LF's
    estimated fraction of correct votes, and ``correlations`` the pairwise within-class correlations between LFs.
    """

    toxic_share: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, vote_masks: np.ndarray) -> np.ndarray:
        """Return the posterior probability of toxicity for each vote bitmask."""
        votes = _unpack_votes(vote_masks, len(self.parents))
        fire_probs = self.rates[
            :, np.arange(len(self.parents)), _parent_votes(votes, self.parents)
        ]
        non_toxic_loglik, toxic_loglik = np.log(
            np.where(votes, fire_probs, 1 - fire_probs)
        ).sum(axis=2)
        return sigmoid(
            toxic_loglik
            - non_toxic_loglik
            + np.log(self.toxic_share / (1 - self.toxic_share))
        )


def fit_label_model(
    vote_masks: np.ndarray, counts: np.ndarray, labels: np.ndarray, n_lfs: int
) -> LabelModel:
    """Fit the model to distinct vote bitmasks and their counts. ``labels`` is 0 or 1 if labeled, otherwise NaN.

    Unlabeled texts are downweighted so that their total weight does not exceed that of the labeled ones. This
    anchors the latent class to toxicity rather than to another trait of a large corpus, such as shouting.
    Without labels, the fit relies only on agreement between LFs.
    """
    votes = _unpack_votes(vote_masks, n_lfs)
    is_labeled = ~np.isnan(labels)
    n_labeled = counts[is_labeled].sum()
    n_unlabeled = counts[~is_labeled].sum()
    weights = np.where(
        is_labeled,
        counts,
        counts * (n_labeled / n_unlabeled if 0 < n_labeled < n_unlabeled else 1.0),
    )
    posteriors = 1 - 0.98 * 0.6 ** votes.sum(axis=1)
    for _ in range(MAX_EM_STEPS):
        toxic_probs = np.where(is_labeled, labels, posteriors)
        model = _m_step(
            votes, np.stack([weights * (1 - toxic_probs), weights * toxic_probs])
        )
        prev_posteriors = posteriors
        posteriors = model.posterior(vote_masks)
        if np.abs(posteriors - prev_posteriors).max(initial=0) < EM_TOLERANCE:
            break
    return model


def _unpack_votes(vote_masks: np.ndarray, n_lfs: int) -> np.ndarray:
    return vote_masks[:, None] >> np.arange(n_lfs) & 1


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] * (parents >= 0)


def _m_step(votes: np.ndarray, class_weights: np.ndarray) -> LabelModel:
    outcomes = np.stack([1 - votes, votes], axis=2)
    joint_counts = (
        np.einsum("cn,nia,njb->cijab", class_weights, outcomes, outcomes, optimize=True)
        + 1e-9
    )
    totals = joint_counts.sum(axis=(3, 4), keepdims=True)
    expected_counts = (
        joint_counts.sum(axis=4, keepdims=True)
        * joint_counts.sum(axis=3, keepdims=True)
        / totals
    )
    parents = _maximum_spanning_tree(
        (joint_counts * np.log(joint_counts / expected_counts)).sum(axis=(0, 3, 4))
    )

    parent_votes = _parent_votes(votes, parents)
    tables = np.einsum(
        "cn,nvp,nva->cvpa",
        class_weights,
        np.stack([1 - parent_votes, parent_votes], axis=2),
        outcomes,
    )
    rates = (tables[..., 1] + _PRIOR_PSEUDOCOUNT * _PRIOR_RATES[:, None, None]) / (
        tables.sum(axis=3) + _PRIOR_PSEUDOCOUNT
    )
    fire_counts = class_weights @ votes + _PRIOR_PSEUDOCOUNT * _PRIOR_RATES[:, None]
    covariances = (joint_counts - expected_counts)[..., 1, 1].sum(axis=0)
    std_devs = np.sqrt(np.maximum(np.diag(covariances), 1e-9))
    return LabelModel(
        toxic_share=(class_weights[1].sum() + 0.1) / (class_weights.sum() + 1),
        parents=parents,
        rates=rates,
        accuracies=fire_counts[1] / fire_counts.sum(axis=0),
        correlations=covariances / np.outer(std_devs, std_devs),
    )


def _maximum_spanning_tree(mutual_info: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning tree rooted at the first LF (Prim's algorithm)."""
    parents = np.full(len(mutual_info), -1)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, mutual_info, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
