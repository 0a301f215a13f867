"""Logistic regression fitted on a bounded sample. The model is small enough to send to every task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_NEWTON_STEPS = 30
_INTERCEPT_PENALTY = 0.01


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class LinearModel:
    """A model that predicts log-odds as a weighted sum of features."""

    weights: np.ndarray
    intercept: float = 0.0

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of the feature matrix."""
        return features @ self.weights + self.intercept


def fit_logistic_regression(
    features: np.ndarray,
    targets: np.ndarray,
    penalty: float,
    prior: LinearModel | None = None,
) -> LinearModel:
    """Minimize the log-loss for targets in [0, 1], plus ``penalty / 2`` times the squared L2 distance from ``prior``.

    Regularization keeps the coefficients finite if a class is missing or the classes are separable. Empty input
    returns the prior, which defaults to all zeros. Newton steps are halved until the loss no longer increases.
    """
    prior = prior or LinearModel(np.zeros(features.shape[1]))
    design_matrix = np.column_stack([features, np.ones(len(features))])
    penalties = np.append(np.full(features.shape[1], penalty), _INTERCEPT_PENALTY)
    coefs = prior_coefs = np.append(prior.weights, prior.intercept)

    def compute_loss(candidate: np.ndarray) -> float:
        log_odds = design_matrix @ candidate
        return (
            np.sum(np.logaddexp(0, log_odds) - targets * log_odds)
            + penalties @ (candidate - prior_coefs) ** 2 / 2
        )

    for _ in range(MAX_NEWTON_STEPS):
        probs = sigmoid(design_matrix @ coefs)
        gradient = design_matrix.T @ (probs - targets) + penalties * (
            coefs - prior_coefs
        )
        weighted_design = design_matrix * np.sqrt(probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(penalties), gradient
        )
        if gradient @ step < 1e-6:
            break
        while compute_loss(coefs - step) > compute_loss(coefs):
            step /= 2
        coefs = coefs - step
    return LinearModel(coefs[:-1], float(coefs[-1]))
