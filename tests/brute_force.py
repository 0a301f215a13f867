"""Brute-force reference implementations of the learners and metrics."""

import math
from fractions import Fraction

import numpy as np


def exhaustive_tree(rows, max_depth, min_rows, node_id=1):
    """Fit a tree to (*features, label) rows by exhaustive search, using exact arithmetic.

    Return the nodes as (id, feature index, threshold, row count, mean) tuples.
    """

    def squared_error(subset):
        labels = [Fraction(str(row[-1])) for row in subset]
        return sum(label * label for label in labels) - sum(labels) ** 2 / len(labels)

    candidates = []
    if max_depth and squared_error(rows):
        for feature in range(len(rows[0]) - 1):
            values = sorted({row[feature] for row in rows})
            for threshold in (
                (low + high) / 2 for low, high in zip(values, values[1:])
            ):
                left = [row for row in rows if row[feature] <= threshold]
                right = [row for row in rows if row[feature] > threshold]
                if min(len(left), len(right)) >= min_rows:
                    candidates.append(
                        (
                            squared_error(left) + squared_error(right),
                            feature,
                            threshold,
                            left,
                            right,
                        )
                    )
    mean = sum(row[-1] for row in rows) / len(rows)
    if not candidates:
        return [(node_id, None, None, len(rows), mean)]
    _, feature, threshold, left, right = min(candidates)
    return [
        (node_id, feature, threshold, len(rows), mean),
        *exhaustive_tree(left, max_depth - 1, min_rows, 2 * node_id),
        *exhaustive_tree(right, max_depth - 1, min_rows, 2 * node_id + 1),
    ]


def predict_with_exact_tree(x, y, x_test, max_depth=5, min_rows=5):
    """Fit a tree to ``x`` and ``y`` by evaluating every split, and return its predictions for ``x_test``."""
    best_score, best_split = -math.inf, None
    if max_depth and np.ptp(y):
        n_left = np.arange(1, len(y))
        for feature in range(x.shape[1]):
            order = np.argsort(x[:, feature])
            values = x[order, feature]
            left_sums = np.cumsum(y[order])[:-1]
            scores = left_sums**2 / n_left + (y.sum() - left_sums) ** 2 / (
                len(y) - n_left
            )
            scores[
                (values[:-1] == values[1:])
                | (np.minimum(n_left, len(y) - n_left) < min_rows)
            ] = -math.inf
            if scores.max() > best_score:
                best_score = scores.max()
                best_split = (feature, values[scores.argmax() :][:2].mean())
    predictions = np.full(len(x_test), y.mean())
    if best_split:
        feature, threshold = best_split
        for is_left in (True, False):
            train_mask = (x[:, feature] <= threshold) == is_left
            test_mask = (x_test[:, feature] <= threshold) == is_left
            predictions[test_mask] = predict_with_exact_tree(
                x[train_mask], y[train_mask], x_test[test_mask], max_depth - 1, min_rows
            )
    return predictions


def find_leaf(tree, row):
    """Traverse the tree from the root and return the leaf for a row."""
    node = tree.nodes[1]
    while node.feature:
        node = tree.nodes[2 * node.node_id + (row[node.feature] > node.threshold)]
    return node


def sigmoid(margins):
    return 1 / (1 + np.exp(-np.clip(margins, -500, 500)))


def log_loss(margins, labels):
    return np.mean(np.logaddexp(0, margins) - labels * margins)


def compute_gradient_descent_path(x, y, learning_rate=1e-4, n_steps=100):
    """Return the initial weights and the weights after each gradient descent step."""
    path = [np.zeros(x.shape[1])]
    for _ in range(n_steps):
        path.append(
            path[-1] - learning_rate * x.T @ (sigmoid(x @ path[-1]) - y) / len(y)
        )
    return np.array(path)


def compute_min_log_loss(x, y, fit_intercept):
    """Return the minimum mean log-loss of a linear model, found with the damped Newton method."""
    x = np.column_stack([x, np.ones(len(x))]) if fit_intercept else x
    x = x / np.maximum(np.abs(x).max(axis=0), 1e-300)
    weights = np.zeros(x.shape[1])
    for _ in range(100):
        p = sigmoid(x @ weights)
        step = np.linalg.lstsq((x.T * (p * (1 - p))) @ x, x.T @ (p - y), rcond=None)[0]
        weights = min(
            (weights - step / 2**halvings for halvings in range(12)),
            key=lambda w: log_loss(x @ w, y),
        )
    return log_loss(x @ weights, y)


def compute_pairwise_auc(scores, labels):
    """Return the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return np.mean((np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1) / 2)


def is_within_binomial_tolerance(count, n_trials, probability):
    """Return whether a count is within five binomial standard deviations of its expected value."""
    return abs(count - n_trials * probability) <= 5 * math.sqrt(
        n_trials * probability * (1 - probability)
    )
