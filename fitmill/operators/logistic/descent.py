"""Full-batch gradient descent on the log-loss, from zero weights, with no intercept, regularization or scaling.

A sequential implementation scans the table once per step. Here, one pass evaluates the gradient at
a *forecast* of the weights for every remaining step, using a single matrix product per block of
rows. The steps are then replayed, using the curvature to correct each gradient for the difference
between the forecast and replayed weights, and the result becomes the next forecast. A step is final
once its gradient has been evaluated at its actual starting weights, to within ``TOLERANCE``. Each
pass finalizes at least one more step, and all steps usually converge in about ten passes, shared
across all learning rates. The approach is based on parallel-in-time integration (Lions, Maday and
Turinici, 2001).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from fitmill.functions.numeric import MARGIN_LIMIT
from fitmill.operators.logistic.blocks import ExampleBlocks, dense_blocks
from fitmill.operators.logistic.model import LogisticFit, LogisticModel
from fitmill.runtime import create_local_dataframe

DEFAULT_RATE = 1e-4
DEFAULT_STEPS = 100

# Relative tolerance for treating the forecast and actual weights as equal.
TOLERANCE = 1e-13
MAX_STEPS_AHEAD = 128


def fit_gradient_descent(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    learning_rate: float = DEFAULT_RATE,
    steps: int = DEFAULT_STEPS,
) -> LogisticFit:
    """Fit a model with exactly ``steps`` steps. The weights stay zero if no row has all finite values."""
    with dense_blocks(df, features, label) as blocks:
        (trajectory,) = run_gradient_descent(blocks, [learning_rate], steps)
    return LogisticFit(
        LogisticModel(dict(zip(features, trajectory[-1].tolist()))), blocks.n_rows
    )


def learning_curves(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    rates: Sequence[float],
    steps: int = DEFAULT_STEPS,
    every: int = 10,
) -> DataFrame:
    """Return log_loss and train_accuracy for each learning rate at steps_done = 0, ``every``, ... ``steps``."""
    eval_steps = [
        (rate, steps_done)
        for rate in rates
        for steps_done in range(0, steps + 1, every)
    ]
    with dense_blocks(df, features, label) as blocks:
        points = np.concatenate(
            [
                trajectory[::every]
                for trajectory in run_gradient_descent(blocks, rates, steps)
            ]
        )
        metrics = _loss_and_accuracy(blocks, points).T.tolist() if blocks.n_rows else []
    return create_local_dataframe(
        df.sparkSession,
        (
            (*eval_step, *step_metrics)
            for eval_step, step_metrics in zip(eval_steps, metrics)
        ),
        "rate double, steps_done int, log_loss double, train_accuracy double",
    )


def run_gradient_descent(
    blocks: ExampleBlocks, rates: Sequence[float], steps: int
) -> list[np.ndarray]:
    """Return one matrix per learning rate, whose rows are the weights after 0, 1, ... ``steps`` steps."""
    trajectories = [_WeightTrajectory(rate, steps, blocks.n_features) for rate in rates]
    while blocks.n_rows and (
        pending := [
            trajectory for trajectory in trajectories if trajectory.n_final < steps
        ]
    ):
        forecasts = [trajectory.forecast() for trajectory in pending]
        all_derivatives = _slopes(blocks, np.concatenate(forecasts))
        offsets = np.cumsum([len(forecast) for forecast in forecasts])
        for trajectory, forecast, derivatives in zip(
            pending, forecasts, np.split(all_derivatives, offsets, axis=1)
        ):
            trajectory.replay(forecast, *derivatives)
    return [trajectory.weights for trajectory in trajectories]


class _WeightTrajectory:
    """Per-step weights for one learning rate. They are final up to step ``n_final`` and forecasts after that."""

    def __init__(self, learning_rate: float, steps: int, n_features: int) -> None:
        self.rate = learning_rate
        self.weights = np.zeros((steps + 1, n_features))
        self.n_final = 0

    def forecast(self) -> np.ndarray:
        """Return the weights to evaluate in the next pass. On the first pass, only the initial weights are known."""
        steps_ahead = MAX_STEPS_AHEAD if self.n_final else 1
        return self.weights[:-1][self.n_final : self.n_final + steps_ahead].copy()

    def replay(
        self, forecast: np.ndarray, gradients: np.ndarray, curvatures: np.ndarray
    ) -> None:
        """Recompute all non-final steps using the derivatives evaluated at the forecast weights."""
        # Cap at 2: a larger factor would amplify the forecast error at each step instead of damping it.
        correction = np.minimum(self.rate * curvatures, 2.0)
        start = self.n_final
        for step in range(start, len(self.weights) - 1):
            index = min(step - start, len(forecast) - 1)
            weights = self.weights[step]
            error = weights - forecast[index]
            self.weights[step + 1] = (
                weights - self.rate * gradients[index] - correction[index] * error
            )
            if step == self.n_final and (
                step == start
                or np.abs(error).max() <= TOLERANCE * np.abs(weights).max()
            ):
                self.n_final += 1


def _slopes(blocks: ExampleBlocks, points: np.ndarray) -> np.ndarray:
    """Compute the gradient and Hessian diagonal of the mean log-loss at each weight vector in ``points``."""

    def sum_derivatives(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        probability = 1 / (
            1 + np.exp(-np.clip(points @ x.T, -MARGIN_LIMIT, MARGIN_LIMIT))
        )
        return np.stack(
            [(probability - y) @ x, (probability * (1 - probability)) @ (x * x)]
        )

    return blocks.mean(sum_derivatives, (2, *points.shape))


def _loss_and_accuracy(blocks: ExampleBlocks, points: np.ndarray) -> np.ndarray:
    """Compute the mean log-loss and the accuracy (threshold 0.5) at each weight vector in ``points``."""

    def sum_metrics(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        margin = np.clip(points @ x.T, -MARGIN_LIMIT, MARGIN_LIMIT)
        is_correct = (1 / (1 + np.exp(-margin)) >= 0.5) == y
        return np.stack([np.logaddexp(0, margin) - y * margin, is_correct]).sum(axis=2)

    return blocks.mean(sum_metrics, (2, len(points)))
