"""Small linear models, fitted by gradient descent on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def descend(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray,
            steps: int = 400, rate: float = 0.05) -> np.ndarray:
    """Minimise a function by its gradient, with Adam's step sizes, which shrink to zero."""
    at, mean, square = start.astype(float), np.zeros(len(start)), np.zeros(len(start))
    for step in range(1, steps + 1):
        slope = gradient(at)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope ** 2
        at = at - (rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9 ** step))
                   / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8))
    return at


class Scaled:
    """Columns with mean 0 and deviation 1, and how to undo that in a model's weights."""

    def __init__(self, rows: np.ndarray):
        self.mean = rows.mean(0, dtype=np.float64)
        self.rows = np.ones((len(rows), rows.shape[1] + 1), np.float32)  # the only copy of the rows
        centred = self.rows[:, :-1]
        np.subtract(rows, self.mean, out=centred, casting="same_kind")
        deviation = np.sqrt(np.einsum("ij,ij->j", centred, centred, dtype=np.float64) / max(1, len(rows)))
        self.factor = np.where(deviation > 1e-9, 1 / np.maximum(deviation, 1e-9), 0)
        centred *= self.factor.astype(np.float32)

    def weights(self, fitted: np.ndarray) -> tuple[np.ndarray, float]:
        """Weights and intercept for rows that are not scaled."""
        weights = fitted[:-1] * self.factor
        return weights, float(fitted[-1] - weights @ self.mean)


def logistic_regression(rows: np.ndarray, target: np.ndarray, penalty: float = 1e-3,
                        steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and intercept of the log-odds of target 1."""
    scaled = Scaled(rows)
    x = scaled.rows

    def gradient(w: np.ndarray) -> np.ndarray:
        error = sigmoid(x @ w.astype(np.float32)) - target
        return (error.astype(np.float32) @ x) / len(x) + penalty * np.append(w[:-1], 0)

    share = np.clip(target.mean(), 1e-3, 1 - 1e-3)
    start = np.append(np.zeros(rows.shape[1]), np.log(share / (1 - share)))
    return scaled.weights(descend(gradient, start, steps))
