"""Probability calibration for raw scores."""

from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 100
_L2_PENALTY = 1e-3


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * logits))


class Calibration(NamedTuple):
    """A logistic curve that maps scores to probabilities."""

    slope: float
    intercept: float

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)


def fit_calibration(scores: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit Platt scaling on the scores of held-out examples.

    Smoothed targets keep the parameters finite when the scores separate the classes perfectly.
    """
    n_positive = labels.sum()
    n_negative = len(labels) - n_positive
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([scores, np.ones(len(scores))])

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + _L2_PENALTY / 2 * weights @ weights

    weights = np.zeros(2)
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(inputs @ weights)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + _L2_PENALTY * np.eye(2)
        step = np.linalg.solve(
            hessian, inputs.T @ (probs - targets) + _L2_PENALTY * weights
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return Calibration(*weights.tolist())
