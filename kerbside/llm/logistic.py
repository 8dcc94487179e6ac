"""In-memory logistic regression for a bounded sample with few features."""

from typing import NamedTuple

import numpy as np

MAX_ITERATIONS = 50


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


class LogisticModel(NamedTuple):
    """A logistic regression model with one weight per feature and an intercept."""

    weights: np.ndarray
    intercept: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each row."""
        return features @ self.weights + self.intercept

    def loss(self, features: np.ndarray, labels: np.ndarray) -> float:
        """Return the negative log likelihood of the labels."""
        return float(np.logaddexp(0, (1 - 2 * labels) * self.log_odds(features)).sum())


def base_log_odds(labels: np.ndarray) -> float:
    """Return the prior log odds of the positive class, smoothed so that the result is always finite."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float = 1.0
) -> LogisticModel:
    """Fit by Newton's method with an L2 `penalty` on standardized features.

    Falls back to an intercept-only model if either class is missing.
    """
    if len(set(labels.tolist())) < 2:
        return LogisticModel(np.zeros(features.shape[1]), base_log_odds(labels))
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.01)
    design_matrix = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
    l2_penalties = np.append(np.full(len(mean), penalty), 1e-6)
    weights = np.zeros(len(l2_penalties))
    for _ in range(MAX_ITERATIONS):
        probabilities = sigmoid(design_matrix @ weights)
        hessian = design_matrix.T * (
            probabilities * (1 - probabilities)
        ) @ design_matrix + np.diag(l2_penalties)
        step = np.linalg.solve(
            hessian, design_matrix.T @ (labels - probabilities) - l2_penalties * weights
        )
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return LogisticModel(
        weights[:-1] / scale, float(weights[-1] - weights[:-1] @ (mean / scale))
    )
