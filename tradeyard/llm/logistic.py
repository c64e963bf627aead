"""Logistic regression on a bounded sample."""

from __future__ import annotations

import numpy as np

_MAX_NEWTON_STEPS = 50
_GRADIENT_STEPS = 1000


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L2-regularized weights with Newton's method. Empty input gives all-zero weights."""

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        log_loss = np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
        return log_loss + penalty * (weights @ weights) / 2

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (labels - probs) - penalty * weights
        hessian = (features.T * (probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
        current_loss = loss(weights)
        while loss(weights + step) > current_loss:
            step /= 2
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_nonnegative_logistic(
    coo_features: tuple[np.ndarray, np.ndarray, np.ndarray],
    labels: np.ndarray,
    prior: np.ndarray,
    *,
    ridge: float,
    lasso: float,
) -> tuple[float, np.ndarray]:
    """Fit a bias and non-negative weights with accelerated projected gradient descent.

    Args:
        coo_features: the rows, columns and positive values of a sparse (COO) feature matrix.
        prior: the weights that the ridge penalty shrinks toward. The lasso penalty applies only
            where the prior is zero.
    """
    rows, columns, values = coo_features
    sample_indices = np.arange(len(labels))
    bias_index = len(prior)
    rows, values = np.append(rows, sample_indices), np.append(
        values, np.ones(len(labels))
    )
    columns = np.append(columns, np.full(len(labels), bias_index))
    prior_mean = np.append(prior, 0.0)
    lower_bounds = np.append(np.zeros(bias_index), -np.inf)
    l1_penalty = np.append(lasso * (prior == 0), 0.0)

    def transpose_dot(vector: np.ndarray) -> np.ndarray:
        return np.bincount(columns, values * vector[rows], len(prior_mean))

    # This diagonal bounds the Hessian from above, so a step scaled by its inverse never overshoots.
    hessian_bound = transpose_dot(np.bincount(rows, values)) / 4 + ridge
    weights = lookahead = prior_mean
    for step in range(_GRADIENT_STEPS):
        errors = sigmoid(np.bincount(rows, values * lookahead[columns])) - labels
        gradient = transpose_dot(errors) + ridge * (lookahead - prior_mean) + l1_penalty
        new_weights = np.maximum(lookahead - gradient / hessian_bound, lower_bounds)
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return float(weights[bias_index]), weights[:bias_index]
