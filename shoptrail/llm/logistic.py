"""Logistic regression on a bounded sample."""

from __future__ import annotations

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def minimise_logistic_loss(
    signed_features: np.ndarray, penalty: float, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Return the coefficients that minimise the L2-regularised logistic loss.

    The margins are ``signed_features @ coefficients``, so each row must include its label's sign.
    Uses Newton's method with backtracking line search to stay stable on nearly separable data.
    """

    def loss(candidate: np.ndarray) -> float:
        log_loss = np.sum(weights * np.logaddexp(0, -signed_features @ candidate))
        return log_loss + penalty * candidate @ candidate / 2

    coefficients = np.zeros(signed_features.shape[1])
    for _ in range(100):
        error_probs = sigmoid(-signed_features @ coefficients)
        gradient = penalty * coefficients - (weights * error_probs) @ signed_features
        hessian = (
            signed_features.T * (weights * error_probs * (1 - error_probs))
        ) @ signed_features
        step = np.linalg.solve(hessian + penalty * np.eye(len(gradient)), gradient)
        if gradient @ step < 1e-9:
            break
        current_loss = loss(coefficients)
        while loss(coefficients - step) > current_loss:
            step /= 2
        coefficients -= step
    return coefficients
