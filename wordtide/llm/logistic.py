"""In-memory logistic regression on bounded-size arrays, used for ranking and calibration."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


def fit_logistic_regression(
    features: np.ndarray,
    targets: np.ndarray,
    l2_penalty: float,
    counts: np.ndarray | None = None,
) -> np.ndarray:
    """Return the weights that minimize the L2-regularized mean logistic loss, using the damped Newton method."""
    sample_weights = (
        np.full(len(features), 1 / len(features))
        if counts is None
        else counts / counts.sum()
    )

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            sample_weights @ (np.logaddexp(0, logits) - targets * logits)
            + l2_penalty * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probs = sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (probs - targets)) + l2_penalty * weights
        )
        hessian = (
            features.T * (sample_weights * probs * (1 - probs))
        ) @ features + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights) + 1e-12:
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights
