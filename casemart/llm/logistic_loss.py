"""Logistic regression on the small, bounded-size tables that the classifiers reduce their training data to."""

import numpy as np

_TOLERANCE = 1e-9


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray | float,
    counts: np.ndarray | float = 1.0,
    penalty: float = 1.0,
    prior: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Return the weights that minimise the logistic loss plus the L2 term ``penalty / 2 * ||weights - prior||^2``.

    ``targets`` may be probabilities, and ``counts`` gives each row's sample weight. Uses Newton's method with a
    backtracking line search; the loss is strictly convex, so this converges to the global minimum.
    """

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = np.sum(counts * (np.logaddexp(0, logits) - targets * logits))
        return log_loss + penalty / 2 * np.sum((weights - prior) ** 2)

    weights = np.zeros(features.shape[1]) + prior
    while True:
        probs = sigmoid(features @ weights)
        current_loss = compute_loss(weights)
        gradient = features.T @ (counts * (probs - targets)) + penalty * (
            weights - prior
        )
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if not gradient @ step > _TOLERANCE * (1 + current_loss):
            return weights
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
