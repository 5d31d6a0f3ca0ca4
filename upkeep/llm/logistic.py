"""Sigmoid function and univariate logistic regression."""

import numpy as np

_NEWTON_STEPS = 100
_RIDGE = 0.01


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -np.asarray(margins, np.float64)))


def fit_logistic(feature: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit 0/1 labels and return the intercept and slope. A small L2 penalty keeps both finite."""
    order = np.lexsort((labels, feature))
    design = np.column_stack([np.ones(len(order)), feature[order]])
    labels = labels[order]
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(design @ weights)
        gradient = design.T @ (predicted - labels) + _RIDGE * weights
        hessian = (design.T * predicted * (1 - predicted)) @ design + _RIDGE * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-9:
            break
    return float(weights[0]), float(weights[1])
