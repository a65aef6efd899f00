"""Logistic regression on a small table of features held by the driver."""

from __future__ import annotations

import numpy as np


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 50) -> np.ndarray:
    """Weights of the features and, last, the intercept, by Newton's method with an L2 penalty.

    Features are scaled inside, so the penalty treats them alike. Without rows all weights are zero.
    """
    features = np.asarray(features, float)
    if features.ndim == 1:
        features = features[:, None]
    if not len(labels):
        return np.zeros(features.shape[1] + 1)
    centre, scale = features.mean(0), features.std(0)
    scale[scale == 0] = 1
    x = np.c_[(features - centre) / scale, np.ones(len(labels))]
    penalty = np.r_[np.full(features.shape[1], ridge), 1e-3]
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - labels) + penalty * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        change = np.linalg.solve(curve, slope)
        w -= change
        if np.abs(change).max() < 1e-8:
            break
    weights = w[:-1] / scale
    return np.r_[weights, w[-1] - weights @ centre]
