"""Logistic regression on a small matrix, by Newton's method."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Logistic:
    """Log-odds ``bias + features @ weights``."""

    bias: float
    weights: np.ndarray


def fit(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2, steps: int = 30) -> Logistic:
    """Fit on standardised features. Without both classes, the log-odds are those of their smoothed share."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    if len(labels) == 0 or labels.min() == labels.max():
        return Logistic(float(np.log(share / (1 - share))), np.zeros(features.shape[1]))
    mean, spread = features.mean(axis=0), features.std(axis=0) + 1e-9
    x = np.column_stack([np.ones(len(features)), (features - mean) / spread])
    w = np.zeros(x.shape[1])
    penalty = np.full(len(w), ridge * len(x) ** 0.5)
    penalty[0] = 1e-9
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - labels) + penalty * w
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(penalty), slope)
        w -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    weights = w[1:] / spread
    return Logistic(float(w[0] - mean @ weights), weights)
