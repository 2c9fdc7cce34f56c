"""A linear classifier learnt from trusted positives and unlabelled examples."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 300, rate: float = 0.05, decay: float = 1e-3) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimise the non-negative unbiased risk with the logistic loss.

    ``prior`` is the share of positives among the unlabelled. The negative
    part of the risk is the unlabelled examples' less that of the positives
    hidden among them. It can't truly be below zero; where it gets there, the
    step goes against its gradient alone, which undoes the overfit. Returns
    the mean and scale of each feature and the weights, the last one constant.
    """
    both = np.concatenate([positive, unlabelled])
    mean, scale = both.mean(axis=0), both.std(axis=0) + 1e-3
    ready = lambda x: np.hstack([(x - mean) / scale, np.ones((len(x), 1), dtype=x.dtype)]).astype(np.float32)
    p, u = ready(positive), ready(unlabelled)
    weights = np.zeros(p.shape[1], dtype=np.float32)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        fp, fu = p @ weights, u @ weights
        negative = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
        grad_negative = _sigmoid(fu) @ u / len(u) - prior * (_sigmoid(fp) @ p) / len(p)
        grad = -grad_negative if negative < 0 else grad_negative - prior * (_sigmoid(-fp) @ p) / len(p)
        grad = grad + decay * weights
        first, second = 0.9 * first + 0.1 * grad, 0.999 * second + 0.001 * grad**2
        weights = weights - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return mean, scale, weights


def predict(features: np.ndarray, model: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """The probability that each example is positive."""
    mean, scale, weights = model
    return _sigmoid((features - mean) / scale @ weights[:-1] + weights[-1]).astype(float)
