"""Sparse linear classifiers fitted on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

BLOCK = 1 << 20
"""Matrix entries handled at a time, so that a fit needs little memory beside the matrix."""


def sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function."""
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def summed(keys: np.ndarray, n: int, part: Callable[[slice], np.ndarray]) -> np.ndarray:
    """Sums by key, from 0 to `n` - 1, of the numbers that `part` gives for a block of entries."""
    total = np.zeros(n)
    for start in range(0, len(keys), BLOCK):
        block = slice(start, start + BLOCK)
        total += np.bincount(keys[block], part(block), n)
    return total


def fit_logistic(
    rows: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    target: np.ndarray,
    l1: float = 1.0,
    steps: int = 300,
    pairs: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None,
    width: int | None = None,
) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic model by accelerated proximal gradients.

    The matrix has `values` at (`rows`, `features`); `target` may hold probabilities. `l1`
    drives useless weights to zero. `pairs` holds features, differences in them as a dense
    matrix, and a weight for each of its rows; their squared scores are penalised. `width` is
    the number of features, by default those up to the last one used.
    """
    n = len(target)
    width = int(features.max(initial=0)) + 1 if width is None else width
    reach = summed(rows, n, lambda b: np.abs(values[b])) + 1
    curve = 0.25 * summed(features, width, lambda b: np.abs(values[b]) * reach[rows[b]]) + 1e-6
    swapped, differences, strength = pairs or (np.zeros(0, int), np.zeros((0, 0)), np.zeros(0))
    size = np.abs(differences)
    curve[swapped] += (strength * size.sum(1)) @ size
    bias_curve = 0.25 * reach.sum()
    mean = np.clip(target.mean(), 1e-3, 1 - 1e-3) if n else 0.5
    weights = ahead = np.zeros(width)
    bias = bias_ahead = float(np.log(mean / (1 - mean)))
    t = 1.0
    for _ in range(steps if n else 0):
        error = sigmoid(summed(rows, n, lambda b: values[b] * ahead[features[b]]) + bias_ahead) - target
        slope = summed(features, width, lambda b: values[b] * error[rows[b]])
        slope[swapped] += (strength * (differences @ ahead[swapped])) @ differences
        new = ahead - slope / curve
        new = np.sign(new) * np.maximum(np.abs(new) - l1 / curve, 0)
        new_bias = bias_ahead - error.sum() / bias_curve
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        pull = (before - 1) / t
        ahead, bias_ahead = new + pull * (new - weights), new_bias + pull * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, float(bias)
