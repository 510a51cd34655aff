"""Logistic regression over hashed n-grams, trained by follow-the-regularised-leader."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from catalog_analytics.llm.features import SLOT_BITS


def _logistic(x: float) -> float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class LinearModel:
    """Weights per slot and a bias; small enough (4 MB) to send to every task."""

    weights: np.ndarray
    bias: float

    def probability(self, slots: np.ndarray) -> float:
        """The sparse dot product of a text's distinct slots with the weights, as a probability."""
        return float(_logistic(self.bias + self.weights[slots].sum(dtype=np.float64)))


def train(
    examples: Iterable[tuple[np.ndarray, int]],
    epochs: int = 5,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 3.0,
    l2: float = 1.0,
) -> LinearModel:
    """Fit a model to (distinct slots, label 0 or 1) pairs, one update per pair and epoch.

    Each slot keeps its own sum of gradients and of squared gradients, so rare
    words learn quickly and words that say little keep a weight of exactly zero.
    """
    examples = list(examples)
    gradients, squares = np.zeros(1 << SLOT_BITS), np.zeros(1 << SLOT_BITS)
    bias = bias_squares = 0.0

    def leader(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * l1 - z
        return np.where(np.abs(z) > l1, shrunk / ((beta + np.sqrt(n)) / alpha + l2), 0.0)

    for _ in range(epochs):
        for slots, label in examples:
            z, n = gradients[slots], squares[slots]
            weights = leader(z, n)
            error = _logistic(bias + weights.sum()) - label
            grown = n + error * error
            gradients[slots] = z + error - (np.sqrt(grown) - np.sqrt(n)) / alpha * weights
            squares[slots] = grown
            bias_squares += error * error
            bias -= alpha * error / (beta + bias_squares**0.5)
    return LinearModel(leader(gradients, squares).astype(np.float32), bias)
