"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse counts.

All grades share one weight per feature. They differ only in their ordered thresholds:
``P(grade > k) = sigmoid(features . weights - thresholds[k])``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike

from signalyard.llm.adam import Adam

TRAINING_STEPS = 1000
MIN_THRESHOLD_GAP = 0.05

# A threshold offsets the sum of many weights, so it must move further than any one of them and needs a higher rate.
WEIGHT_LEARNING_RATE = 0.2
THRESHOLD_LEARNING_RATE = 1.0


class CooMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with ``values[i]`` at ``(rows[i], columns[i])``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


class OrdinalModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray

    def chances_above(self, features: CooMatrix) -> np.ndarray:
        """Return a ``(row, k)`` matrix of ``P(grade > k)``, which is non-increasing in ``k``."""
        return _sigmoid(features.times(self.weights)[:, None] - self.thresholds)

    def gradients(self, features: CooMatrix, grades: np.ndarray) -> OrdinalModel:
        """Return the gradient of the negative log-likelihood of ``grades``, summed over the rows."""
        edges = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        latent = features.times(self.weights)
        p_below = _sigmoid(edges[grades] - latent)
        p_above = _sigmoid(latent - edges[grades + 1])
        # A grade's probability factors as (1 - p_below) (1 - p_above) (1 - exp(-gap)), whose log is numerically stable.
        exp_neg_gap = np.exp(-np.diff(edges))[grades]
        gap_term = exp_neg_gap / (1 - exp_neg_gap)
        lower_terms = np.bincount(grades, p_below + gap_term, len(edges))
        upper_terms = np.bincount(grades + 1, p_above + gap_term, len(edges))
        return OrdinalModel(
            features.transposed_times(p_above - p_below),
            (lower_terms - upper_terms)[1:-1],
        )


def fit_ordinal(
    features: CooMatrix, grades: np.ndarray, lasso: ArrayLike, ridge: ArrayLike
) -> OrdinalModel:
    """Fit zero-based grades by maximum likelihood, with non-negative weights and L1 and L2 regularization."""
    model = OrdinalModel(
        np.zeros(features.shape[1]), np.arange(1.0, grades.max(initial=0) + 1)
    )
    weight_optimizer = Adam([model.weights], WEIGHT_LEARNING_RATE, TRAINING_STEPS)
    threshold_optimizer = Adam(
        [model.thresholds], THRESHOLD_LEARNING_RATE, TRAINING_STEPS
    )
    spacing = MIN_THRESHOLD_GAP * np.arange(len(model.thresholds))
    for _ in range(TRAINING_STEPS):
        gradient = model.gradients(features, grades)
        weight_optimizer.step([gradient.weights + lasso + ridge * model.weights])
        threshold_optimizer.step([gradient.thresholds])
        np.maximum(model.weights, 0, out=model.weights)
        model.thresholds[:] = (
            np.maximum.accumulate(model.thresholds - spacing) + spacing
        )
    return model
