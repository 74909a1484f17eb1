"""Branch and bound on vertically decomposed vectors (BOND; de Vries et al., 2002), for integer inner products.

A block of vectors is stored as one array per dimension. Dimensions are scanned in descending order of the anchor's
magnitude, since the largest contribute most to the score. Per-column minima and maxima bound the contribution of
the remaining dimensions, and a row is pruned from the candidate bitmap as soon as it can no longer reach the top k.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import numpy as np

SCORE_LIMIT = 2**63 - 1

# The fastest dtypes that sum integers exactly, with the limit for each. Larger sums fall back to Python integers.
_EXACT_INTEGER_LIMITS = {np.float32: 2**23, np.float64: 2**52}

# Number of dimensions scanned between pruning passes.
STRIDE = 8

# Above this fraction of candidate rows, scanning whole columns is faster than gathering individual values.
DENSE_FRACTION = 1 / 16

ScoreWindow = tuple[int, int]


def _suffix_sums(values: np.ndarray) -> list[int]:
    """Return the suffix sums of ``values``, followed by 0."""
    return list(accumulate(values[::-1].tolist(), initial=0))[::-1]


def _top_k_candidate_mask(
    scores: np.ndarray,
    min_gain: int,
    max_gain: int,
    windows: Sequence[ScoreWindow],
    count: int,
) -> np.ndarray:
    """Return a mask of the partial scores that can still reach the top ``count`` of any window.

    ``min_gain`` and ``max_gain`` bound the contribution of the dimensions not yet scanned.
    """
    mask = np.zeros(len(scores), bool)
    for low, high in windows:
        if low - min_gain <= high - max_gain:
            guaranteed_in_window = scores[
                (scores >= low - min_gain) & (scores <= high - max_gain)
            ]
            if len(guaranteed_in_window) >= count:
                low = int(np.partition(guaranteed_in_window, -count)[-count]) + min_gain
        mask |= (scores >= low - max_gain) & (scores <= high - min_gain)
    return mask


class ColumnarBlock:
    """A columnar block of integer vectors to be queried with ``anchors`` of the same dimensionality.

    ``values_read`` counts the values scanned so far.
    """

    def __init__(self, vectors: np.ndarray, anchors: np.ndarray) -> None:
        self._extremes = np.array([vectors.min(axis=0), vectors.max(axis=0)])
        score_bound = (
            np.abs(anchors) @ np.abs(self._extremes).max(axis=0).astype(float)
        ).max(initial=0)
        exact_dtype = next(
            (
                dtype
                for dtype, limit in _EXACT_INTEGER_LIMITS.items()
                if score_bound < limit
            ),
            object,
        )
        self._values = np.ascontiguousarray(vectors.T, exact_dtype)
        self.values_read = 0

    def best(
        self,
        anchor: np.ndarray,
        candidates: np.ndarray,
        windows: Sequence[ScoreWindow],
        count: int,
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the row indices and exact scores of the top ``count`` candidates in each score window.

        ``candidates`` is a bitmap over the rows. Window bounds are inclusive, and ties go to the lowest row index.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")[: np.count_nonzero(anchor)]
        contributions = anchor[order] * self._extremes[:, order]
        weights = anchor.astype(self._values.dtype)
        min_gains = _suffix_sums(contributions.min(axis=0))
        max_gains = _suffix_sums(contributions.max(axis=0))

        partial_scores, rows = np.zeros(len(candidates), weights.dtype), np.arange(
            len(candidates)
        )
        # -inf is below every window, so excluded rows do not have to be filtered out of the columns.
        partial_scores[~candidates] = -np.inf
        for start in range(0, len(order), STRIDE):
            dimensions = order[start : start + STRIDE]
            stop = min(start + STRIDE, len(order))
            is_dense = (
                np.count_nonzero(candidates) > DENSE_FRACTION * self._values.shape[1]
            )
            if not is_dense:
                partial_scores, rows = partial_scores[candidates], rows[candidates]
            values = (
                self._values[dimensions]
                if is_dense
                else self._values[np.ix_(dimensions, rows)]
            )
            partial_scores += weights[dimensions] @ values
            self.values_read += values.size
            candidates = _top_k_candidate_mask(
                partial_scores, min_gains[stop], max_gains[stop], windows, count
            )

        scores, rows = partial_scores[candidates].astype(np.int64), rows[candidates]
        ranking = np.argsort(-scores, kind="stable")
        top_k = (
            ranking[(scores[ranking] >= low) & (scores[ranking] <= high)][:count]
            for low, high in windows
        )
        return [(rows[indices], scores[indices]) for indices in top_k]
