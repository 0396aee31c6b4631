"""Distance computations and aggregations over the points in a single block."""

from __future__ import annotations

import numpy as np

# Squared distances within this relative tolerance differ only by rounding error and count as ties.
TIE_TOLERANCE = 1e-11
# The matrix product loses too much precision for squared distances below this fraction of the squared norm.
_CANCELLATION_THRESHOLD = 1e-4
# Approximate maximum number of entries in a distance matrix.
_MATRIX_CELLS = 2**22


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)


class PointSet:
    """Points with precomputed terms for repeated distance computations against different centroids."""

    def __init__(self, points: np.ndarray) -> None:
        self._points = np.ascontiguousarray(points)
        self._terms = np.vstack(
            [-2 * points.T, np.ones(len(points)), squared_norms(points)]
        )

    def squared_distances(self, centres: np.ndarray) -> np.ndarray:
        """Return the squared distance matrix, with one row per centroid and one column per point.

        Pairs that are close together and far from the origin are recomputed from their differences
        to avoid catastrophic cancellation.
        """
        sq_norms = squared_norms(centres)
        terms = np.ones((len(centres), len(self._terms)))
        terms[:, :-2], terms[:, -2] = centres, sq_norms
        distances = terms @ self._terms
        imprecise_indices = np.flatnonzero(
            distances < _CANCELLATION_THRESHOLD * sq_norms[:, None]
        )
        rows, columns = np.divmod(imprecise_indices, len(self._points))
        distances.put(
            imprecise_indices,
            squared_norms(
                centres.take(rows, axis=0) - self._points.take(columns, axis=0)
            ),
        )
        return distances

    def nearest(self, centres: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centroid, breaking ties by lowest index."""
        if len(self._points) > 1 and len(self._points) * len(centres) > _MATRIX_CELLS:
            return np.concatenate(
                [
                    PointSet(half).nearest(centres)
                    for half in np.array_split(self._points, 2)
                ]
            )
        # With one row per centroid, every operation is vectorized along the points, which is several times faster.
        distances = self.squared_distances(centres)
        priorities = np.arange(
            len(centres), 0, -1, dtype=np.min_scalar_type(len(centres))
        )[:, None]
        return len(centres) - (
            (distances <= distances.min(axis=0) * (1 + TIE_TOLERANCE)) * priorities
        ).max(axis=0).astype(int)


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Return the pairwise squared distances between ``points`` (rows) and ``other_points`` (columns)."""
    return PointSet(other_points).squared_distances(points)


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid. Shorthand for a one-off ``PointSet.nearest`` call."""
    return PointSet(points).nearest(centres)


def sum_by_label(labels: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Sum the rows of ``values`` for each label from 0 to ``count`` - 1."""
    return np.column_stack([np.bincount(labels, column, count) for column in values.T])
