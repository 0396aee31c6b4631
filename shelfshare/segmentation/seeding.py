"""Initialize k-means centroids from a population's cell summary.

Random restarts make k-means reliable, and they are cheap on a few hundred weighted cells. The best
result is refined on all cells in the summary, so the passes over the full data start close to a
good solution and converge quickly.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from shelfshare.segmentation.cells import MEAN, WEIGHT, compress_cells
from shelfshare.segmentation.geometry import PointSet, squared_distances, sum_by_label

_RESTART_CELLS = 512
_NUM_CANDIDATES = 4
_MAX_STEPS, _MAX_POLISHING_STEPS = 30, 100
# The restarts have converged when an iteration reduces no error by more than this fraction.
_LEAST_GAIN = 0.002


def starting_centres(
    cells: np.ndarray, ks: Sequence[int], restarts: int, seed: int
) -> np.ndarray:
    """Return k rows for each k (capped at the number of cells), each holding k followed by an initial centroid."""
    coarse_cells = compress_cells(cells, max(_RESTART_CELLS, 4 * max(ks)))
    weight = coarse_cells[:, WEIGHT]
    points = coarse_cells[:, MEAN]
    feasible_ks = sorted({min(k, len(coarse_cells)) for k in ks})
    seed_indices = _init_kmeans_plus_plus(
        points, weight, feasible_ks[-1], restarts, np.random.default_rng(seed)
    )
    fits = (
        (
            k,
            _refine_centroids(
                cells, _fit_best_restart(points, weight, points[seed_indices[:, :k]])
            ),
        )
        for k in feasible_ks
    )
    return np.concatenate(
        [np.column_stack([np.full(k, k), centroids]) for k, centroids in fits]
    )


def _init_kmeans_plus_plus(
    points: np.ndarray,
    weight: np.ndarray,
    count: int,
    restarts: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return ``count`` point indices per restart, in greedy k-means++ order (Arthur and Vassilvitskii, 2007)."""
    cost = squared_distances(points, points) * weight
    restart_indices = np.arange(restarts)
    seed_indices = [rng.choice(len(points), restarts, p=weight / weight.sum())]
    min_costs = cost[seed_indices[0]]
    for _ in range(count - 1):
        cumulative_costs = min_costs.cumsum(axis=1)
        draws = rng.random((restarts, _NUM_CANDIDATES)) * cumulative_costs[:, -1:]
        candidates = (cumulative_costs[:, None, :] < draws[:, :, None]).sum(axis=2)
        candidate_costs = np.minimum(min_costs[:, None, :], cost[candidates])
        best = candidate_costs.sum(axis=2).argmin(axis=1)
        seed_indices.append(candidates[restart_indices, best])
        min_costs = candidate_costs[restart_indices, best]
    return np.column_stack(seed_indices)


def _fit_best_restart(
    points: np.ndarray, weight: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm for all restarts in one batch and return the centroids with the lowest error.

    A restart whose centroids are unchanged by an iteration has reached a fixed point, so later iterations skip it.
    """
    restarts, k, num_dims = centroids.shape
    point_set = PointSet(points)
    weighted_points = np.column_stack([points * weight[:, None], weight])
    errors = np.full(restarts, np.inf)
    active = np.arange(restarts)
    for _ in range(_MAX_STEPS):
        prev_centroids = centroids[active]
        prev_errors = errors.copy()
        distances = point_set.squared_distances(
            prev_centroids.reshape(-1, num_dims)
        ).reshape(len(active), k, -1)
        min_distances = distances.min(axis=1)
        totals = (
            np.equal(distances, min_distances[:, None], out=distances) @ weighted_points
        )
        new_centroids = np.divide(
            totals[..., :-1],
            totals[..., -1:],
            out=prev_centroids.copy(),
            where=totals[..., -1:] > 0,
        )
        centroids[active], errors[active] = new_centroids, min_distances @ weight
        active = active[(new_centroids != prev_centroids).any(axis=(1, 2))]
        if not len(active) or (errors >= (1 - _LEAST_GAIN) * prev_errors).all():
            break
    return centroids[errors.argmin()]


def _refine_centroids(cells: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm on the cells until the centroids stop changing or the iteration limit is reached."""
    point_set = PointSet(cells[:, MEAN])
    weighted_points = np.vstack(
        [cells[:, MEAN].T * cells[:, WEIGHT], cells[:, WEIGHT]]
    ).T
    for _ in range(_MAX_POLISHING_STEPS):
        prev_centroids = centroids.copy()
        totals = sum_by_label(
            point_set.nearest(centroids), weighted_points, len(centroids)
        )
        np.divide(
            totals[:, :-1], totals[:, -1:], out=centroids, where=totals[:, -1:] > 0
        )
        if np.array_equal(prev_centroids, centroids):
            break
    return centroids
