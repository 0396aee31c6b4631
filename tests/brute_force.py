"""Brute-force reference implementations of the segmentation algorithms, and clustering invariant checks."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd


def build_share_matrix(df: pd.DataFrame, key_columns: list[str]) -> pd.DataFrame:
    """Pivot to one row per key and one column per brand with sales, filling missing shares with 0."""
    sales_df = df[df.dollar_sales.notna()]
    return (
        sales_df.pivot(index=key_columns, columns="brand", values="sales_share")
        .fillna(0)
        .sort_index()
    )


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.sqrt(
        sum((x - y[:, None]) ** 2 for x, y in zip(points.T.copy(), other_points.T))
    ).T


def principal_components(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute all principal component scores and the cumulative explained variance ratio using SVD."""
    centered = points - points.mean(axis=0)
    _, singular_values, components = np.linalg.svd(centered, full_matrices=False)
    components *= np.sign(
        components[np.arange(len(components)), abs(components).argmax(axis=1)]
    )[:, None]
    return (
        centered @ components.T,
        (singular_values**2).cumsum() / (singular_values**2).sum(),
    )


def run_lloyd_iterations(
    points: np.ndarray, labels: np.ndarray, centroids: np.ndarray, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm for ``steps`` iterations or until convergence, and return the labels and centroids."""
    for _ in range(steps):
        centroids = np.array(
            [
                points[labels == n].mean(axis=0) if n in labels else c
                for n, c in enumerate(centroids)
            ]
        )
        previous_labels, labels = labels, pairwise_distances(points, centroids).argmin(
            axis=1
        )
        if (previous_labels == labels).all():
            break
    return labels, centroids


def best_kmeans_inertia(points: np.ndarray, k: int, num_runs: int = 10) -> float:
    """Return the lowest inertia (sum of squared errors) across several independent k-means++ runs."""
    inertias = []
    for run in range(num_runs):
        rng = np.random.default_rng(1000 + run)
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            weights = pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, points[rng.choice(len(points), p=weights / weights.sum())]]
            )
        labels, centroids = run_lloyd_iterations(
            points,
            pairwise_distances(points, centroids).argmin(axis=1),
            centroids,
            steps=100,
        )
        inertias.append(((points - centroids[labels]) ** 2).sum())
    return min(inertias)


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette score from its distances to all other points."""
    cluster_sizes = np.bincount(labels)
    scores = np.zeros(len(points))
    for i, (point, label) in enumerate(zip(points, labels)):
        distance_sums = np.bincount(labels, np.linalg.norm(points - point, axis=1))
        if cluster_sizes[label] > 1:
            a = distance_sums[label] / (cluster_sizes[label] - 1)
            b = np.delete(distance_sums / cluster_sizes, label).min()
            scores[i] = (b - a) / max(a, b) if max(a, b) else 0
    return scores


def knee(values: Sequence[float]) -> int | None:
    n = len(values)
    if n < 3 or min(values) == max(values):
        return None
    diff_curve = [
        1 - (value - min(values)) / (max(values) - min(values)) - i / (n - 1)
        for i, value in enumerate(values)
    ]
    peaks = [
        i
        for i in range(1, n - 1)
        if max(diff_curve[i - 1], diff_curve[i + 1]) - diff_curve[i] < 1e-9
    ]
    for peak, end in zip(peaks, [*peaks[1:], n]):
        if any(
            diff_curve[peak] - 1 / (n - 1) - diff >= 1e-9
            for diff in diff_curve[peak + 1 : end]
        ):
            return peak + 1
    return None


def assert_kmeans_invariants(
    points: np.ndarray, labels: np.ndarray, k: int
) -> np.ndarray:
    """Assert the invariants of a k-means result and return the cluster centroids."""
    assert sorted(set(labels)) == list(range(k))
    centroids = np.array([points[labels == n].mean(axis=0) for n in range(k)])
    assert (np.diff(centroids[:, 0]) > -1e-12).all()
    assert len(np.unique(np.column_stack([points, labels]), axis=0)) == len(
        np.unique(points, axis=0)
    )
    assert (
        pairwise_distances(points, centroids).argmin(axis=1) == labels
    ).mean() >= 0.99
    assert ((points - centroids[labels]) ** 2).sum() <= 1.1 * best_kmeans_inertia(
        points, k
    ) + 1e-12
    return centroids
