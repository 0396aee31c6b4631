"""Summarise any number of points as a bounded set of cells (micro-clusters), each with a weight, mean and spread.

These are the clustering features of Zhang, Ramakrishnan and Livny, "BIRCH" (1996). Each point belongs
to exactly one cell, and cells are mergeable. If the number of distinct points is within the cell limit,
each gets its own cell and the summary is exact.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame

from shelfshare.segmentation.blocks import PointBlocks, make_block_udf
from shelfshare.segmentation.geometry import sum_by_label

# Column indices of a summary matrix, which has one row per cell. Spread is the mean squared distance to the mean.
LABEL = 0
WEIGHT = 1
SPREAD = 2
MEAN = slice(3, None)

# Variance below this threshold is rounding error, so the points are treated as identical.
_VARIANCE_EPSILON = 1e-18
_OFFSETS_AT_ONCE = 2**18


def build_cell_summaries(
    blocks: PointBlocks, labels: Column, cells_per_label: int
) -> DataFrame:
    """Compute the ``summary`` of each population. Points with different ``labels`` never share a cell."""
    block_summary = make_block_udf(partial(cells_of, limit=cells_per_label))(
        "points", labels
    )
    return blocks.reduce(block_summary, partial(merge_cells, limit=cells_per_label))


def cells_of(points: np.ndarray, labels: np.ndarray, limit: int) -> np.ndarray:
    """Summarise one block using at most ``limit`` cells per label."""
    return merge_cells(
        [
            np.column_stack(
                [labels, np.ones(len(points)), np.zeros(len(points)), points]
            )
        ],
        limit,
    )


def merge_cells(parts: list[np.ndarray], limit: int) -> np.ndarray:
    """Merge partial summaries into a single summary, sorted by label."""
    labels = np.unique(np.concatenate([part[:, LABEL] for part in parts]))
    cells_by_label = (
        np.concatenate([_labelled(part, label) for part in parts]) for label in labels
    )
    return np.concatenate([compress_cells(cells, limit) for cells in cells_by_label])


def _labelled(cells: np.ndarray, label: float) -> np.ndarray:
    """Filter cells by ``label``, avoiding a copy when all of them match."""
    mask = cells[:, LABEL] == label
    return cells if mask.all() else cells[mask]


def compress_cells(cells: np.ndarray, limit: int) -> np.ndarray:
    """Merge cells into at most ``limit`` clusters using divisive clustering.

    Start with one cluster, then repeatedly split those with the largest scatter along their highest-variance axis.
    Offsets are computed a few axes at a time to limit memory overhead.
    """
    weights = cells[:, [WEIGHT]]
    points = cells[:, MEAN]
    cluster_ids = np.zeros(len(cells), dtype=int)
    num_clusters = 1
    axes_per_batch = max(_OFFSETS_AT_ONCE // len(cells), 1)
    while True:
        cluster_weights = sum_by_label(cluster_ids, weights, num_clusters)
        # Use one of each cluster's own points as its origin, so identical points have zero scatter at any magnitude.
        origin = points[np.unique(cluster_ids, return_index=True)[1]]
        mean_offset = np.empty(origin.shape)
        scatter = np.empty(origin.shape)
        for axes in (
            slice(start, start + axes_per_batch)
            for start in range(0, points.shape[1], axes_per_batch)
        ):
            offset = points[:, axes] - origin[cluster_ids, axes]
            mean_offset[:, axes] = (
                sum_by_label(cluster_ids, weights * offset, num_clusters)
                / cluster_weights
            )
            offset -= mean_offset[cluster_ids, axes]
            scatter[:, axes] = sum_by_label(
                cluster_ids, weights * offset**2, num_clusters
            )
        splittable_ids = np.flatnonzero(
            (scatter > _VARIANCE_EPSILON * cluster_weights).any(axis=1)
        )
        ranked_ids = splittable_ids[
            np.argsort(-scatter[splittable_ids].sum(axis=1), kind="stable")
        ]
        ids_to_split = ranked_ids[: min((num_clusters + 1) // 2, limit - num_clusters)]
        if not len(ids_to_split):
            break
        upper_ids = np.arange(num_clusters)
        upper_ids[ids_to_split] = num_clusters + np.arange(len(ids_to_split))
        split_axis = scatter.argmax(axis=1)[cluster_ids]
        is_above_mean = (
            points[np.arange(len(cells)), split_axis]
            - origin[cluster_ids, split_axis]
            - mean_offset[cluster_ids, split_axis]
            > 0
        )
        cluster_ids = np.where(is_above_mean, upper_ids[cluster_ids], cluster_ids)
        num_clusters = num_clusters + len(ids_to_split)
    within_cell_scatter = sum_by_label(
        cluster_ids, weights * cells[:, [SPREAD]], num_clusters
    )
    spread = (
        within_cell_scatter + scatter.sum(axis=1, keepdims=True)
    ) / cluster_weights
    return np.column_stack(
        [
            np.full(num_clusters, cells[0, LABEL]),
            cluster_weights,
            spread,
            origin + mean_offset,
        ]
    )
