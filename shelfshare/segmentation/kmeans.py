"""Fit k-means for multiple populations and values of k in shared passes over the points.

A *models* DataFrame has one row per population. Its ``clusters`` array may hold the clusters for
several values of k at once, each with these fields:

* ``k``: the number of clusters in the solution it belongs to;
* ``centre``: the centroid used to assign points in the last pass;
* ``mean``, ``size``, ``error``: the mean and count of the assigned points, and the sum of their
  squared distances to ``centre``;
* ``settled``: 1 once its solution has converged, after which the remaining passes skip that solution.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfshare.functions.arrays import select_with_pushdown_barrier
from shelfshare.operators.joins import materialize_lookup
from shelfshare.segmentation.blocks import LABELS_TYPE, PointBlocks, make_block_udf
from shelfshare.segmentation.cells import build_cell_summaries
from shelfshare.segmentation.geometry import (
    PointSet,
    nearest,
    squared_norms,
    sum_by_label,
)
from shelfshare.segmentation.knee import with_knee
from shelfshare.segmentation.seeding import starting_centres
from shelfshare.workspace import store

log = logging.getLogger(__name__)

SEED_CELLS = 4_096
# A model has converged when at most this fraction of its points are closer to another cluster's mean.
TOLERANCE = 0.005
# Column layout of the cluster statistics. _VECTORS holds the summed offsets from the mean, then the farthest point.
_SIZE = 0
_ERROR = 1
_MOVED = 2
_FARTHEST = 3
_VECTORS = slice(4, None)


def init_models(
    blocks: PointBlocks, ks: Sequence[int], restarts: int, seed: int
) -> DataFrame:
    """Initialize models for each k in ``ks``, capping k at the number of distinct points."""
    cells = build_cell_summaries(
        blocks, expr("array_repeat(0, size(points))"), max(SEED_CELLS, 4 * max(ks))
    )
    initial_centroids = make_block_udf(
        partial(starting_centres, ks=list(ks), restarts=restarts, seed=seed)
    )("summary")
    return build_models_from_centroids(
        cells.select("population", initial_centroids.alias("starts"))
    )


def build_models_from_centroids(initial_centroids: DataFrame) -> DataFrame:
    """Build models from each population's ``starts`` matrix, whose rows hold k followed by a centroid."""
    clusters_expr = """
        transform(starts, start -> struct(
            int(start[0]) AS k,
            slice(start, 2, size(start)) AS centre,
            slice(start, 2, size(start)) AS mean,
            0L AS size,
            0D AS error,
            0 AS settled)) AS clusters"""
    return initial_centroids.selectExpr("population", clusters_expr)


def fit_until_converged(
    blocks: PointBlocks, models: DataFrame, most_clusters: int, max_passes: int
) -> DataFrame:
    """Run Lloyd's algorithm on all points until every k of every population has converged with no empty clusters.

    ``most_clusters`` is an upper bound on the total number of clusters per population, across all values of k.
    """
    models, num_unconverged = _iterate(
        blocks, models, most_clusters, max_passes, TOLERANCE, refill=True
    )
    if num_unconverged:
        raise ValueError(
            f"k-means has not settled for {num_unconverged} populations in {max_passes} passes"
        )
    return models


def run_lloyd_iterations(
    blocks: PointBlocks, models: DataFrame, most_clusters: int, passes: int
) -> DataFrame:
    """Run up to ``passes`` iterations, stopping once no assignments change. Empty clusters keep their last mean."""
    return _iterate(blocks, models, most_clusters, passes, tolerance=0, refill=False)[0]


def compute_error_curves(models: DataFrame) -> DataFrame:
    """Return the ``squared_error`` for each population and k, flagging the knee of the curve."""
    return (
        _with_error_curve(models)
        .selectExpr(
            "population", "ks", "knee", "posexplode(errors) AS (place, squared_error)"
        )
        .selectExpr(
            "population",
            "ks[place] AS k",
            "squared_error",
            "place + 1 <=> knee AS is_knee",
        )
    )


def select_model_at_knee(models: DataFrame, fallback_k: int) -> DataFrame:
    """Select the model at the knee of the error curve, given models for k = 1, 2, ...

    If there is no knee, use ``fallback_k``, or k = 1 if there are fewer than three distinct points.
    """
    selected_k_expr = (
        f"coalesce(knee, if(size(ks) < 3, 1, least({fallback_k:d}, size(ks))))"
    )
    with_selected_k = _with_error_curve(models).selectExpr(
        "population",
        "clusters",
        select_with_pushdown_barrier(selected_k_expr, "chosen"),
    )
    return with_selected_k.selectExpr(
        "population", "filter(clusters, c -> c.k = chosen) AS clusters"
    )


def sort_clusters(models: DataFrame) -> DataFrame:
    """Sort the clusters of each single-k model by their means."""
    sorted_expr = "sort_array(transform(clusters, c -> struct(c.mean, c AS cluster)))"
    return models.selectExpr("population", f"{sorted_expr}.cluster AS clusters")


def assign(blocks: PointBlocks, models: DataFrame) -> PointBlocks:
    """Add ``labels``: for each point, the index in ``clusters`` of the nearest mean."""
    return blocks.meet(models).with_column(
        "labels", make_block_udf(nearest, LABELS_TYPE)("points", "clusters.mean")
    )


def _with_error_curve(models: DataFrame) -> DataFrame:
    errors_for_k = "slice(cluster_errors, array_position(owners, k), k)"
    curves = (
        models.selectExpr(
            "*",
            "inline(array(struct(clusters.k AS owners, clusters.error AS cluster_errors)))",
        )
        .selectExpr("*", "array_distinct(owners) AS ks")
        .selectExpr(
            "*",
            f"transform(ks, k -> aggregate({errors_for_k}, 0D, (total, error) -> total + error)) AS errors",
        )
    )
    return with_knee(curves, "errors")


def _iterate(
    blocks: PointBlocks,
    models: DataFrame,
    most_clusters: int,
    passes: int,
    tolerance: float,
    refill: bool,
) -> tuple[DataFrame, int]:
    is_converged = "array_min(clusters.settled) = 1"
    num_unconverged = blocks.populations
    for iteration in range(1, passes + 1):
        any_converged = num_unconverged < blocks.populations
        active_models = blocks.hand_out(
            models.filter(f"NOT {is_converged}") if any_converged else models,
            2 * most_clusters,
        )
        updated_models = _run_iteration(blocks, active_models, tolerance, refill)
        if iteration == 1 < passes:
            # No model can converge in the first pass, so it runs in the same query as the second.
            models = updated_models
            continue
        if any_converged:
            updated_models = updated_models.unionByName(
                models.filter(is_converged)
            ).hint("rebalance")
        # A checkpoint would propagate its size estimate, whose digit count multiplies each pass until planning stalls.
        models, stats = materialize_lookup(
            updated_models, store, unsettled=f"count_if(NOT {is_converged})"
        )
        num_unconverged = stats["unsettled"]
        log.info(
            "k-means pass %d: %d populations have not settled",
            iteration,
            num_unconverged,
        )
        if not num_unconverged:
            break
    return models, num_unconverged


def _run_iteration(
    blocks: PointBlocks, models: DataFrame, tolerance: float, refill: bool
) -> DataFrame:
    """Run one Lloyd iteration: assign points to the current means, then recompute the means.

    The cluster statistics include the model they were computed for. Each later step then depends only on the
    previous step's output, so Spark runs the chained UDFs in a single Python worker instead of one per step.
    """
    model_cols = (
        f"clusters.{field}"
        for field in ("k", "size", "error", "settled", "centre", "mean")
    )
    cluster_stats = blocks.meet(models).reduce(
        make_block_udf(_compute_cluster_stats)("points", *model_cols),
        _merge_cluster_stats,
    )
    updated = make_block_udf(
        partial(_update_centroids, tolerance=tolerance, refill=refill)
    )("summary")
    clusters_expr = """
        transform(updated, new -> struct(
            int(new[0]) AS k,
            slice(new, 5, size(new) div 2 - 2) AS centre,
            slice(new, size(new) div 2 + 3, size(new)) AS mean,
            bigint(new[1]) AS size,
            new[2] AS error,
            int(new[3]) AS settled)) AS clusters"""
    return cluster_stats.select("population", updated.alias("updated")).selectExpr(
        "population", clusters_expr
    )


def _compute_cluster_stats(points: np.ndarray, *model: np.ndarray) -> np.ndarray:
    """Return one row per cluster: statistics of its assigned points in the first half, the ``model`` in the second."""
    ks, _, _, converged, centroids, means = model
    point_set = PointSet(points)
    stats = np.zeros((len(ks), _VECTORS.start + 2 * points.shape[1]))
    for k in np.unique(ks[converged == 0]):
        means_for_k = means[ks == k]
        labels = point_set.nearest(means_for_k)
        offsets = points - means_for_k.take(labels, axis=0)
        errors = squared_norms(offsets)
        prev_labels = (
            labels
            if np.array_equal(means_for_k, centroids[ks == k])
            else point_set.nearest(centroids[ks == k])
        )
        max_errors = np.zeros(k)
        farthest_points = np.zeros_like(means_for_k)
        np.maximum.at(max_errors, labels, errors)
        is_farthest = errors == max_errors[labels]
        farthest_points[labels[is_farthest]] = points[is_farthest]
        totals = sum_by_label(
            labels,
            np.column_stack([np.ones(len(points)), errors, labels != prev_labels]),
            k,
        )
        stats[ks == k] = np.column_stack(
            [totals, max_errors, sum_by_label(labels, offsets, k), farthest_points]
        )
    return np.column_stack([stats, *model])


def _merge_cluster_stats(parts: list[np.ndarray]) -> np.ndarray:
    stats, models = np.dsplit(np.stack(parts), 2)
    totals = stats.sum(axis=0)
    farthest_stats = stats[
        stats[:, :, _FARTHEST].argmax(axis=0), np.arange(len(parts[0]))
    ]
    offsets = np.hsplit(totals[:, _VECTORS], 2)[0]
    farthest_points = np.hsplit(farthest_stats[:, _VECTORS], 2)[1]
    return np.column_stack(
        [
            totals[:, :_FARTHEST],
            farthest_stats[:, _FARTHEST],
            offsets,
            farthest_points,
            models[0],
        ]
    )


def _update_centroids(
    summary: np.ndarray, tolerance: float, refill: bool
) -> np.ndarray:
    """Return one updated row per cluster: k, size, error, convergence flag, centroid and mean.

    If the number of reassigned points is within tolerance, the *previous* solution is kept, because that count
    measures how many of its points are closer to another mean. With ``refill``, an empty cluster is
    reinitialized at the point farthest from its assigned mean.
    """
    stats, model = np.hsplit(summary.copy(), 2)
    (ks, sizes, errors, converged), (centroids, means) = model[
        :, : _VECTORS.start
    ].T, np.hsplit(model[:, _VECTORS], 2)
    for k in np.unique(ks[converged == 0]):
        indices = np.flatnonzero(ks == k)
        stats_for_k = stats[indices]
        can_converge = sizes[indices].all() if refill else sizes[indices].any()
        if (
            can_converge
            and stats_for_k[:, _MOVED].sum() <= tolerance * sizes[indices].sum()
        ):
            converged[indices] = 1
            continue
        offsets, farthest_points = np.hsplit(stats_for_k[:, _VECTORS], 2)
        sizes[indices], errors[indices], centroids[indices] = (
            stats_for_k[:, _SIZE],
            stats_for_k[:, _ERROR],
            means[indices],
        )
        means[indices] += offsets / stats_for_k[:, [_SIZE]].clip(min=1)
        if refill and not sizes[indices].all():
            means[indices[sizes[indices].argmin()]] = farthest_points[
                stats_for_k[:, _FARTHEST].argmax()
            ]
    return np.column_stack([ks, sizes, errors, converged, centroids, means])
