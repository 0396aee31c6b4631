"""Euclidean silhouette score (Rousseeuw, 1987), computed in linear time.

A point's score depends on its mean distance to the points of every cluster, which naively requires
all pairwise distances. Instead, each cluster is summarised into cells and distances are computed
to those. The result is exact if no cluster has more distinct points than cells, and accurate to
a few thousandths otherwise. MLlib's evaluator is not equivalent: it uses squared distances,
which give much higher scores.

Only the nearest other cluster affects the score. By the triangle inequality, the distance to a centroid
is a lower bound on the mean distance to its points, so most clusters are pruned without scanning their cells.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shelfshare.segmentation.blocks import (
    LABELS_TYPE,
    MATRIX_TYPE,
    PointBlocks,
    make_block_udf,
)
from shelfshare.segmentation.cells import (
    LABEL,
    MEAN,
    SPREAD,
    WEIGHT,
    cells_of,
    merge_cells,
)
from shelfshare.segmentation.geometry import nearest, squared_distances

# Relative tolerance on the bounds, so that rounding error never prunes the nearest cluster.
DISTANCE_TOLERANCE = 1e-9


def label_and_summarise(
    blocks: PointBlocks, models: DataFrame, cells_per_cluster: int
) -> PointBlocks:
    """Materialize each block with its ``labels``, summary ``cells`` and cluster ``means`` in a single pass."""

    def label_and_summarise_block(
        points: np.ndarray, centroids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        labels = nearest(points, centroids)
        return labels, cells_of(points, labels, cells_per_cluster)

    result = make_block_udf(
        label_and_summarise_block,
        StructType().add("labels", LABELS_TYPE).add("cells", MATRIX_TYPE),
    )("points", "clusters.centre")
    return (
        blocks.meet(models)
        .with_column("found", result)
        .stored("found.*", "clusters.mean AS means")
    )


def compute_mean_silhouettes(
    labelled: PointBlocks, max_clusters: int, cells_per_cluster: int
) -> DataFrame:
    """Return each population's ``k`` and mean ``silhouette``, which is null for a single cluster."""
    cells = labelled.reduce(col("cells"), partial(merge_cells, limit=cells_per_cluster))
    joined = labelled.meet(
        labelled.hand_out(cells, max_clusters * cells_per_cluster)
    ).with_column("k", F.size("means"))
    totals = joined.reduce(
        make_block_udf(_count_and_sum_scores)("points", "labels", "summary"),
        sum,
        carry=["k"],
    )
    return totals.selectExpr(
        "population",
        "k",
        "if(k > 1, summary[0][1] / summary[0][0], NULL) AS silhouette",
    )


def mean_distances(
    points: np.ndarray,
    labels: np.ndarray,
    cells: np.ndarray,
    to_beat: np.ndarray | float = np.inf,
) -> np.ndarray:
    """Return each point's mean intra-cluster distance (row 0) and mean nearest-cluster distance (row 1).

    Row 0 is infinite where ``cells`` has no other points from the same cluster. Row 1 is capped at ``to_beat``.
    """
    clusters = merge_cells([cells], limit=1)
    is_member = labels[:, None] == clusters[:, LABEL]
    sq_dists = squared_distances(points, clusters[:, MEAN])
    # The root mean square distance is an upper bound on the mean distance.
    sq_bound = np.minimum(
        np.where(is_member, np.inf, sq_dists + clusters[:, SPREAD]).min(axis=1),
        np.square(to_beat),
    )
    is_candidate = ~is_member & (
        sq_dists <= sq_bound[:, None] * (1 + DISTANCE_TOLERANCE)
    )
    intra_dists = np.full(len(points), np.inf)
    inter_dists = np.full(len(points), to_beat)
    for cluster, members, candidates in zip(clusters, is_member.T, is_candidate.T):
        cluster_cells = cells[cells[:, LABEL] == cluster[LABEL]]
        size = cluster[WEIGHT]
        if size > 1 and members.any():
            intra_dists[members] = _sum_distances(points[members], cluster_cells) / (
                size - 1
            )
        if candidates.any():
            inter_dists[candidates] = np.minimum(
                inter_dists[candidates],
                _sum_distances(points[candidates], cluster_cells) / size,
            )
    return np.vstack([intra_dists, inter_dists])


def compute_silhouette_scores(
    intra_dists: np.ndarray, inter_dists: np.ndarray
) -> np.ndarray:
    """Return each point's silhouette, or 0 if it is a singleton, there is no other cluster, or both distances are 0."""
    max_dists = np.maximum(intra_dists, inter_dists)
    is_valid = (max_dists > 0) & (max_dists < np.inf)
    scores = np.zeros(len(max_dists))
    scores[is_valid] = (inter_dists[is_valid] - intra_dists[is_valid]) / max_dists[
        is_valid
    ]
    return scores


def _count_and_sum_scores(
    points: np.ndarray, labels: np.ndarray, cells: np.ndarray
) -> np.ndarray:
    return np.array(
        [
            [
                len(points),
                compute_silhouette_scores(*mean_distances(points, labels, cells)).sum(),
            ]
        ]
    )


def _sum_distances(points: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Estimate each point's total distance to all points summarised by ``cells``.

    The mean distance to a cell's points lies between the distance r to its mean and
    sqrt(r^2 + spread). Only spread orthogonal to the direction of the cell increases it, and
    that is assumed to be (d - 1) / d of the total in d dimensions.
    """
    sq_dists = squared_distances(points, cells[:, MEAN])
    sq_dists += cells[:, SPREAD] * (1 - 1 / points.shape[1])
    return np.sqrt(sq_dists, out=sq_dists) @ cells[:, WEIGHT]
