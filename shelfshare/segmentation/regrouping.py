"""K-means initialized from an existing grouping, for more centroids than fit in a single task.

Centroids are stored one per row and partitioned into the districts of a ``SpatialIndex``. In each iteration, a block
of points is first compared with the centroids in its own district. This bounds the distance to any closer centroid,
so only districts within that radius are searched. Means are computed by aggregation, and a task holds one block and
one district at a time. Pruning uses two dimensions, so it is most effective when few dimensions vary.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    get,
    lit,
    min_by,
    sqrt,
    transform,
    when,
)

from shelfshare.functions.numbers import deterministic_sum
from shelfshare.operators.joins import join_lookup
from shelfshare.segmentation.blocks import VECTOR_TYPE, make_block_udf
from shelfshare.segmentation.districts import BLOCK_KEY, SpatialIndex, box_around
from shelfshare.segmentation.geometry import TIE_TOLERANCE, nearest, squared_norms
from shelfshare.workspace import store

CENTRES_PER_TASK = 2_048


def reassign_groups(points: DataFrame, max_moves: int) -> DataFrame:
    """Iteratively reassign each ``member`` to the mean nearest its ``point``, starting from its numeric ``group`` ID.

    Stops after ``max_moves`` iterations, or once no assignments change. Ties go to the lowest ID, and empty groups
    keep their last mean. Returns each ``member``, its final ``group`` and its ``distance`` to the mean used for
    that assignment.
    """
    initial = store(
        _sort_axes_by_variance(points).selectExpr(
            "member AS own", "point", "group", "group AS start"
        )
    )
    spatial_index = SpatialIndex(initial, "group", CENTRES_PER_TASK)
    centroids = spatial_index.groups.selectExpr(
        "group", "population", "CAST(NULL AS array<double>) AS mean"
    )
    assignments = initial
    for _ in range(max_moves):
        updated = centroids.join(_compute_group_means(assignments), "group", "left")
        centroids = store(
            updated.selectExpr(
                "group", "population", "coalesce(new_mean, mean) AS mean"
            )
        )
        prev_assignments = assignments
        assignments = store(_place(spatial_index, centroids))
        if assignments.join(
            prev_assignments.select("own", "group"), ["own", "group"], "left_anti"
        ).isEmpty():
            break
    return assignments.selectExpr("own AS member", "group", "distance")


def _sort_axes_by_variance(points: DataFrame) -> DataFrame:
    """Sort the dimensions by descending variance, since the spatial index uses only the first two."""
    by_axis = points.selectExpr("posexplode(point) AS (axis, value)").groupBy("axis")
    variances = by_axis.agg(expr("float(var_pop(value)) AS width")).orderBy(
        desc("width"), "axis"
    )
    axis_order = [axis for axis, _ in variances.collect()]
    return points.withColumn(
        "point", transform(lit(axis_order), lambda axis: get("point", axis))
    )


def _compute_group_means(assignments: DataFrame) -> DataFrame:
    """Compute each group's mean, keeping it exact for identical values so that rounding cannot affect tie-breaking."""
    constant_mean = when(F.min("value") == F.max("value"), F.min("value"))
    return (
        assignments.selectExpr("group", "posexplode(point) AS (axis, value)")
        .groupBy("group", "axis")
        .agg(
            constant_mean.otherwise(deterministic_sum(col("value")) / count("*")).alias(
                "mean"
            )
        )
        .groupBy("group")
        .agg(expr("sort_array(collect_list(struct(axis, mean))).mean AS new_mean"))
    )


def _place(districts: SpatialIndex, centres: DataFrame) -> DataFrame:
    """Assign each member to its nearest centroid, returning ``own`` (the member), ``point``, ``group`` and ``distance``."""
    x, y = "mean[0]", "coalesce(get(mean, 1), 0D)"
    district_centroids = centres.groupBy("population").agg(
        expr("sort_array(collect_list(struct(group, mean))) AS centres"),
        expr(f"array(min({x}), min({y}), max({x}), max({y})) AS box"),
    )
    candidates_udf = make_block_udf(_find_nearest_candidates)
    local_candidates = store(
        districts.blocks.meet(district_centroids)
        .frame.withColumn(
            "offers", candidates_udf("points", "centres.group", "centres.mean")
        )
        .withColumn(
            "search",
            make_block_udf(_compute_search_bbox, VECTOR_TYPE)("points", "offers"),
        )
        .drop("centres", "box")
    )
    overlaps = join_lookup(
        districts.visits(local_candidates, district_centroids),
        local_candidates,
        BLOCK_KEY,
    )
    overlaps = join_lookup(
        overlaps,
        district_centroids.selectExpr("population AS district", "centres"),
        ["district"],
    )
    neighbour_candidates = overlaps.select(
        *BLOCK_KEY,
        candidates_udf("points", "centres.group", "centres.mean", "offers").alias(
            "offers"
        ),
    )
    nearest_groups = (
        neighbour_candidates.union(local_candidates.select(*BLOCK_KEY, "offers"))
        .selectExpr(*BLOCK_KEY, "explode(offers) AS offer")
        .selectExpr(
            *BLOCK_KEY,
            "int(offer[0]) AS place",
            "bigint(offer[1]) AS group",
            "offer[2] AS error",
        )
        .selectExpr(
            "*", "min(error) OVER (PARTITION BY population, block_no, place) AS least"
        )
        .filter(col("error") <= col("least") * (1 + TIE_TOLERANCE))
        .groupBy(*BLOCK_KEY, "place")
        .agg(
            F.min("group").alias("group"),
            sqrt(min_by("error", "group")).alias("distance"),
        )
    )
    members = local_candidates.selectExpr(
        *BLOCK_KEY, "posexplode(arrays_zip(members, points)) AS (place, entry)"
    )
    assignments = members.join(nearest_groups, [*BLOCK_KEY, "place"])
    return assignments.selectExpr(
        "entry.members.own", "entry.points AS point", "group", "distance"
    )


def _find_nearest_candidates(
    points: np.ndarray,
    groups: np.ndarray,
    means: np.ndarray,
    to_beat: np.ndarray | None = None,
) -> np.ndarray:
    """Return (index, nearest group, squared distance) for each point that has no closer candidate in ``to_beat``."""
    labels = nearest(points, means)
    errors = squared_norms(points - means[labels])
    candidates = np.column_stack([np.arange(len(points)), groups[labels], errors])
    return (
        candidates
        if to_beat is None
        else candidates[errors <= to_beat[:, 2] * (1 + TIE_TOLERANCE)]
    )


def _compute_search_bbox(points: np.ndarray, offers: np.ndarray) -> np.ndarray:
    return box_around(points, np.sqrt(offers[:, 2] * (1 + TIE_TOLERANCE)))
