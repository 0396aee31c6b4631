"""Silhouette scores for a grouping defined in the data, which may have any number of groups.

Groups are ordered along a Z-order curve and split into spatial partitions called *districts*. Each block of points
is first compared with its own district, which gives a bounding box that must contain the mean of any closer
group. The block then traverses a tree of district bounding boxes, one join per level, and is compared only with
the overlapping districts. Well-separated groups therefore need only a few comparisons each, however many there are.

Bounding boxes use two dimensions. Dropping the others can only reduce distances, so no closer group is missed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    size,
    struct,
    try_divide,
    zeroifnull,
)

from shelfshare.functions.numbers import deterministic_sum
from shelfshare.operators.joins import (
    broadcast_if_small,
    join_lookup,
    materialize_lookup,
)
from shelfshare.operators.numbering import add_row_index
from shelfshare.segmentation.blocks import VECTOR_TYPE, PointBlocks, make_block_udf
from shelfshare.segmentation.cells import MEAN, merge_cells, build_cell_summaries
from shelfshare.segmentation.silhouette import (
    DISTANCE_TOLERANCE,
    mean_distances,
    compute_silhouette_scores,
)
from shelfshare.workspace import materialize

GROUPS_PER_DISTRICT = 32
BRANCHES = 32
_CURVE_BITS = 30
# A bounding box is an array of [min x, min y, max x, max y].
_BBOX_OVERLAP_EXPR = "box[0] <= search[2] AND box[1] <= search[3] AND box[2] >= search[0] AND box[3] >= search[1]"
BLOCK_KEY = ["population", "block_no"]


@dataclass(frozen=True, eq=False)
class SpatialIndex:
    """Spatial index over materialized rows with a ``point``, grouped by the ``group`` column, which must not be null."""

    points: DataFrame
    group: str
    groups_per_district: int

    @property
    def groups(self) -> DataFrame:
        """One row per group with its ``label``, ``size`` and district (in the ``population`` column)."""
        return self._measured[0]

    def visits(self, query_blocks: DataFrame, districts: DataFrame) -> DataFrame:
        """Pair each block with every other ``district`` whose ``box`` overlaps the block's ``search`` box."""
        levels = [districts.selectExpr("population AS district", "box")]
        while BRANCHES ** len(levels) < self.blocks.populations:
            parent_bbox = expr(
                "array(min(box[0]), min(box[1]), max(box[2]), max(box[3])) AS box"
            )
            levels.append(
                levels[-1]
                .groupBy(expr(f"district div {BRANCHES} AS district"))
                .agg(parent_bbox)
            )
        candidates = query_blocks.selectExpr(*BLOCK_KEY, "search", "0L AS district")
        for level in reversed(levels):
            children = f"explode(sequence(district * {BRANCHES}, (district + 1) * {BRANCHES} - 1)) AS district"
            candidates = join_lookup(
                candidates.selectExpr(*BLOCK_KEY, "search", children),
                level,
                ["district"],
            ).filter(_BBOX_OVERLAP_EXPR)
        return candidates.filter("district <> population").select(
            *BLOCK_KEY, "district"
        )

    @cached_property
    def _measured(self) -> tuple[DataFrame, dict[str, int]]:
        """The group lookup table and the statistics needed to build the blocks."""
        axes = {"x": "point[0]", "y": "coalesce(get(point, 1), 0D)"}
        # Unlike a floating-point mean, the midpoint of min and max does not depend on row order.
        midpoints = (
            expr(f"min({value}) / 2 + max({value}) / 2 AS {axis}")
            for axis, value in axes.items()
        )
        size_aggs = count("*").alias("size"), F.max(size("point")).alias("width")
        groups = materialize(
            self.points.groupBy(self.group).agg(*size_aggs, *midpoints)
        )
        ranges = groups.selectExpr(
            *(f"array(min({axis}), max({axis}) - min({axis}))" for axis in axes)
        ).first()
        grid_coords = {
            f"{axis}_step": floor(
                zeroifnull(try_divide(col(axis) - low, lit(span)))
                * (2**_CURVE_BITS - 1)
            )
            for axis, (low, span) in zip(axes, ranges)
        }
        z_order = expr(
            f"""aggregate(sequence({_CURVE_BITS - 1}, 0), 0L,
                                     (place, bit) -> 4 * place + 2 * getbit(x_step, bit) + getbit(y_step, bit))"""
        )
        indexed = add_row_index(
            groups.withColumns(grid_coords).withColumn("curve", z_order),
            "label",
            "curve",
            "x",
            self.group,
        )
        district_expr = f"label div {self.groups_per_district} AS population"
        districts = indexed.selectExpr(
            self.group, "size", "width", "label", district_expr
        )
        with_sizes = districts.selectExpr(
            "*", "sum(size) OVER (PARTITION BY population) AS population_size"
        )
        stat_exprs = {
            "points": "coalesce(sum(size), 0)",
            "largest": "coalesce(max(population_size), 0)",
        }
        return materialize_lookup(
            with_sizes,
            groups="count(*)",
            dimensions="coalesce(max(width), 0)",
            **stat_exprs,
        )

    @cached_property
    def blocks(self) -> PointBlocks:
        """The point blocks, partitioned by district. Their ``members`` hold ``label`` instead of the group column."""
        groups, stats = self._measured
        member = struct(
            *(
                name
                for name in self.points.columns
                if name not in ("point", self.group)
            ),
            "label",
        )
        members = join_lookup(self.points, groups, [self.group]).withColumn(
            "member", member
        )
        num_districts = math.ceil(stats["groups"] / self.groups_per_district)
        return PointBlocks.of(
            members,
            num_districts,
            stats["points"],
            stats["largest"],
            stats["dimensions"],
        ).stored()


@dataclass(frozen=True, eq=False)
class SpatialSilhouette:
    """Compute per-group silhouette scores using a ``SpatialIndex``."""

    points: DataFrame
    group: str
    cells_per_group: int

    def silhouettes(self) -> DataFrame:
        """Return each group with its ``size`` and the ``total`` of its points' silhouette scores."""
        candidates = join_lookup(self.visits(), self._at_home.frame, BLOCK_KEY)
        candidates = join_lookup(
            candidates,
            self._districts.selectExpr("population AS district", "summary"),
            ["district"],
        )
        closer_distances = make_block_udf(_find_closer_groups)(
            "points", "members.label", "summary", expr("distances[1]")
        )
        distance_updates = (
            candidates.select(*BLOCK_KEY, explode(closer_distances).alias("gain"))
            .groupBy(*BLOCK_KEY, expr("int(gain[0]) AS place"))
            .agg(expr("min(gain[1]) AS distance"))
            .groupBy(*BLOCK_KEY)
            .agg(expr("collect_list(struct(place, distance)) AS gains"))
        )
        totals = (
            self._at_home.frame.join(distance_updates, BLOCK_KEY, "left")
            .withColumn("gains", coalesce("gains", array()))
            .withColumn(
                "scores",
                make_block_udf(_compute_block_silhouettes, VECTOR_TYPE)(
                    "distances", "gains.place", "gains.distance"
                ),
            )
            .selectExpr("inline(arrays_zip(members.label, scores)) AS (label, score)")
            .groupBy("label")
            .agg(deterministic_sum(col("score")).alias("total"))
        )
        return totals.join(self._map.groups, "label").select(
            self.group, "size", "total"
        )

    def visits(self) -> DataFrame:
        """Pair each block with every other ``district`` that may contain a closer group for one of its points."""
        return self._map.visits(self._at_home.frame, self._districts)

    @cached_property
    def _map(self) -> SpatialIndex:
        return SpatialIndex(self.points, self.group, GROUPS_PER_DISTRICT)

    @cached_property
    def _districts(self) -> DataFrame:
        cells = build_cell_summaries(
            self._map.blocks, col("members.label"), self.cells_per_group
        )
        return broadcast_if_small(
            cells.withColumn(
                "box", make_block_udf(_compute_means_bbox, VECTOR_TYPE)("summary")
            )
        )

    @cached_property
    def _at_home(self) -> PointBlocks:
        """The blocks with ``distances`` within their own district and a ``search`` bounding box for closer groups."""
        joined = self._map.blocks.meet(self._districts)
        with_distances = joined.with_column(
            "distances",
            make_block_udf(mean_distances)("points", "members.label", "summary"),
        )
        search_bbox = make_block_udf(box_around, VECTOR_TYPE)(
            "points", expr("distances[1]")
        )
        return with_distances.with_column("search", search_bbox).stored(
            "distances", "search"
        )


def box_around(points: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Return a 2D bounding box that covers the given radius around each point."""
    xy = np.pad(points, ((0, 0), (0, 1)))[:, :2]
    padded_radii = radii[:, None] + DISTANCE_TOLERANCE * (radii[:, None] + abs(xy))
    return np.concatenate(
        [(xy - padded_radii).min(axis=0), (xy + padded_radii).max(axis=0)]
    )


def _compute_means_bbox(cells: np.ndarray) -> np.ndarray:
    means = merge_cells([cells], limit=1)[:, MEAN]
    return box_around(means, np.zeros(len(means)))


def _find_closer_groups(
    points: np.ndarray, labels: np.ndarray, cells: np.ndarray, to_beat: np.ndarray
) -> np.ndarray:
    """Return an (index, distance) row for each point whose distance to one of these groups is below ``to_beat``."""
    distances = mean_distances(points, labels, cells, to_beat)[1]
    indices = np.flatnonzero(distances < to_beat)
    return np.column_stack([indices, distances[indices]])


def _compute_block_silhouettes(
    distances: np.ndarray, places: np.ndarray, nearer: np.ndarray
) -> np.ndarray:
    intra_group, nearest_other = distances.copy()
    nearest_other[places] = nearer
    return compute_silhouette_scores(intra_group, nearest_other)
