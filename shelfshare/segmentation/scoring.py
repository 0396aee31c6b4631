"""Assign stores to the clusters of a saved segmentation without refitting."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    sort_array,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from shelfshare.functions.numbers import euclidean_distance
from shelfshare.functions.text import text_array


@dataclass(frozen=True)
class SegmentModel:
    """Centroids over unscaled sales shares, ordered by ``cluster_id``, with the brand for each dimension."""

    brands: list[str]
    centres: list[list[float]]

    @classmethod
    def load(cls, centroids: DataFrame) -> SegmentModel:
        """Load the saved ``Segmentation.centres()`` of a single segmentation fitted on unscaled, unprojected shares."""
        rows = centroids.orderBy("cluster_id").collect()
        if [row.cluster_id for row in rows] != list(range(len(rows))):
            raise ValueError("expected the centres of one segmentation")
        return cls(rows[0].axes if rows else [], [row.centre for row in rows])

    def place(self, mixes: DataFrame) -> DataFrame:
        """Replace each ``mix`` with the nearest ``cluster_id`` and its ``distance``.

        Returns no rows if the model has no clusters. Brands not seen during fitting are ignored.
        This is a stateless projection, so it also works on streaming DataFrames.
        """

        def build_candidate(centroid: Column, cluster_id: Column) -> Column:
            return struct(
                euclidean_distance(col("point"), centroid).alias("distance"),
                cluster_id.alias("cluster_id"),
            )

        point = transform(
            text_array(self.brands),
            lambda brand: zeroifnull(try_element_at("mix", brand)),
        )
        candidates = transform(
            lit(self.centres).cast("array<array<double>>"), build_candidate
        )
        return (
            mixes.withColumn("point", explode(array(point)))
            .withColumn("nearest", explode(F.slice(sort_array(candidates), 1, 1)))
            .selectExpr(
                "* EXCEPT (mix, point, nearest)",
                "nearest.cluster_id",
                "nearest.distance",
            )
        )
