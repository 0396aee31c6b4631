"""Evaluate price zones as clusters: how well they separate brand mixes, and which stores fit another zone better."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from shelfshare.config import SegmentationConfig
from shelfshare.functions.numbers import euclidean_distance, deterministic_sum
from shelfshare.operators.joins import join_lookup, materialize_lookup
from shelfshare.operators.numbering import add_row_index
from shelfshare.segmentation import kmeans, regrouping
from shelfshare.segmentation.blocks import PointBlocks, make_block_udf
from shelfshare.segmentation.districts import SpatialSilhouette
from shelfshare.segmentation.features import (
    Features,
    build_features,
    build_store_mixes,
    build_unit_mixes,
)
from shelfshare.segmentation.geometry import sum_by_label
from shelfshare.segmentation.segment import Segmentation
from shelfshare.workspace import materialize


def compute_zone_silhouettes(
    units: DataFrame, settings: SegmentationConfig = SegmentationConfig()
) -> DataFrame:
    """Return each price zone's size and mean silhouette on the leading components, plus the mean over all units."""
    points = Segmentation(
        materialize(build_unit_mixes(units, ["price_zone"])), settings
    ).points()
    zones = materialize(
        SpatialSilhouette(points, "price_zone", settings.silhouette_cells).silhouettes()
    )
    overall = zones.select(
        when(count("*") > 1, deterministic_sum(col("total")) / F.sum("size"))
    ).scalar()
    return zones.withColumn("overall_silhouette", overall).selectExpr(
        "price_zone",
        "size AS units",
        "if(overall_silhouette IS NULL, NULL, total / size) AS zone_silhouette",
        "overall_silhouette",
    )


def refine_zones(
    sales: DataFrame,
    max_moves: int = 20,
    settings: SegmentationConfig = SegmentationConfig(),
) -> DataFrame:
    """Run k-means initialised from the current price zones and return each store's fitted zone.

    Stores are reassigned to the nearest zone centroid for ``max_moves`` iterations, or until convergence.
    Ties go to the first zone by name, and a zone that becomes empty keeps its previous centroid.
    ``distance`` is measured to the centroid used in the final assignment.

    Any number of zones is supported: few centroids are broadcast, while many are searched by spatial partition.
    """
    if max_moves < 1:
        raise ValueError("stores must be placed at least once")
    mixes = materialize(build_store_mixes(sales, ["price_zone"]))
    indexed_zones = add_row_index(
        mixes.select("price_zone").distinct(), "zone", "price_zone"
    )
    zones, metrics = materialize_lookup(indexed_zones, count="count(*)")
    features = build_features(
        join_lookup(mixes, zones, ["price_zone"]), max_brands=settings.max_brands
    )
    if metrics["count"] <= regrouping.CENTRES_PER_TASK:
        stores = _refine_with_broadcast(features, metrics["count"], max_moves)
    else:
        points = features.points.selectExpr(
            "member", "shares AS point", "member.zone AS group"
        )
        stores = regrouping.reassign_groups(points, max_moves).withColumnRenamed(
            "group", "zone"
        )
    fitted = join_lookup(
        stores, zones.withColumnRenamed("price_zone", "fitted_zone"), ["zone"]
    )
    return fitted.select(
        "member.store_number", "member.price_zone", "fitted_zone", "distance"
    )


def _refine_with_broadcast(
    features: Features, zone_count: int, max_moves: int
) -> DataFrame:
    """Refine zones by broadcasting all centroids, so the stores are shuffled only once."""
    shares = PointBlocks.pack(features).stored()

    def count_and_sum_by_zone(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return sum_by_label(
            labels, np.column_stack([np.ones(len(points)), points]), zone_count
        )

    centroids = shares.reduce(
        make_block_udf(count_and_sum_by_zone)("points", "members.zone"), sum
    ).selectExpr(
        "population",
        """transform(summary, zone -> concat(
               array(double(size(summary))),
               transform(slice(zone, 2, size(zone)), total -> total / zone[0]))) AS starts""",
    )
    # Run one pass fewer, because the final assignment below counts as the last iteration.
    models = kmeans.run_lloyd_iterations(
        shares,
        kmeans.build_models_from_centroids(centroids),
        zone_count,
        passes=max_moves - 1,
    )
    zip_expr = "arrays_zip(members, points, labels, transform(labels, label -> clusters[label].mean))"
    stores = kmeans.assign(shares, models).frame.selectExpr(
        f"inline({zip_expr}) AS (member, point, zone, mean)"
    )
    return stores.select(
        "member",
        "zone",
        euclidean_distance(col("point"), col("mean")).alias("distance"),
    )
