"""Queries that segment stores by brand mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfshare.config import SegmentationConfig, Settings
from shelfshare.operators.units import UNIT_KEY
from shelfshare.plans import segmentation as jobs
from shelfshare.plans.chain import Chain
from shelfshare.segmentation import features, segment, zones
from shelfshare.sources.outputs import OutputFolder
from shelfshare.workspace import materialize

DEFAULT_K = 5


def scale_sales_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each brand's sales share to [0, 1] across stores, so small and large brands have equal weight."""
    return features.compute_scaled_shares(_load_brand_mixes(spark, data_dir))


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variance in brand mix explained by the leading principal components."""
    return _build_segmentation(
        spark, data_dir, SegmentationConfig()
    ).explained_variance()


def pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each store's brand mix onto the first two principal components."""
    settings = SegmentationConfig()
    return (
        _build_segmentation(spark, data_dir, settings)
        .points()
        .selectExpr(*UNIT_KEY, *jobs.component_columns(settings))
    )


def pca_scores_by_variance(
    spark: SparkSession, data_dir: str, fraction: float = 0.8
) -> DataFrame:
    """Project the scaled brand mixes onto enough components to retain ``fraction`` of the variance."""
    return _build_segmentation(
        spark, data_dir, SegmentationConfig(scaled=True)
    ).scores_keeping(fraction)


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-means squared error on two components for each k up to 25, and find the curve's knee."""
    return _build_segmentation(spark, data_dir, SegmentationConfig()).error_curve()


def kmeans_fixed_k(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Return each store's cluster and centroid from k-means with ``k`` clusters on two components."""
    settings = SegmentationConfig(k=k)
    score_cols = jobs.component_columns(settings)
    centroid_cols = jobs.component_columns(settings, "centre", "centre_")
    return (
        _build_segmentation(spark, data_dir, settings)
        .members()
        .selectExpr(*UNIT_KEY, *score_cols, "cluster_id", *centroid_cols)
    )


def segment_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default segmentation: two-component PCA, then k-means with k chosen at the knee."""
    return _segment_units(spark, data_dir, SegmentationConfig())


def segment_raw_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment stores on all raw brand shares, without scaling or PCA."""
    return _segment_units(spark, data_dir, SegmentationConfig(components=0))


def segment_scaled_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment stores on all brand shares scaled to [0, 1], without PCA."""
    return _segment_units(
        spark, data_dir, SegmentationConfig(scaled=True, components=0)
    )


def segment_scaled_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment stores on two principal components of the scaled brand shares."""
    return _segment_units(spark, data_dir, SegmentationConfig(scaled=True))


def segment_each_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each state separately with its own k, using components fitted on the whole chain."""
    chain = Chain(spark, data_dir)
    output = OutputFolder.scratch(spark, "state-segments")
    return jobs.segment_on_common_components(
        chain.stored_units, chain.settings.segmenting, output, by="state"
    )


def cluster_profiles(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Cluster stores on all brand shares and return each cluster's size, mean brand mix and mean index."""
    units_df = Chain(spark, data_dir).stored_units
    segmentation = segment.Segmentation(
        features.build_unit_mixes(units_df), SegmentationConfig(components=0, k=k)
    )
    return segment.build_cluster_profiles(units_df, segmentation)


def write_by_cluster(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Write the store table as one output per cluster and read the outputs back."""
    chain = Chain(spark, data_dir, Settings(segmenting=SegmentationConfig(k=k)))
    return jobs.write_by_cluster(chain, OutputFolder.scratch(spark, "clusters"))


def assign_new_stores(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Segment the existing stores, then assign new stores to those segments using the saved model."""
    chain = Chain(spark, data_dir, Settings(segmenting=SegmentationConfig(k=k)))
    return jobs.assign_new_stores(chain, OutputFolder.scratch(spark, "segment-model"))


def price_zone_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores that measure how well price zones separate stores by brand mix."""
    return zones.compute_zone_silhouettes(Chain(spark, data_dir).units)


def refine_price_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best-fitting zone for each store's brand mix, using k-means initialised from the existing zones."""
    return zones.refine_zones(Chain(spark, data_dir).sales)


def _load_brand_mixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(features.build_unit_mixes(Chain(spark, data_dir).units))


def _build_segmentation(
    spark: SparkSession, data_dir: str, settings: SegmentationConfig
) -> segment.Segmentation:
    return segment.Segmentation(_load_brand_mixes(spark, data_dir), settings)


def _segment_units(
    spark: SparkSession, data_dir: str, settings: SegmentationConfig
) -> DataFrame:
    return jobs.segment_units(
        Chain(spark, data_dir).stored_units,
        settings,
        OutputFolder.scratch(spark, "segments"),
    )
