"""End-to-end segmentation pipeline, from brand mixes to cluster assignments and quality metrics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, map_from_arrays

from shelfshare.config import SegmentationConfig
from shelfshare.functions.text import text_array
from shelfshare.operators.joins import join_lookup
from shelfshare.operators.units import UNIT_KEY, units_to_fact
from shelfshare.segmentation import kmeans, pca
from shelfshare.segmentation.blocks import PointBlocks
from shelfshare.segmentation.features import Features, build_features
from shelfshare.segmentation.silhouette import (
    label_and_summarise,
    compute_mean_silhouettes,
)


@dataclass(frozen=True, eq=False)
class Segmentation:
    """K-means segmentation of materialized ``mixes``, optionally fitted per value of the ``by`` column.

    Steps are evaluated lazily and cached, so requesting the component scores does not fit k-means,
    and all results come from the same clustering. Cluster IDs start at 0 and are ordered by
    cluster mean. If ``by`` is set, it is the first column of every result.
    """

    mixes: DataFrame
    settings: SegmentationConfig = SegmentationConfig()
    by: str | None = None

    def explained_variance(self) -> DataFrame:
        """Return the ``cumulative_percent`` of explained variance for each ``component``."""
        components = (
            self._points.frame.filter("block_no = 0")
            if self.settings.components
            else self._components
        )
        return self._named(pca.explained_variance(components))

    def points(self) -> DataFrame:
        """Return each member with the feature vector (``point``) used for clustering."""
        return self._named(_explode_blocks(self._points))

    def as_mixes(self) -> DataFrame:
        """Return the component scores as input for another segmentation, with components in place of brands."""
        return (
            self.points()
            .withColumn("mix", map_from_arrays(self._component_names, "point"))
            .drop("point")
        )

    def scores_keeping(self, fraction: float) -> DataFrame:
        """Return a ``score`` per member and component, using the fewest components that explain ``fraction`` of the variance."""
        return self._named(
            _explode_blocks(
                pca.project_by_variance(self._shares, self._components, fraction)
            )
            .selectExpr("*", "posexplode(point) AS (place, score)")
            .selectExpr(
                "* EXCEPT (point, place, score)", "place + 1 AS component", "score"
            )
        )

    def error_curve(self) -> DataFrame:
        """Return the total ``squared_error`` and an ``is_knee`` flag for each candidate ``k``."""
        return self._named(kmeans.compute_error_curves(self._candidates))

    def members(self) -> DataFrame:
        """Return each member with its ``point``, ``cluster_id``, cluster mean (``centre``) and ``k``."""
        return self._named(self._members)

    def scored_members(self, quality: DataFrame | None = None) -> DataFrame:
        """Return ``members`` with their segmentation's ``silhouette``, reusing a precomputed ``quality`` if given."""
        silhouettes = (self.quality() if quality is None else quality).drop("k")
        if self.by is None:
            return self.members().withColumn("silhouette", silhouettes.scalar())
        return join_lookup(self.members(), silhouettes, [self.by])

    def centres(self) -> DataFrame:
        """Return each cluster's ``size`` and ``centre``, with the feature names in ``axes``."""
        if self.settings.components:
            models = self._models.withColumn("axes", self._component_names)
        else:
            models = join_lookup(
                self._models,
                self._features.brands.toDF("population", "axes"),
                ["population"],
            )
        clusters = models.selectExpr(
            "population", "axes", "posexplode(clusters) AS (cluster_id, one)"
        )
        return self._named(
            clusters.selectExpr(
                "population", "cluster_id", "one.size", "axes", "one.mean AS centre"
            )
        )

    def quality(self) -> DataFrame:
        """Return ``k`` and the mean ``silhouette``, which is null for a single cluster."""
        return self._named(
            compute_mean_silhouettes(
                self._labelled, max(self._ks), self.settings.silhouette_cells
            )
        )

    def _named(self, df: DataFrame) -> DataFrame:
        if self.by is None:
            return df.drop("population")
        return df.withColumnRenamed("population", self.by)

    @property
    def _ks(self) -> Sequence[int]:
        return (
            [self.settings.k] if self.settings.k else range(1, self.settings.max_k + 1)
        )

    @property
    def _component_names(self) -> Column:
        """Component names (``pc1``, ``pc2``, ...), zero-padded as needed to sort lexicographically."""
        num_components = self.settings.components
        return text_array(
            f"pc{i + 1:0{len(str(num_components))}d}" for i in range(num_components)
        )

    @cached_property
    def _features(self) -> Features:
        return build_features(self.mixes, self.by, self.settings.max_brands)

    @cached_property
    def _shares(self) -> PointBlocks:
        return PointBlocks.pack(self._features, self.settings.scaled)

    @cached_property
    def _components(self) -> DataFrame:
        return pca.fit_pca(self._shares)

    @cached_property
    def _points(self) -> PointBlocks:
        if not self.settings.components:
            return self._shares.stored()
        # The PCA fit and the projection reuse the same shuffle, so the shares are never materialized.
        return pca.project(
            self._shares, self._components, self.settings.components
        ).stored("variances")

    @cached_property
    def _candidates(self) -> DataFrame:
        """One model per candidate k, each fitted on all points."""
        settings = self.settings
        initial_models = kmeans.init_models(
            self._points, self._ks, settings.restarts, settings.seed
        )
        return kmeans.fit_until_converged(
            self._points, initial_models, sum(self._ks), settings.max_passes
        )

    @cached_property
    def _models(self) -> DataFrame:
        selected = (
            self._candidates
            if self.settings.k
            else kmeans.select_model_at_knee(self._candidates, self.settings.fallback_k)
        )
        return kmeans.sort_clusters(selected)

    @cached_property
    def _labelled(self) -> PointBlocks:
        return label_and_summarise(
            self._points, self._models, self.settings.silhouette_cells
        )

    @cached_property
    def _members(self) -> DataFrame:
        exploded = self._labelled.frame.selectExpr(
            "population",
            "means",
            "inline(arrays_zip(members, points, labels)) AS (member, point, cluster_id)",
        )
        return exploded.selectExpr(
            "population",
            "member.*",
            "point",
            "cluster_id",
            "means[cluster_id] AS centre",
            "size(means) AS k",
        )


def with_clusters(
    units: DataFrame, members: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``cluster_id`` to each unit by joining ``members`` on ``scope_cols`` and the unit key."""
    join_keys = [*scope_cols, *UNIT_KEY]
    return units.join(members.select(*join_keys, "cluster_id"), join_keys)


def build_cluster_profiles(units: DataFrame, segmentation: Segmentation) -> DataFrame:
    """Return each cluster's size, mean share and mean index per brand, for a segmentation on raw shares."""
    if (
        segmentation.settings.components
        or segmentation.settings.scaled
        or segmentation.by
    ):
        raise ValueError(
            "profiles need one segmentation on unscaled shares without projection"
        )
    mean_indexes = (
        units_to_fact(
            with_clusters(units, segmentation.members()), extra=["cluster_id"]
        )
        .groupBy("cluster_id", "brand")
        .agg(expr("avg(brand_index) AS mean_index"))
    )
    return (
        segmentation.centres()
        .selectExpr(
            "cluster_id",
            "size AS units",
            "inline(arrays_zip(axes, centre)) AS (brand, mean_share)",
        )
        .join(mean_indexes, ["cluster_id", "brand"], "left")
    )


def _explode_blocks(blocks: PointBlocks) -> DataFrame:
    exploded = blocks.frame.selectExpr(
        "population", "inline(arrays_zip(members, points)) AS (member, point)"
    )
    return exploded.selectExpr("population", "member.*", "point")
