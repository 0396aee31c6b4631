"""Tests for segmentation components, using synthetic points and blocks small enough to exercise every merge step."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector

from shelfshare.config import SegmentationConfig
from shelfshare.operators import joins
from shelfshare.segmentation import blocks, districts, geometry, kmeans, regrouping
from shelfshare.segmentation.features import build_features
from shelfshare.segmentation.knee import with_knee
from shelfshare.segmentation.scoring import SegmentModel
from shelfshare.segmentation.segment import Segmentation
from shelfshare.segmentation.zones import refine_zones, compute_zone_silhouettes
from tests import brute_force
from tests.comparing import collect_sorted_rows


def mixes(spark, **populations: np.ndarray):
    rows = [
        {
            "area": area,
            "id": point_id,
            "mix": [(f"B{n:02}", share) for n, share in enumerate(point)],
        }
        for area, points in populations.items()
        for point_id, point in enumerate(points)
    ]
    schema = pa.schema(
        {
            "area": pa.string(),
            "id": pa.int64(),
            "mix": pa.map_(pa.string(), pa.float64()),
        }
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def make_clustered_points(num_clusters: int, num_points: int) -> np.ndarray:
    """Generate points assigned round-robin to well-separated clusters."""
    return np.eye(8)[np.arange(num_points) % num_clusters] + np.random.default_rng(
        num_points
    ).normal(0, 0.05, (num_points, 8))


@pytest.fixture
def tiny_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_SIZE", 200)
    monkeypatch.setattr(blocks, "FAN_IN", 4)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.integers(0, 12).map(float), max_size=12), min_size=60, max_size=60
    )
)
def test_knee_matches_reference_implementation(spark, random_curves):
    curves = [
        [100.0, 40.0, 10.0, 8.0, 6.0, 5.0],
        [0.3, 0.2, 0.1],
        *random_curves,
        *(sorted(c, reverse=True) for c in random_curves),
    ]
    rows = with_knee(
        spark.createDataFrame(pa.table({"curve": curves})), "curve"
    ).collect()
    assert [row.knee for row in rows] == [3, None, *map(brute_force.knee, curves[2:])]


def test_k_is_selected_per_population(spark, tiny_blocks, monkeypatch, configure):
    # Disable broadcasting to force a shuffle join between models and blocks.
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    populations = {
        "huge": make_clustered_points(6, 3_000),
        "small": make_clustered_points(4, 80),
        "pair": np.eye(2),
        "copies": [[0.1, 0.9]] * 500,
    }
    scored_pdf = (
        Segmentation(
            mixes(spark, **populations), SegmentationConfig(components=0), "area"
        )
        .scored_members()
        .toPandas()
    )
    assert scored_pdf.groupby("area").k.first().to_dict() == {
        "huge": 6,
        "small": 4,
        "pair": 1,
        "copies": 1,
    }
    assert scored_pdf[scored_pdf.k == 1].silhouette.isna().all()
    for area in ("huge", "small"):
        members_pdf = scored_pdf[scored_pdf.area == area].sort_values("id")
        labels = members_pdf.cluster_id.to_numpy()
        k = members_pdf.k.iloc[0]
        assert len(set(zip(labels, members_pdf.id % k))) == k
        expected = brute_force.silhouette_scores(populations[area], labels).mean()
        assert members_pdf.silhouette.iloc[0] == pytest.approx(expected, abs=0.005)


def test_results_are_independent_of_row_order_and_other_populations(spark, tiny_blocks):
    points = np.random.default_rng(0).dirichlet(np.arange(1, 7), 700)
    single_population_df = mixes(spark, mine=points)
    multi_population_df = mixes(
        spark, other=make_clustered_points(3, 1_500), mine=points
    ).repartition(5, "id")
    single_rows, multi_rows = (
        collect_sorted_rows(
            Segmentation(df, SegmentationConfig(k=4), "area")
            .members()
            .where("area = 'mine'")
        )
        for df in (single_population_df, multi_population_df)
    )
    assert single_rows == multi_rows
    expected = brute_force.principal_components(points)[0][:, :2]
    np.testing.assert_allclose(
        [point for _, _, point, *_ in single_rows], expected, atol=1e-12
    )


def test_kmeans_converges_from_coarse_initialisation(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "SEED_CELLS", 1)
    points = np.random.default_rng(1).dirichlet(np.ones(5), 1_500)
    members_pdf = (
        Segmentation(mixes(spark, all=points), SegmentationConfig(components=0, k=5))
        .members()
        .toPandas()
    )
    brute_force.assert_kmeans_invariants(
        points, members_pdf.sort_values("id").cluster_id.to_numpy(), 5
    )


def test_error_curve_fits_every_k_on_all_points(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "SEED_CELLS", 1)
    points = np.random.default_rng(1).dirichlet(np.ones(3), 1_500)
    curve_df = Segmentation(
        mixes(spark, all=points), SegmentationConfig(components=0, max_k=10)
    ).error_curve()
    assert all(
        inertia <= 1.1 * brute_force.best_kmeans_inertia(points, k)
        for k, inertia in collect_sorted_rows(curve_df, "k", "squared_error")
    )


def test_raises_when_model_does_not_converge(spark):
    with pytest.raises(ValueError, match="not settled"):
        Segmentation(
            mixes(spark, all=make_clustered_points(3, 30)),
            SegmentationConfig(components=0, k=3, max_passes=1),
        ).members()


def test_empty_clusters_are_reseeded_at_distant_points(spark):
    point_blocks = blocks.PointBlocks.pack(
        build_features(mixes(spark, all=[[0.0], [0.1], [5.0], [9.0]]))
    )
    initial_centroids_df = spark.sql(
        "SELECT 'all' AS population, array(array(3D, 0D), array(3D, 99D), array(3D, 99D)) AS starts"
    )
    converged_df = kmeans.sort_clusters(
        kmeans.fit_until_converged(
            point_blocks,
            kmeans.build_models_from_centroids(initial_centroids_df),
            most_clusters=3,
            max_passes=9,
        )
    )
    assert collect_sorted_rows(converged_df, "clusters.size") == [([2, 1, 1],)]


def test_silhouettes_match_reference_for_thousands_of_zones(spark):
    points = np.random.default_rng(3).dirichlet(np.ones(3), 5_000)
    units_df = mixes(spark, all=points).selectExpr(
        "id AS store_number",
        "0L AS dbkey",
        "format_string('%04d', id % 2000) AS price_zone",
        "transform(map_entries(mix), e -> struct(e.key AS brand, 1D AS dollar_sales, e.value AS sales_share)) brands",
    )
    labels = np.arange(5_000) % 2_000
    expected_scores = brute_force.silhouette_scores(points, labels)
    actual = np.array(collect_sorted_rows(compute_zone_silhouettes(units_df)), float)
    np.testing.assert_allclose(
        actual[:, 2],
        np.bincount(labels, expected_scores) / np.bincount(labels),
        atol=1e-9,
    )
    np.testing.assert_allclose(actual[:, 3], expected_scores.mean())


def make_districts(
    spark, points: np.ndarray, zones: np.ndarray
) -> districts.SpatialSilhouette:
    points_df = spark.createDataFrame(
        pa.table(
            {"id": np.arange(len(points)), "zone": zones, "point": points.tolist()}
        )
    )
    return districts.SpatialSilhouette(points_df, "zone", cells_per_group=256)


@pytest.mark.parametrize("dimensions", [1, 3])
def test_pruning_distant_zones_preserves_silhouette_scores(
    spark, monkeypatch, tiny_blocks, dimensions
):
    monkeypatch.setattr(districts, "GROUPS_PER_DISTRICT", 4)
    monkeypatch.setattr(districts, "BRANCHES", 4)
    rng = np.random.default_rng(dimensions)
    zones = np.concatenate(
        [np.arange(201), rng.integers(0, 150, 600), np.zeros(240, int)]
    )
    noise_scale = rng.choice([0.001, 0.02, 0.5], 201)[zones, None]
    points = rng.random((201, dimensions))[zones] + noise_scale * rng.normal(
        size=(len(zones), dimensions)
    )
    score_sums = np.bincount(zones, brute_force.silhouette_scores(points, zones))
    expected = np.column_stack([np.arange(201), np.bincount(zones), score_sums])
    np.testing.assert_allclose(
        collect_sorted_rows(make_districts(spark, points, zones).silhouettes()),
        expected,
        atol=1e-7,
    )


def test_candidate_districts_per_block_stay_bounded_as_zone_count_grows(spark):
    for num_zones in (3_000, 30_000):
        rng = np.random.default_rng(num_zones)
        zones = np.arange(2 * num_zones) // 2
        points = rng.random((num_zones, 2))[zones] + rng.normal(
            0, 0.1 / num_zones**0.5, (2 * num_zones, 2)
        )
        assert (
            0
            < make_districts(spark, points, zones).visits().count()
            < 16 * num_zones / districts.GROUPS_PER_DISTRICT
        )


def test_chunked_nearest_centroid_search_matches_reference(monkeypatch):
    monkeypatch.setattr(geometry, "_MATRIX_CELLS", 50)
    points, centroids = np.random.default_rng(5).random((2, 99, 3))
    assert np.array_equal(
        geometry.nearest(points, centroids),
        brute_force.pairwise_distances(points, centroids).argmin(axis=1),
    )


def test_approximate_silhouette_is_accurate_for_large_clusters(spark):
    points = np.random.default_rng(4).dirichlet(np.ones(3), 12_000)
    scored_pdf = (
        Segmentation(mixes(spark, all=points), SegmentationConfig(k=2))
        .scored_members()
        .toPandas()
        .sort_values("id")
    )
    expected = brute_force.silhouette_scores(
        points, scored_pdf.cluster_id.to_numpy()
    ).mean()
    assert scored_pdf.silhouette.iloc[0] == pytest.approx(expected, abs=0.001)


def test_k_is_at_most_the_number_of_distinct_points(spark, tiny_blocks):
    points = [[0.1, 0.2, 0.7], [0.3, 0.3, 0.4], [0.7, 0.2, 0.1]] * 300
    centroids_df = Segmentation(
        mixes(spark, all=points), SegmentationConfig(k=5)
    ).centres()
    assert collect_sorted_rows(centroids_df, "cluster_id", "size") == [
        (0, 300),
        (1, 300),
        (2, 300),
    ]


def test_duplicate_extreme_outliers_form_one_cluster(spark):
    # When refunds nearly cancel out a store's sales, its sales shares become very large.
    points = np.vstack([make_clustered_points(3, 90), np.full((300, 8), 1e8 / 3)])
    centroids_df = Segmentation(
        mixes(spark, all=points), SegmentationConfig(components=0, k=4)
    ).centres()
    assert collect_sorted_rows(centroids_df, "size") == [(30,), (30,), (30,), (300,)]


def test_identical_points_have_no_principal_components(spark, tiny_blocks):
    segmentation = Segmentation(mixes(spark, all=[[0.1, 0.2, 0.7]] * 900))
    assert segmentation.explained_variance().isEmpty()
    assert segmentation.scores_keeping(0.8).isEmpty()
    assert collect_sorted_rows(segmentation.points().select("point").distinct()) == [
        ([0, 0],)
    ]


def test_first_tied_loading_is_positive_and_zero_variance_component_scores_zero(spark):
    points = collect_sorted_rows(
        Segmentation(mixes(spark, all=[[0.2, 0.8], [0.6, 0.4]])).points(), "id", "point"
    )
    assert points == [
        (0, [pytest.approx(-(0.08**0.5)), 0]),
        (1, [pytest.approx(0.08**0.5), 0]),
    ]


def test_inertia_is_comparable_to_mllib_kmeans(spark):
    points = np.random.default_rng(2).dirichlet(np.ones(6), 2_000)
    members_df = Segmentation(
        mixes(spark, all=points), SegmentationConfig(components=0, k=7)
    ).members()
    inertia = sum(
        np.square(np.subtract(row.point, row.centre)).sum()
        for row in members_df.collect()
    )
    mllib_model = KMeans(k=7, seed=1).fit(
        members_df.select(array_to_vector("point").alias("features"))
    )
    assert inertia <= 1.01 * mllib_model.summary.trainingCost


def test_segment_model_ignores_unknown_brands_and_breaks_ties_by_cluster_id(spark):
    model = SegmentModel(["B00", "B01"], [[0.0, 1.0], [1.0, 0.0]])
    assignments_df = model.place(
        mixes(spark, all=[[1.0], [0.0, 0.5, 0.5], [0.0, 0.0, 1.0]])
    )
    assert collect_sorted_rows(assignments_df, "id", "cluster_id", "distance") == [
        (0, 1, 0),
        (1, 0, 0.5),
        (2, 0, 1),
    ]


def test_refine_zones_breaks_distance_ties_by_zone_name(spark):
    stores_df = spark.sql(
        """
        SELECT store_number, price_zone, array(struct('X' AS brand, share AS sales_share)) AS sold
        FROM VALUES (1, 'b', 0.1D), (2, 'a', 0.1D), (3, 'c', 0.9D) AS stores(store_number, price_zone, share)"""
    )
    assert collect_sorted_rows(refine_zones(stores_df)) == [
        (1, "b", "a", 0),
        (2, "a", "a", 0),
        (3, "c", "c", 0),
    ]


def create_zoned_stores_df(spark, zones: list[str], points: np.ndarray):
    brand_shares = [
        [{"brand": f"B{n}", "sales_share": share} for n, share in enumerate(point)]
        for point in points.tolist()
    ]
    return spark.createDataFrame(
        pa.table(
            {
                "store_number": range(len(zones)),
                "price_zone": zones,
                "sold": brand_shares,
            }
        )
    )


def test_partitioned_zone_refinement_matches_reference_and_prunes_distant_districts(
    spark, tiny_blocks, monkeypatch
):
    monkeypatch.setattr(regrouping, "CENTRES_PER_TASK", 8)
    candidate_dfs = []
    original_visits = districts.SpatialIndex.visits
    monkeypatch.setattr(
        districts.SpatialIndex,
        "visits",
        lambda *args: candidate_dfs.append(original_visits(*args)) or candidate_dfs[-1],
    )
    # The first brand has near-zero variance, and the initial zones are skewed: one holds a third of the stores.
    rng = np.random.default_rng(3)
    initial_zones = np.concatenate([np.arange(1_600) % 400, np.zeros(800, int)])
    points = (
        rng.random((400, 3))[initial_zones]
        + rng.normal(0, 0.02, (len(initial_zones), 3))
    ) * [0.001, 1, 1]
    refined_df = refine_zones(
        create_zoned_stores_df(spark, [f"{zone:03}" for zone in initial_zones], points),
        max_moves=3,
    )
    labels, centroids = brute_force.run_lloyd_iterations(
        points, initial_zones, points[:400], steps=3
    )
    _, fitted_zones, distances = zip(
        *collect_sorted_rows(refined_df, "store_number", "fitted_zone", "distance")
    )
    assert (
        list(map(int, fitted_zones)) == labels.tolist() != initial_zones.tolist()
        and len(set(fitted_zones)) < 400
    )
    np.testing.assert_allclose(
        distances, np.linalg.norm(points - centroids[labels], axis=1), atol=1e-12
    )
    assert len(candidate_dfs) == 3 and 50 < candidate_dfs[-1].count() < 50 * 50 / 3


def test_refine_zones_breaks_cross_district_ties_by_zone_name_and_stops_early(
    spark, monkeypatch
):
    monkeypatch.setattr(regrouping, "CENTRES_PER_TASK", 1)
    assignments = []
    original_place = regrouping._place
    monkeypatch.setattr(
        regrouping,
        "_place",
        lambda *args: assignments.append(original_place(*args)) or assignments[-1],
    )
    # In floating-point arithmetic, (0.1 + 0.1 + 0.1) / 3 != 0.1.
    refined_df = refine_zones(
        create_zoned_stores_df(
            spark, ["b", "a", "c", "d"], np.array([[0.1], [0.1], [0.9], [0.1]])
        )
    )
    assert collect_sorted_rows(refined_df) == [
        (0, "b", "a", 0),
        (1, "a", "a", 0),
        (2, "c", "c", 0),
        (3, "d", "a", 0),
    ]
    assert len(assignments) == 2
