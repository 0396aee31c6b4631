"""Tests for the numeric kernels that run on point blocks, and for conversion between NumPy and Arrow."""

from __future__ import annotations

import subprocess
import sys
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from shelfshare.segmentation import blocks, cells, kmeans, pca, seeding
from shelfshare.segmentation.blocks import PointBlocks

MATRIX_TYPE = pa.list_(pa.list_(pa.float64()))


@pytest.mark.parametrize(
    "result, kind",
    [
        (np.arange(6.0).reshape(2, 3), MATRIX_TYPE),
        (np.arange(12).reshape(3, 4).T[::2], MATRIX_TYPE),
        (np.empty((0, 2)), MATRIX_TYPE),
        (np.empty((2, 0)), MATRIX_TYPE),
        (np.array([np.inf, -0.5]), pa.list_(pa.float64())),
        (np.array([3, 1, 2]), pa.list_(pa.int32())),
    ],
)
def test_to_arrow_returns_one_row_for_any_shape_and_memory_layout(result, kind):
    column = blocks._to_arrow(
        (result, result[::-1]), pa.struct({"plain": kind, "reversed": kind})
    )
    column.validate(full=True)
    assert column.to_pylist() == [
        {"plain": result.tolist(), "reversed": result[::-1].tolist()}
    ]


def test_from_arrow_respects_slice_offsets():
    matrices = [[[1.0, 2.0]], [[3.0, 4.0], [5.0, 6.0]], [[7.0]]]
    assert [
        blocks._from_arrow(scalar).tolist()
        for scalar in pa.array(matrices, MATRIX_TYPE)[1:]
    ] == matrices[1:]


def test_arrow_conversion_does_not_import_pandas():
    script = (
        "import sys, numpy, pyarrow as pa; from shelfshare.segmentation import blocks;"
        "blocks._from_arrow(blocks._to_arrow(numpy.eye(2), pa.list_(pa.list_(pa.float64())))[0]);"
        "assert 'pandas' not in sys.modules"
    )
    subprocess.run(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[1], check=True
    )


@pytest.mark.parametrize("k", [1, 4, 12])
def test_skipping_converged_restarts_does_not_change_best_fit(k, monkeypatch):
    monkeypatch.setattr(seeding, "_LEAST_GAIN", 0)
    rng = np.random.default_rng(k)
    points = rng.normal(size=(150, 3))
    weights = rng.integers(1, 9, 150).astype(float)
    initial_centroids = np.stack(
        [rng.choice(points, k, replace=False) for _ in range(6)]
    )
    fits = []
    for centroids in initial_centroids:
        for _ in range(seeding._MAX_STEPS):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            cluster_masks = squared_distances.argmin(axis=1) == np.arange(k)[:, None]
            centroids = np.stack(
                [
                    np.average(points[mask], axis=0, weights=weights[mask])
                    for mask in cluster_masks
                ]
            )
        fits.append((squared_distances.min(axis=1) @ weights, centroids))
    assert seeding._fit_best_restart(
        points, weights, initial_centroids
    ) == pytest.approx(min(fits, key=lambda fit: fit[0])[1])


@pytest.mark.parametrize("most_blocks, stages", [(1, 1), (5, 2)])
def test_each_pass_uses_one_python_worker_per_task(spark, most_blocks, stages):
    blocks_df = spark.range(most_blocks).selectExpr(
        "'all' AS population",
        "id AS block_no",
        "array(array(double(id), 0D), array(double(id), 8D)) AS points",
    )
    point_blocks = PointBlocks(
        blocks_df,
        populations=1,
        total_blocks=most_blocks,
        most_blocks=most_blocks,
        dimensions=2,
    )
    initial_centroids_df = spark.sql(
        "SELECT 'all' AS population, array(array(2D, 0D, 1D), array(2D, 0D, 7D)) AS starts"
    )
    updated_models_df = kmeans._run_iteration(
        point_blocks,
        kmeans.build_models_from_centroids(initial_centroids_df),
        tolerance=0,
        refill=False,
    )
    for result_df in (updated_models_df, pca.fit_pca(point_blocks)):
        assert (
            result_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("ArrowEvalPython")
            == stages
        )
    mean_x = (most_blocks - 1) / 2
    actual = [
        (cluster.k, cluster.centre, cluster.mean, cluster.size)
        for cluster in updated_models_df.first().clusters
    ]
    assert actual == [
        (2, [0, 1], [mean_x, 0], most_blocks),
        (2, [0, 7], [mean_x, 8], most_blocks),
    ]


@pytest.mark.parametrize("count", [2_000, 8_000])
def test_points_per_task_stay_bounded_as_population_grows(spark, monkeypatch, count):
    monkeypatch.setattr(blocks, "BLOCK_SIZE", 100)
    monkeypatch.setattr(blocks, "BYTES_PER_TASK", 500 * 20 * 8)
    points_df = spark.range(count).selectExpr(
        "'all' AS population",
        f"{count} AS population_size",
        "id AS member",
        "array_repeat(double(id), 20) AS point",
    )
    blocks_df = PointBlocks.of(
        points_df, populations=1, total_size=count, largest_size=count, dimensions=20
    ).frame
    task_counts_df = (
        blocks_df.selectExpr("spark_partition_id() AS task", "size(points) AS held")
        .groupBy("task")
        .sum("held")
    )
    point_counts = [total for _, total in task_counts_df.collect()]
    assert sum(point_counts) == count and max(point_counts) < 600


def test_merge_cells_bounds_peak_memory_and_matches_unbatched_result(monkeypatch):
    rng = np.random.default_rng(0)
    summaries = [
        np.column_stack([np.tile([0, 1, 0], (4_096, 1)), rng.random((4_096, 20))])
        for _ in range(32)
    ]
    tracemalloc.start()
    try:
        merged = cells.merge_cells(summaries, limit=64)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * sum(summary.nbytes for summary in summaries)
    monkeypatch.setattr(cells, "_OFFSETS_AT_ONCE", 2**40)
    assert np.array_equal(merged, cells.merge_cells(summaries, limit=64))
