"""Principal component analysis (PCA) per population, computed in a single pass over its points."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, size

from shelfshare.segmentation.blocks import PointBlocks, make_block_udf

# Variances below either threshold (absolute, or relative to the largest variance) are rounding noise.
_VARIANCE_EPSILON = 1e-24
_RELATIVE_VARIANCE_EPSILON = 1e-28

# Cumulative explained variance ratio for each component.
_CUMULATIVE_VARIANCE_EXPR = """
    transform(variances, (variance, place) ->
        aggregate(slice(variances, 1, place + 1), 0D, (total, v) -> total + v)
        / aggregate(variances, 0D, (total, v) -> total + v))"""


def fit_pca(blocks: PointBlocks) -> DataFrame:
    """Return each population's ``mean``, principal ``axes`` and their ``variances``, in descending order of variance.

    The number of components is the smaller of the brand count and the point count. Each axis is a unit vector
    whose largest loading is positive; zero-variance axes are all zeros.
    """
    moments = blocks.reduce(make_block_udf(_compute_moments)("points"), _merge_moments)
    components = moments.select(
        "population", make_block_udf(_components)("summary").alias("found")
    )
    return components.selectExpr(
        "population",
        "slice(found[0], 2, size(found[0])) AS mean",
        "transform(slice(found, 2, size(found)), component -> component[0]) AS variances",
        "transform(slice(found, 2, size(found)), component -> slice(component, 2, size(component))) AS axes",
    )


def explained_variance(components: DataFrame) -> DataFrame:
    """Return the cumulative explained variance percentage per component, omitting zero-variance populations."""
    return (
        components.filter("variances[0] > 0")
        .selectExpr(
            "population",
            f"posexplode({_CUMULATIVE_VARIANCE_EXPR}) AS (place, explained)",
        )
        .selectExpr(
            "population",
            "place + 1 AS component",
            "explained * 100 AS cumulative_percent",
        )
    )


def project(
    blocks: PointBlocks, components: DataFrame, num_components: int
) -> PointBlocks:
    """Replace the points with their centred scores on the first ``num_components`` axes, using 0 for missing axes.

    The columns of ``components`` are also joined onto the blocks.
    """
    return replace(
        _project(blocks, components.withColumn("kept", lit(num_components))),
        dimensions=num_components,
    )


def project_by_variance(
    blocks: PointBlocks, components: DataFrame, fraction: float
) -> PointBlocks:
    """Project onto the fewest axes that explain ``fraction`` of the variance, omitting zero-variance populations."""
    num_components = (
        size(
            F.filter(
                expr(_CUMULATIVE_VARIANCE_EXPR), lambda explained: explained < fraction
            )
        )
        + 1
    )
    return _project(
        blocks, components.filter("variances[0] > 0").withColumn("kept", num_components)
    )


def _project(blocks: PointBlocks, components: DataFrame) -> PointBlocks:
    joined = blocks.meet(blocks.hand_out(components, blocks.dimensions + 2))
    return joined.with_column(
        "points",
        make_block_udf(_compute_component_scores)("points", "mean", "axes", "kept"),
    )


def _compute_moments(points: np.ndarray) -> np.ndarray:
    """Return a row repeating the count, a row of means, then the R factor of the centred points' QR decomposition.

    Forming the scatter matrix instead would square the values, so one extreme outlier would destroy precision.
    """
    # Shift by the first point so that identical points have exactly zero scatter.
    shifted = points - points[0]
    offset = shifted.mean(axis=0)
    centred = shifted - offset
    return np.vstack(
        [
            np.full(points.shape[1], len(points)),
            points[0] + offset,
            np.linalg.qr(centred, "r"),
        ]
    )


def _merge_moments(parts: list[np.ndarray]) -> np.ndarray:
    """Merge partial moments by adding between-part and within-part scatter (Chan, Golub and LeVeque, 1979)."""
    counts, means = np.stack([part[:2] for part in parts], axis=1)
    mean = means[0] + (counts * (means - means[0])).sum(axis=0) / counts.sum(axis=0)
    factors = np.vstack(
        [np.sqrt(counts) * (means - mean), *(part[2:] for part in parts)]
    )
    return np.vstack([counts.sum(axis=0), mean, np.linalg.qr(factors, "r")])


def _components(moments: np.ndarray) -> np.ndarray:
    """Return a row with the count and mean, followed by one row per component with its variance and axis."""
    count = int(moments[0, 0])
    _, singular_values, axes = np.linalg.svd(moments[2:], full_matrices=False)
    variances = singular_values[:count] ** 2 / count
    axes = axes[:count]
    max_loading_indices = np.isclose(
        abs(axes), abs(axes).max(axis=1, keepdims=True), rtol=1e-9, atol=0
    ).argmax(axis=1)
    signs = np.sign(axes[np.arange(len(axes)), max_loading_indices])
    has_variance = variances > max(
        _VARIANCE_EPSILON, _RELATIVE_VARIANCE_EPSILON * variances[0]
    )
    return np.vstack(
        [
            [count, *moments[1]],
            np.column_stack([variances, axes * signs[:, None]]) * has_variance[:, None],
        ]
    )


def _compute_component_scores(
    points: np.ndarray, mean: np.ndarray, axes: np.ndarray, kept: int
) -> np.ndarray:
    # Accumulate per brand so that identical points get bit-identical scores; a matrix product does not guarantee this.
    scores = np.zeros((len(points), kept))
    for deviation, loadings in zip((points - mean).T, axes[:kept].T):
        scores[:, : len(loadings)] += deviation[:, None] * loadings
    return scores
