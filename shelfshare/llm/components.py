"""Connected components by star contraction (Kiveris et al., "Connected Components in MapReduce and Beyond")."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shelfshare.operators.joins import join_lookup
from shelfshare.workspace import store


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in the edge list ``(a, b)`` to its ``root``, the smallest node in its component.

    The iteration count is logarithmic in the longest path, and no iteration increases the edge count.
    Neighbours are only aggregated and joined, never collected, so there is no limit on node degree.
    """
    edges = links.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").filter(
        "high != low"
    )
    edges = store(edges.distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)).distinct())
    return edges.selectExpr("high AS node", "low AS root")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return join_lookup(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_lookup(edges, _find_min_neighbours(edges), ["high"])
    return joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lower)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("any(has_lower) AND count(*) > 1 AS inner"))
        .filter("inner")
        .isEmpty()
    )
