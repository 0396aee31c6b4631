"""Verify candidate groups by exact Jaccard similarity, emitting enough links to preserve connected components.

A near-duplicate cluster shares hundreds of signatures and may have millions of members, so its pairs are
never enumerated:

1. Compare each set with its ``hub``, the most central set in any of its groups. Sets that match their hub
   are connected through it and need no pairwise comparison. This resolves most of a cluster in
   linear time.
2. Split each hub's matching and non-matching sets into two partitions (``side``). A set is replicated as a
   probe (``visitor``) once to each partition it still shares a group with, however many groups they share.
   Partitions and their probes are split into tiles of bounded size, and each tile computes intersection
   sizes as a product of incidence matrices.
3. Pages from the same template share groups without being similar. Those that ``boilerplate`` proves
   isolated form their own small partitions, based on the few sets they share rare shingles with, and
   probe the other partitions.

The remaining cost is proportional to the number of dissimilar pairs that have almost no rare shingles.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shelfshare.llm.arrays import from_list_array, lengths_to_parent_indices, find_runs
from shelfshare.llm.boilerplate import find_isolated_sets
from shelfshare.llm.frames import get_shuffle_partitions
from shelfshare.operators.joins import join_lookup
from shelfshare.workspace import store

# Target number of shingles and approximate maximum number of sets along each dimension of a tile.
TILE_SHINGLES = 2**19
TILE_SETS = 256
# Maximum cells in an incidence matrix, small enough for row sums to be exact in float32.
MAX_MATRIX_CELLS = 2**22


def find_verified_links(candidates_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return similar pairs ``(a, b)`` that yield the same connected components as all similar pairs within groups.

    ``candidates_df`` is a materialized table of ``text_id``, ``shingles``, ``groups`` and ``weight``.
    """
    sets_df = candidates_df.select("text_id", "shingles")
    assigned_df = store(
        _compare_with_hubs(_choose_hubs(candidates_df), sets_df, threshold)
    )
    hub_links_df = assigned_df.filter("matches").select(
        col("text_id").alias("a"), col("hub").alias("b")
    )

    def find_tile_links(tile: pa.Table) -> pa.Table:
        return _build_spanning_forest(tile, threshold)

    tiles = _group_by_tile(_assign_tiles(assigned_df, sets_df, threshold))
    return hub_links_df.unionByName(
        tiles.applyInArrow(find_tile_links, "a bigint, b bigint")
    )


def count_links(
    candidates_df: DataFrame, copies_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``text_id`` and ``n_links``, the sum of ``copies`` over all other candidates similar to that text.

    Hub matches cannot prune comparisons here, so every pair sharing a group is compared. Tiles emit only partial sums.
    """
    sets_df = candidates_df.select("text_id", "shingles")
    sizes_df = sets_df.select(
        "text_id", F.size("shingles").alias("size"), lit(False).alias("matches")
    )
    assigned_df = store(_choose_hubs(candidates_df).join(sizes_df, "text_id"))

    def count_tile_links(tile: pa.Table) -> pa.Table:
        endpoints = np.stack(_find_similar_pairs(tile, threshold))
        n_links = np.zeros(tile.num_rows, np.int64)
        np.add.at(n_links, endpoints, tile["copies"].to_numpy()[endpoints[::-1]])
        return pa.table({"text_id": tile["text_id"], "n_links": n_links})

    tiles = _group_by_tile(
        _assign_tiles(assigned_df, sets_df.join(copies_df, "text_id"), threshold)
    )
    partial_counts_df = tiles.applyInArrow(
        count_tile_links, "text_id bigint, n_links bigint"
    )
    return partial_counts_df.groupBy("text_id").agg(F.sum("n_links").alias("n_links"))


def _meets_jaccard_threshold[T: (Column, np.ndarray)](
    intersection_size: T, total_size: T, threshold: Fraction
) -> T:
    """Check the Jaccard threshold using integer arithmetic. ``total_size`` is the sum of both set sizes."""
    return (
        intersection_size * threshold.denominator
        >= (total_size - intersection_size) * threshold.numerator
    )


def _choose_hubs(candidates_df: DataFrame) -> DataFrame:
    members_df = candidates_df.select(
        "text_id", "weight", explode(array_distinct("groups")).alias("group")
    )
    leaders_df = members_df.groupBy("group").agg(
        expr("max(struct(weight, text_id)) AS leader"), F.count("*").alias("n")
    )
    non_singletons_df = join_lookup(
        members_df.drop("weight"), leaders_df.filter("n > 1"), ["group"]
    )
    return non_singletons_df.groupBy("text_id").agg(
        F.max("leader")["text_id"].alias("hub"), collect_list("group").alias("groups")
    )


def _compare_with_hubs(
    hubs_df: DataFrame, sets_df: DataFrame, threshold: Fraction
) -> DataFrame:
    pairs_df = join_lookup(
        hubs_df.join(sets_df, "text_id"), sets_df.toDF("hub", "hub_shingles"), ["hub"]
    )
    size = F.size("shingles").cast("bigint")
    intersection_size = F.size(array_intersect("shingles", "hub_shingles")).cast(
        "bigint"
    )
    matches = _meets_jaccard_threshold(
        intersection_size, size + F.size("hub_shingles"), threshold
    )
    return pairs_df.select(
        "text_id", "hub", "groups", size.alias("size"), matches.alias("matches")
    )


def _assign_home_partitions(
    assigned_df: DataFrame, sets_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Add each set's partition as ``home`` and the groups through which it can be probed as ``hosted``.

    Sets only probe other partitions with higher IDs. Isolated sets get the lowest IDs, so they probe all the
    others and are themselves probed only through their rare-shingle groups (``circles``).
    """
    unmatched_df = assigned_df.filter("NOT matches").select("text_id", "size")
    isolated_df = store(
        find_isolated_sets(
            unmatched_df, sets_df.select("text_id", "shingles"), threshold
        )
    )
    isolated_hubs_df = _choose_hubs(
        isolated_df.selectExpr(
            "text_id", "size(circles) AS weight", "circles AS groups"
        )
    )
    isolated_partitions_df = isolated_df.join(
        isolated_hubs_df, "text_id", "left"
    ).selectExpr("text_id", "circles", "~coalesce(hub, text_id) AS nook")
    return assigned_df.join(isolated_partitions_df, "text_id", "left").selectExpr(
        "text_id",
        "size",
        "matches",
        "coalesce(nook, hub * 2 + int(matches)) AS home",
        "coalesce(circles, groups) AS hosted",
        "coalesce(array_union(groups, circles), groups) AS groups",
    )


def _replicate_for_comparison(assigned_df: DataFrame) -> DataFrame:
    """Emit each set in its home partition, and as a probe (``visitor``) in every partition it must be compared with."""
    load = least(greatest(col("size") / TILE_SHINGLES, lit(1 / TILE_SETS)), lit(1))
    assigned_df = assigned_df.withColumn("load", load)
    members_df = assigned_df.select(
        "text_id", "home", "load", "matches", explode("groups").alias("group")
    )
    targets_df = assigned_df.select(
        col("home").alias("side"), explode("hosted").alias("group")
    )
    target_counts_df = targets_df.groupBy("group", "side").agg(F.count("*").alias("n"))
    comparisons_df = join_lookup(members_df, target_counts_df, ["group"]).filter(
        "side > home OR (side = home AND n > 1 AND NOT matches)"
    )
    probes_df = comparisons_df.select(
        "text_id", "home", "load", "side", lit(True).alias("visitor")
    ).distinct()
    return probes_df.union(
        assigned_df.select("text_id", "home", "load", "home", lit(False))
    )


def _assign_tiles(
    assigned_df: DataFrame, sets_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Hash a partition's members into rows and its probes into columns, so each member-probe pair is in one tile."""
    replicated_df = store(
        _replicate_for_comparison(
            store(_assign_home_partitions(assigned_df, sets_df, threshold))
        )
    )
    grid_sizes_df = replicated_df.groupBy("side").agg(
        expr("ceil(sum(load) FILTER (WHERE NOT visitor))").alias("tile_rows"),
        expr("ceil(sum(load) FILTER (WHERE visitor))").alias("tile_columns"),
    )
    tiles_df = join_lookup(
        replicated_df, store(grid_sizes_df.filter("tile_columns > 0")), ["side"]
    ).join(sets_df, "text_id")

    def explode_tile_indices(count_col: str, should_replicate: Column) -> Column:
        hash_bucket = array(pmod(xxhash64("text_id"), count_col))
        return explode(
            when(should_replicate, sequence(lit(0), col(count_col) - 1)).otherwise(
                hash_bucket
            )
        )

    tiles_df = tiles_df.withColumn(
        "tile_row", explode_tile_indices("tile_rows", col("visitor"))
    )
    tiles_df = tiles_df.withColumn(
        "tile_column", explode_tile_indices("tile_columns", ~col("visitor"))
    )
    return tiles_df.drop("load", "tile_rows")


def _group_by_tile(tiles_df: DataFrame) -> GroupedData:
    """Assign each partition's tiles to tasks round-robin. Hashing would put several full tiles in one task."""
    n_tasks = get_shuffle_partitions(tiles_df)
    task_id = expr(
        f"int(pmod(hash(side) + tile_row * tile_columns + tile_column, {n_tasks}))"
    )
    repartitioned_df = tiles_df.withColumn("task", task_id).repartitionById(
        n_tasks, "task"
    )
    return repartitioned_df.groupBy("task", "side", "tile_row", "tile_column")


def _build_spanning_forest(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Build a spanning forest from a tile's similar pairs."""
    text_id = tile["text_id"].to_numpy()
    probe_rows, member_rows = _find_similar_pairs(tile, threshold)
    component_ids, links = text_id.copy(), []
    for start, count in zip(*find_runs(probe_rows)):
        row, neighbors = probe_rows[start], member_rows[start : start + count]
        unconnected_rows = neighbors[component_ids[neighbors] != component_ids[row]]
        merged_ids, first_indices = np.unique(
            component_ids[unconnected_rows], return_index=True
        )
        links += [
            (text_id[row], neighbor_id)
            for neighbor_id in text_id[unconnected_rows[first_indices]]
        ]
        component_ids[np.isin(component_ids, merged_ids)] = component_ids[row]
    return pa.table(list(np.array(links, np.int64).reshape(-1, 2).T), ["a", "b"])


def _find_similar_pairs(
    tile: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of similar (probe, member) pairs, ordered by probe.

    Two sets in the same partition probe each other, so only the probe with the larger ``text_id`` counts.
    """
    text_id = tile["text_id"].to_numpy()
    is_probe = tile["visitor"].to_numpy()
    probe_rows = np.flatnonzero(is_probe)
    member_rows = np.flatnonzero(~is_probe)
    shingles = tile["shingles"].combine_chunks()
    _, sizes = from_list_array(shingles)
    intersection_sizes = _compute_intersection_sizes(
        shingles.take(probe_rows), shingles.take(member_rows)
    )
    is_cross_partition = pc.not_equal(tile["home"], tile["side"]).to_numpy()
    pair_mask = is_cross_partition[probe_rows, None] | (
        text_id[member_rows] < text_id[probe_rows, None]
    )
    rows, columns = np.nonzero(
        pair_mask
        & _meets_jaccard_threshold(
            intersection_sizes, sizes[probe_rows, None] + sizes[member_rows], threshold
        )
    )
    return probe_rows[rows], member_rows[columns]


def _compute_intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute the intersection size of every left set with every right set."""
    shared_elements = np.intersect1d(left.flatten(), right.flatten())
    chunk_size = max(MAX_MATRIX_CELLS // max(len(left), len(right)), 1)
    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared_elements), chunk_size):
        chunk = shared_elements[start : start + chunk_size]
        intersection_sizes += (
            _build_incidence_matrix(left, chunk)
            @ _build_incidence_matrix(right, chunk).T
        ).astype(np.int64)
    return intersection_sizes


def _build_incidence_matrix(sets: pa.ListArray, vocabulary: np.ndarray) -> np.ndarray:
    """Build a matrix with one row per set and a 1 for each element of the sorted ``vocabulary`` it contains."""
    elements, sizes = from_list_array(sets)
    columns = np.searchsorted(vocabulary, elements)
    in_vocabulary = vocabulary.take(columns, mode="clip") == elements
    matrix = np.zeros((len(sets), len(vocabulary)), np.float32)
    matrix[lengths_to_parent_indices(sizes)[in_vocabulary], columns[in_vocabulary]] = 1
    return matrix
