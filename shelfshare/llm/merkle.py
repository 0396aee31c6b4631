"""Build multiple Merkle trees at once, level by level, using self-joins.

A *nodes* table holds one level of all trees: ``tree``, ``index``, ``width`` (the tree's node count at that level)
and the hex ``digest``. Non-leaf nodes also have ``children``, the concatenated child digests. Rows per join or
grouping key are bounded by a node's number of children, so a large tree does not cause skew.

A *proof* is an array with one step per level, from leaf to root. Each step holds the concatenated sibling
digests to the ``left`` and ``right`` of the node on that path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    sha2,
    spark_partition_id,
)

from shelfshare.operators.joins import broadcast_if_small, join_lookup
from shelfshare.workspace import store

NODE_KEY = ["tree", "index"]
EMPTY_PROOF = "CAST(array() AS array<struct<left: string, right: string>>)"
_DIGEST_HEX_LENGTH = 64


def index_leaves(leaves: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Add ``index`` and ``width`` to materialized leaves, numbering the rows of each ``tree`` by ``sort_cols``.

    Each tree is sorted across range partitions; only its per-partition row counts go to a single task.
    """
    # A unique id as the last partition key lets large groups of identical rows span several partitions.
    with_row_id = leaves.withColumn("place", monotonically_increasing_id())
    sorted_leaves = with_row_id.repartitionByRange(
        "tree", *sort_cols, "place"
    ).sortWithinPartitions("tree", *sort_cols)
    # Range boundaries are sampled, so materialize to give both downstream steps the same partitioning.
    partitioned = store(
        sorted_leaves.withColumns(
            {"range": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned.groupBy("tree", "range").agg(
        F.min("place").alias("first"), count("*").alias("size")
    )
    offsets = partition_stats.selectExpr(
        "tree",
        "range",
        "sum(size) OVER (PARTITION BY tree ORDER BY range) - size - first AS shift",
        "sum(size) OVER (PARTITION BY tree) AS width",
    )
    with_offsets = join_lookup(
        partitioned, broadcast_if_small(offsets), ["tree", "range"]
    )
    return with_offsets.selectExpr(*leaves.columns, "place + shift AS index", "width")


def build_levels(leaves: DataFrame, arity: int) -> list[DataFrame]:
    """Build and materialize levels (at least one) above the indexed leaves until every tree is reduced to its root.

    The root of a shorter tree is carried up unchanged, as a node with null ``children``.
    """
    max_width = leaves.agg(F.max("width")).first()[0] or 1
    levels = [store(_build_parent_level(leaves, arity))]
    while arity ** len(levels) < max_width:
        levels.append(store(_build_parent_level(levels[-1], arity)))
    return levels


def pad_to_height(levels: Sequence[DataFrame], height: int) -> list[DataFrame]:
    """Pad the trees to ``height`` levels so that they can share level tables with taller trees."""
    padding_level = levels[-1].withColumn("children", lit(None).cast("string"))
    return [*levels, *[padding_level] * (height - len(levels))]


def propagate_proofs(
    nodes: DataFrame, levels: Sequence[DataFrame], arity: int
) -> DataFrame:
    """Propagate ``proof`` and all other columns from the root ``nodes`` down to ``levels[0]``.

    ``nodes`` must have ``tree`` and ``index``. Each node is visited once, regardless of its number of leaves.
    """
    for level in reversed(levels):
        if "children" in nodes.columns:
            nodes = descend_to_child(explode_child_slots(nodes), arity)
        nodes = nodes.join(level.select(*NODE_KEY, "children"), NODE_KEY)
    return nodes


def explode_child_slots(nodes: DataFrame) -> DataFrame:
    """Explode each node into one row per child, with the child's position in ``slot``."""
    return nodes.selectExpr(
        "*",
        f"explode(sequence(0, coalesce(length(children) div {_DIGEST_HEX_LENGTH}, 1) - 1)) AS slot",
    )


def descend_to_child(nodes: DataFrame, arity: int) -> DataFrame:
    """Replace each node with its child at ``slot`` and prepend that child's sibling digests to the proof."""
    proof_step = f"""named_struct('left', substr(children, 1, int(slot) * {_DIGEST_HEX_LENGTH}),
                            'right', substr(children, int(slot + 1) * {_DIGEST_HEX_LENGTH} + 1))"""
    child_cols = {
        "index": col("index") * arity + col("slot"),
        "proof": expr(f"if(children IS NULL, proof, array({proof_step}) || proof)"),
    }
    return nodes.withColumns(child_cols).drop("children", "slot")


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root digest from a leaf digest and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


def _build_parent_level(nodes: DataFrame, arity: int) -> DataFrame:
    """Build the parent level by joining each first child to its siblings by index and hashing their digests."""
    sibling_index = "index ^ shift" if arity == 2 else "index + shift"
    child_keys = (
        nodes.filter(f"index % {arity} = 0")
        .selectExpr(
            "tree",
            "index",
            "width",
            f"explode(sequence(0, least({arity}, width - index) - 1)) AS shift",
        )
        .selectExpr(
            "tree",
            "width",
            "shift",
            f"index div {arity} AS parent",
            f"{sibling_index} AS index",
        )
    )
    return (
        child_keys.join(nodes.select(*NODE_KEY, "digest"), NODE_KEY)
        .groupBy("tree", "parent", "width")
        .agg(
            expr(
                "array_join(sort_array(collect_list(struct(shift, digest))).digest, '') AS run"
            )
        )
        .selectExpr(
            "tree",
            "parent AS index",
            f"(width + {arity - 1}) div {arity} AS width",
            "if(width > 1, sha2(run, 256), run) AS digest",
            "if(width > 1, run, NULL) AS children",
        )
    )
