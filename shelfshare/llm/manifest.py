"""Dataset manifests: a Merkle root covering all rows, and an inclusion proof for each row.

Each source has its own Merkle tree, whose root is its *subroot*. The subroots are the leaves of a top-level
tree (``crown``), so a source can be added or removed without changing the other subroots.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)

from shelfshare.functions.text import column_named
from shelfshare.llm import merkle
from shelfshare.operators.joins import broadcast_if_small, join_lookup
from shelfshare.sources.files import StoragePath
from shelfshare.workspace import store

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as ``<byte length>:<string value>``, or ``-`` if null."""
    values = (column_named(name).cast("string") for name in fields)
    length_prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256)


@dataclass(frozen=True, eq=False)
class Manifest:
    """The materialized Merkle trees of a dataset. They contain digests and ids, but no document text."""

    fields: Sequence[str]
    arity: int
    leaves: DataFrame
    # Per-source tree levels, the subroots as indexed leaves of the top-level tree, and that tree's levels.
    levels: Sequence[DataFrame]
    subroots: DataFrame
    crown: Sequence[DataFrame]

    @classmethod
    def build(
        cls, docs: DataFrame, fields: Sequence[str] = FIELDS, arity: int = 16
    ) -> Manifest:
        """Hash each row's ``fields`` in full, then hash groups of ``arity`` consecutive digests up to a single root.

        ``docs`` must have ``doc_id`` and ``source``; other columns not in ``fields`` are ignored. Leaves are sorted
        by ``doc_id`` then digest, and sources by byte order, both ascending with nulls first. Null and empty
        fields hash differently, and each duplicate row gets its own leaf. An empty table has no root.
        """
        if arity < 2 or not fields:
            raise ValueError(
                "a node needs room for two children, and a leaf needs a field"
            )
        return cls._crowned(fields, arity, *_build_source_trees(docs, fields, arity))

    @classmethod
    def _crowned(
        cls,
        fields: Sequence[str],
        arity: int,
        leaves: DataFrame,
        levels: Sequence[DataFrame],
    ) -> Manifest:
        source_roots = levels[-1].selectExpr("X'' AS tree", "tree AS subtree", "digest")
        subroots = merkle.index_leaves(source_roots, ["subtree"])
        return cls(
            tuple(fields),
            arity,
            leaves,
            levels,
            subroots,
            merkle.build_levels(subroots, arity),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Manifest:
        """Load a manifest that was fully written by ``save``."""
        metadata_json = StoragePath(spark, f"{folder}/manifest.json").read_text()
        if metadata_json is None:
            raise FileNotFoundError(f"{folder} holds no complete manifest")
        metadata = json.loads(metadata_json)
        tables = {
            name: spark.read.parquet(f"{folder}/{name}")
            for name in ("leaves", "subroots")
        }
        for name in ("levels", "crown"):
            tables[name] = [
                spark.read.parquet(f"{folder}/{name}/{level}")
                for level in range(metadata[name])
            ]
        return cls(tuple(metadata["fields"]), metadata["arity"], **tables)

    def save(self, folder: str) -> None:
        """Write the trees to a new folder. ``manifest.json``, which contains the root, is written last."""
        metadata = {"root": self.root(), "fields": self.fields, "arity": self.arity}
        self.leaves.write.parquet(f"{folder}/leaves")
        self.subroots.write.parquet(f"{folder}/subroots")
        for name, levels in {"levels": self.levels, "crown": self.crown}.items():
            metadata[name] = len(levels)
            for level_idx, level in enumerate(levels):
                level.write.parquet(f"{folder}/{name}/{level_idx}")
        StoragePath(self.leaves.sparkSession, f"{folder}/manifest.json").write_text(
            json.dumps(metadata)
        )

    def updated(
        self, docs: DataFrame, withdrawn: Sequence[str | None] = ()
    ) -> Manifest:
        """Return a manifest with the sources in ``docs`` added or fully replaced and ``withdrawn`` sources removed.

        Equivalent to a full ``build``, but reads only ``docs`` and rebuilds only their trees and the top-level tree.
        None in ``withdrawn`` removes the null source. A source in both ``withdrawn`` and ``docs`` is replaced.
        The result depends on this manifest's tables until it is saved and reloaded.
        """
        leaves, levels = _build_source_trees(docs, self.fields, self.arity)
        withdrawn_sources = docs.sparkSession.createDataFrame(
            [(source,) for source in withdrawn], "source string"
        )
        stale_trees = broadcast_if_small(
            levels[-1].select("tree").union(withdrawn_sources.select(_tree()))
        )

        def replace_stale_trees(old: DataFrame, new: DataFrame) -> DataFrame:
            return join_lookup(old, stale_trees, ["tree"], "left_anti").unionByName(new)

        height = max(len(self.levels), len(levels))
        levels = list(
            map(
                replace_stale_trees,
                merkle.pad_to_height(self.levels, height),
                merkle.pad_to_height(levels, height),
            )
        )
        return self._crowned(
            self.fields,
            self.arity,
            replace_stale_trees(self.leaves, leaves),
            [*levels[:-1], store(levels[-1])],
        )

    def changes_since(self, previous: Manifest) -> DataFrame:
        """Return ``source``, ``doc_id`` and ``change`` (added, removed or changed) for each document that differs.

        No text is read, and leaves are compared only for sources whose subroots differ. A row that moves to
        another source is reported as removed and added. Rows with the same source and id count as one
        document, and an extra duplicate is reported as added.
        """
        if self.fields != previous.fields:
            raise ValueError("manifests of different fields cannot be compared")

        def union_with_sign(new: DataFrame, old: DataFrame) -> DataFrame:
            return new.withColumn("gain", lit(1)).unionByName(
                old.withColumn("gain", lit(-1))
            )

        def get_net_changes(nodes: DataFrame, *key_cols: str) -> DataFrame:
            return (
                nodes.groupBy(*key_cols, "digest")
                .agg(F.sum("gain").alias("gain"))
                .filter("gain <> 0")
            )

        changed_trees = (
            get_net_changes(
                union_with_sign(self.subroots, previous.subroots), "subtree"
            )
            .selectExpr("subtree AS tree")
            .distinct()
        )
        leaves = join_lookup(
            union_with_sign(self.leaves, previous.leaves),
            broadcast_if_small(changed_trees),
            ["tree"],
            "left_semi",
        )
        change_type = (
            when(F.min("gain") > 0, "added")
            .when(F.max("gain") < 0, "removed")
            .otherwise("changed")
        )
        changes = (
            get_net_changes(leaves, "tree", "doc_id")
            .groupBy("tree", "doc_id")
            .agg(change_type.alias("change"))
        )
        return changes.selectExpr(
            "string(substr(nullif(tree, X''), 2)) AS source", "doc_id", "change"
        )

    def root(self) -> str | None:
        """Return the root digest to publish, or None for an empty dataset."""
        return self.crown[-1].agg(F.max("digest")).first()[0]

    def proofs(self) -> DataFrame:
        """Return one row per leaf with ``doc_id``, ``leaf``, ``subroot``, ``root`` and its inclusion ``proof``."""
        return self._with_proofs(self.leaves)

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return ``proofs`` with the root recomputed from ``docs`` (``folded_root``) and a ``verified`` flag.

        Each leaf is checked against the row with its ``doc_id``. If several rows match, an unchanged one is
        preferred, then the one with the smallest digest. If none match, ``folded_root`` is null and the leaf
        is not verified. A null id matches only an unchanged row.
        """
        doc_digests = store(
            docs.select("doc_id", leaf_digest(self.fields).alias("digest")).distinct()
        )
        min_digest_by_id = doc_digests.groupBy("doc_id").agg(
            F.min("digest").alias("changed")
        )
        joined = join_lookup(
            self.leaves,
            doc_digests.selectExpr("digest", "true AS intact"),
            ["digest"],
            "left",
        )
        joined = join_lookup(joined, min_digest_by_id, ["doc_id"], "left").selectExpr(
            "*", "if(intact, digest, changed) AS offered"
        )
        recomputed = self._with_proofs(joined, "offered").withColumn(
            "folded_root", merkle.compute_root_from_proof(col("offered"), col("proof"))
        )
        return recomputed.selectExpr(
            "* EXCEPT (offered)", "folded_root <=> root AS verified"
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``leaf`` for rows that are not in the manifest, i.e. added or changed rows."""
        doc_digests = docs.select("doc_id", leaf_digest(self.fields).alias("leaf"))
        manifest_digests = self.leaves.selectExpr("digest AS leaf").distinct()
        return join_lookup(doc_digests, manifest_digests, ["leaf"], "left_anti").select(
            "doc_id", "leaf"
        )

    def _with_proofs(self, leaves: DataFrame, *extra_cols: str) -> DataFrame:
        """Attach an inclusion proof to each leaf.

        Proofs are larger than most texts, so siblings are grouped into one row and exploded after the last shuffle.
        """
        root_node = self.crown[-1].selectExpr(
            *merkle.NODE_KEY, "digest AS root", f"{merkle.EMPTY_PROOF} AS proof"
        )
        subroot_proofs = merkle.descend_to_child(
            merkle.explode_child_slots(
                merkle.propagate_proofs(root_node, self.crown, self.arity)
            ),
            self.arity,
        )
        subroots = subroot_proofs.join(self.subroots, merkle.NODE_KEY).selectExpr(
            "subtree AS tree", "0L AS index", "digest AS subroot", "root", "proof"
        )
        entry = struct(
            (col("index") % self.arity).alias("slot"),
            "doc_id",
            col("digest").alias("leaf"),
            *extra_cols,
        )
        siblings = leaves.groupBy(
            "tree", expr(f"index div {self.arity} AS parent")
        ).agg(collect_list(entry))
        parents = merkle.propagate_proofs(subroots, self.levels, self.arity)
        entries = parents.join(
            siblings.toDF(*merkle.NODE_KEY, "entries"), merkle.NODE_KEY
        )
        leaf_proofs = merkle.descend_to_child(
            entries.selectExpr("* EXCEPT (entries)", "inline(entries)"), self.arity
        )
        return leaf_proofs.select(
            "doc_id", "leaf", "subroot", "root", "proof", *extra_cols
        )


def _tree() -> Column:
    """Build the tree key from ``source``. The prefix makes non-null sources distinct from null and sort after it."""
    return coalesce(
        concat(lit(b"="), col("source").cast("string").cast("binary")), lit(b"")
    ).alias("tree")


def _build_source_trees(
    docs: DataFrame, fields: Sequence[str], arity: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Build one Merkle tree per source and return the indexed leaves and the levels above them."""
    hashed = store(docs.select(_tree(), "doc_id", leaf_digest(fields).alias("digest")))
    leaves = merkle.index_leaves(hashed, ["doc_id", "digest"])
    return leaves, merkle.build_levels(leaves, arity)
