from __future__ import annotations

from hashlib import sha256
from itertools import batched

import pytest
from pyspark.sql.functions import lit

from shelfshare.llm import merkle
from shelfshare.llm.manifest import Manifest
from shelfshare.workspace import store
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, sort_rows, edge_case_documents

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"
# The last two values sort in opposite orders by UTF-8 bytes and by UTF-16 code units.
SOURCES = [None, "", "a", "B", "é", "\uffff", "😀"]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(
    nodes: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and the inclusion proof for each leaf."""
    proofs = [[] for _ in nodes]
    positions = list(range(len(nodes)))
    while len(nodes) > 1:
        groups = list(batched(nodes, arity))
        for leaf_index, (parent, slot) in enumerate(
            [divmod(position, arity) for position in positions]
        ):
            proofs[leaf_index].append(
                ("".join(groups[parent][:slot]), "".join(groups[parent][slot + 1 :]))
            )
            positions[leaf_index] = parent
        nodes = [digest(*group) for group in groups]
    return nodes[0], proofs


def reference_merkle_proofs(rows: list[tuple], arity: int) -> list[tuple]:
    sources = sorted(
        {row[1] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    leaves = [
        sort_rows((row[0], hash_leaf(row)) for row in rows if row[1] == source)
        for source in sources
    ]
    trees = [
        reference_merkle_tree([leaf for _, leaf in source_leaves], arity)
        for source_leaves in leaves
    ]
    root, source_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], arity
    )
    return sort_rows(
        (*entry, subroot, root, leaf_proof + source_proof)
        for source_leaves, (subroot, leaf_proofs), source_proof in zip(
            leaves, trees, source_proofs
        )
        for entry, leaf_proof in zip(source_leaves, leaf_proofs)
    )


def make_corpus(sizes: list[int]) -> list[tuple]:
    sources = (source for source, size in zip(SOURCES, sizes) for _ in range(size))
    return [(-7 * i, source, "fr", i, f"Té {i}") for i, source in enumerate(sources, 1)]


@pytest.mark.parametrize(
    ("arity", "sizes"),
    [(16, [3, 1, 16, 17, 257, 2, 33]), (2, [5, 1, 2, 8, 3]), (3, [0, 1])],
)
def test_proofs_match_reference_merkle_tree(spark, arity, sizes):
    rows = make_corpus(sizes) + [
        (doc_id, None, None, None, body)
        for doc_id, body in edge_case_documents()
        if sizes[0]
    ]
    extra_columns = {
        name: lit(1)
        for name in [*CONFLICTING_COLUMN_NAMES, "tree", "index", "leaf"]
        if name != "source"
    }
    docs_df = spark.createDataFrame(rows, SCHEMA).withColumns(extra_columns)
    manifest = Manifest.build(docs_df.repartition(5), arity=arity)
    verification_df = manifest.verify(docs_df)
    expected = reference_merkle_proofs(rows, arity)
    assert collect_sorted_rows(verification_df) == [
        (*row, row[3], True) for row in expected
    ]
    assert manifest.root() == expected[0][3]


def test_saved_manifest_detects_changed_missing_and_added_rows(spark, tmp_path):
    rows = make_corpus([0, 0, 20, 4])
    Manifest.build(spark.createDataFrame(rows, SCHEMA)).save(str(tmp_path / "manifest"))
    manifest = Manifest.load(spark, str(tmp_path / "manifest"))
    assert collect_sorted_rows(manifest.proofs()) == reference_merkle_proofs(rows, 16)

    # These rows are tampered with on purpose: one moves to another source, one is edited and one is added.
    moved = (-14, "B", *rows[1][2:])
    edited = (*rows[2][:4], "other")
    added = (5, *rows[3][1:])
    tampered_df = spark.createDataFrame([moved, edited, added, *rows[3:]], SCHEMA)
    failed_df = manifest.verify(tampered_df).filter("NOT verified")
    assert collect_sorted_rows(
        failed_df.selectExpr("doc_id", "folded_root IS NULL")
    ) == [(-21, False), (-14, False), (-7, True)]
    assert collect_sorted_rows(manifest.unlisted(tampered_df)) == sort_rows(
        (row[0], hash_leaf(row)) for row in (moved, edited, added)
    )
    with pytest.raises(FileNotFoundError):
        Manifest.load(spark, str(tmp_path))


def test_incremental_update_matches_full_rebuild_and_reports_changes(spark):
    rows = make_corpus([2, 3, 5, 2, 1])
    old_manifest = Manifest.build(spark.createDataFrame(rows, SCHEMA), arity=3)
    # Source "B" loses a row and gains a duplicate and a null-id row. "é" is edited, and "new" has the deepest subtree.
    incoming_rows = [
        rows[11],
        rows[11],
        (None, "B", None, None, None),
        (*rows[12][:4], ""),
    ]
    incoming_rows += [(doc_id, "new", "fr", 1, "x") for doc_id in range(10)]
    docs_df = spark.createDataFrame(incoming_rows, SCHEMA).withColumns(
        {"tree": lit(1), "gain": lit(1)}
    )
    new_manifest = old_manifest.updated(docs_df, withdrawn=[None, "B", "unknown"])
    assert collect_sorted_rows(new_manifest.proofs()) == reference_merkle_proofs(
        rows[2:10] + incoming_rows, 3
    )
    changes = [
        (None, -7, "removed"),
        (None, -14, "removed"),
        ("B", -77, "removed"),
        ("é", -91, "changed"),
    ]
    changes += [
        ("B", -84, "added"),
        ("B", None, "added"),
        *(("new", doc_id, "added") for doc_id in range(10)),
    ]
    assert collect_sorted_rows(new_manifest.changes_since(old_manifest)) == sort_rows(
        changes
    )


def test_empty_manifest_has_no_root(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    manifest = Manifest.build(empty_df)
    assert manifest.root() is None and manifest.verify(empty_df).collect() == []
    assert (
        manifest.updated(empty_df).root() is None
        and manifest.changes_since(manifest).isEmpty()
    )


def test_single_source_of_identical_rows_is_indexed_in_parallel(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    leaves_df = merkle.index_leaves(
        store(spark.range(4000).selectExpr("X'' AS tree", "1 AS doc_id")), ["doc_id"]
    )
    assert collect_sorted_rows(leaves_df, "index", "width") == [
        (index, 4000) for index in range(4000)
    ]
    assert len(leaves_df.inputFiles()) == 8
