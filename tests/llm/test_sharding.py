from __future__ import annotations

import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from shelfshare.llm import sharding
from shelfshare.llm.queries import shuffled_shards
from shelfshare.llm.sharding import assign_shards, communication_matrix
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import create_documents_df, sort_rows, edge_case_documents


def expected_shard_slots(count, shards):
    return [
        (shard, slot)
        for shard in range(shards)
        for slot in range(count // shards + (shard < count % shards))
    ]


@pytest.mark.parametrize(
    "count, shards",
    [(1, 24), (23, 24), (10_007, 24), (700, 1), (1000, 300), (250_003, 100_000)],
)
def test_shards_have_exact_sizes_and_contiguous_slots(spark, count, shards):
    sharded_rows = assign_shards(spark.range(count).toDF("doc_id"), shards).collect()
    assert sorted(
        (row.shard, row.slot) for row in sharded_rows
    ) == expected_shard_slots(count, shards)
    assert sorted(row.doc_id for row in sharded_rows) == list(range(count))


def test_shard_assignment_depends_on_seed_not_partitioning(spark):
    df = spark.range(2000).toDF("doc_id")
    baseline = collect_sorted_rows(assign_shards(df, 5))
    assert (
        baseline
        == collect_sorted_rows(assign_shards(df.repartition(7), 5))
        != collect_sorted_rows(assign_shards(df, 5, seed=1))
    )
    assert np.abs(np.corrcoef(np.array(baseline).T)[0, 1:]).max() < 0.08


def test_multilevel_shuffle_uses_bounded_matrices(spark, monkeypatch):
    for name, value in {"BLOCK_ROWS": 100, "MIN_BLOCKS": 1, "FANOUT": 6}.items():
        monkeypatch.setattr(sharding, name, value)
    matrices = []

    def record_matrix(*args):
        matrices.append(communication_matrix(*args))
        return matrices[-1]

    monkeypatch.setattr(sharding, "communication_matrix", record_matrix)
    df = spark.range(19_001).selectExpr(
        "id AS doc_id", "pmod(xxhash64(0, id), 191) div 48 AS origin"
    )
    sharded_df = assign_shards(df, 7).toPandas()
    assert sorted(zip(sharded_df.shard, sharded_df.slot)) == expected_shard_slots(
        19_001, 7
    )
    assert sum(matrix.sum() for matrix in matrices) == 3 * 19_001
    assert all(
        matrix.shape[1] <= 6 and matrix.sum(axis=1).max() < 150 for matrix in matrices
    )
    # Chi-squared test that a row's shard is independent of its source block. 42.3 is the 99.9% critical value.
    observed = sharded_df.groupby(["origin", "shard"]).size().unstack().to_numpy()
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    assert ((observed - expected) ** 2 / expected).sum() < 42.3


def test_communication_matrix_matches_uniform_permutation_distribution():
    source_sizes = np.array([3, 0, 2, 1])
    target_sizes = np.array([2, 3, 1])
    row_offsets = np.repeat(np.arange(4), source_sizes) * 3
    exact_counts = Counter(
        tuple(np.bincount(row_offsets + targets, minlength=12))
        for targets in permutations(np.repeat(range(3), target_sizes))
    )
    rng = np.random.default_rng(0)
    sampled_counts = Counter(
        tuple(communication_matrix(source_sizes, target_sizes, rng).ravel())
        for _ in range(7200)
    )
    assert sampled_counts.keys() == exact_counts.keys()
    assert all(
        abs(sampled_counts[matrix] - 10 * count) < 4 * (10 * count) ** 0.5
        for matrix, count in exact_counts.items()
    )


def test_communication_matrix_is_exact_for_a_trillion_rows():
    sizes = np.full(100, 10**10)
    matrix = communication_matrix(sizes, sizes, np.random.default_rng(0))
    assert (matrix.sum(axis=0) == sizes).all() and (matrix.sum(axis=1) == sizes).all()
    assert matrix.std() == pytest.approx(9900, rel=0.03)


def test_edge_case_rows_are_sharded_and_checksummed_without_python_udfs(
    spark, tmp_path
):
    rows = edge_case_documents()
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    sharded_df = shuffled_shards(spark, str(tmp_path), shards=4)
    encoded_docs = [(doc_id, (body or "").encode()) for doc_id, body in rows]
    expected = sort_rows(
        (doc_id, len(data) + 8, zlib.crc32(data), "rows", None)
        for doc_id, data in encoded_docs
    )
    assert (
        collect_sorted_rows(
            sharded_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
        )
        == expected
    )
    assert collect_sorted_rows(sharded_df, "shard", "slot") == expected_shard_slots(
        len(rows), 4
    )
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("EvalPython", "Arrow", "ExistingRDD", "SinglePartition")
    )
