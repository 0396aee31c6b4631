from __future__ import annotations

import math
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from shelfshare.llm.lines import _drop_lines, remove_common_lines
from shelfshare.llm.sorted_runs import SortedRuns
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import create_documents_df, sort_rows, edge_case_documents


def reference_line_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    def sort_key(doc_id):
        return -math.inf if doc_id is None else doc_id

    doc_ids_by_line = defaultdict(set)
    for doc_id, body in rows:
        for line in (body or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(sort_key(doc_id))
    owner_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    for doc_id, body in rows:
        lines = (body or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize(line), sort_key(doc_id)) == sort_key(doc_id)
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def assert_matches_reference(spark, rows, **options):
    deduped_df = remove_common_lines(create_documents_df(spark, rows), **options)
    assert collect_sorted_rows(
        deduped_df, "doc_id", "n_lines", "n_dropped", "kept_text"
    ) == sort_rows(reference_line_dedup(rows))


@pytest.mark.parametrize(("batches", "fanout"), [(1, 2), (5, 2), (7, 3)])
def test_batching_and_compaction_do_not_change_result(spark, batches, fanout):
    rng = random.Random(0)
    lines = [f"this is line number {rng.randrange(400)}" for _ in range(1000)]
    rows = [
        (
            n * n - 50,
            "\n".join(lines[n::200] + ["footer of every third page"] * (n % 3 == 0)),
        )
        for n in range(200)
    ]
    assert_matches_reference(spark, rows, batches=batches, fanout=fanout)


def test_handles_edge_case_documents_and_dedup_keys(spark):
    shared_lines = [
        "é" * 19,
        "é" * 20,
        "\U0001f600" * 19,
        "x" * 19 + " ",
        " " * 30,
        "only two documents have this",
    ]
    rows = [
        (None, "\n".join([*shared_lines[:5], "Mixed Case And Padding Agree"])),
        (
            201,
            "\n".join(
                [*shared_lines, *shared_lines, "\x0b mixed case and padding agree\r"]
            ),
        ),
        (201, "\n".join(shared_lines)),
        (
            202,
            "\n".join(
                [
                    *shared_lines,
                    "É" * 20,
                    "MIXED CASE AND PADDING AGREE",
                    "mixed case and padding agree",
                    "",
                ]
            ),
        ),
        (203, "\u00a0mixed case and padding agree"),
    ]
    assert_matches_reference(spark, edge_case_documents() + rows)


def test_rows_with_duplicate_ids_receive_only_their_own_lines(spark, monkeypatch):
    def drop_at_most_one(texts, lines_to_drop, original_drop_lines=_drop_lines):
        if max(lines_to_drop.value_lengths().fill_null(0).to_pylist()) > 1:
            raise ValueError("a row was sent the lines of other rows")
        return original_drop_lines(texts, lines_to_drop)

    monkeypatch.setattr("shelfshare.llm.lines._drop_lines", drop_at_most_one)
    rows = [
        (doc_id, f"three documents have line {n}\nown")
        for doc_id in (None, 7, 8)
        for n in range(50)
    ]
    rows += [
        (doc_id, f"many rows of two documents have this\n{n}")
        for doc_id in (7, 8)
        for n in range(5)
    ]
    assert_matches_reference(spark, rows, batches=2)


def test_runs_are_sorted_compacted_and_never_shuffled(spark):
    tables_before = spark.catalog.listTables()
    with SortedRuns(spark, buckets=3, fanout=2) as runs:
        added_runs = [
            runs.add(
                spark.range(100 * (n + 1)).selectExpr("id AS hash", f"{n} AS batch")
            )
            for n in range(6)
        ]
        assert list(map(len, runs.levels)) == [2, 0, 1]
        compacted_df = spark.table(runs.levels[2][0])
        assert (
            collect_sorted_rows(compacted_df) == [(n, n // 100) for n in range(400)]
            and len(compacted_df.inputFiles()) == 3
        )
        for file in compacted_df.inputFiles():
            hashes = pq.read_table(file)["hash"].to_pylist()
            assert hashes == sorted(hashes)
        plan = (
            runs.unseen(spark.range(9).toDF("hash"))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        assert (plan.count("SortMergeJoin"), plan.count("Exchange")) == (3, 1)
    assert [collect_sorted_rows(run) for run in added_runs] == [
        [(100 * n + offset, n) for offset in range(100)] for n in range(6)
    ]
    assert spark.catalog.listTables() == tables_before
