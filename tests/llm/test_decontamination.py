from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from shelfshare.llm import decontamination
from shelfshare.llm.decontamination import find_contamination, find_unmatchable_items
from shelfshare.llm.queries import benchmark_contamination
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    create_documents_df,
    edge_case_documents,
    generate_words,
    text,
)


def reference_greedy_tiling(item, words, min_tile):
    """Repeatedly take the longest remaining match, masking its words with sentinels so they cannot match again."""
    item, words, tiles = list(item), list(words), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(words)):
                length = 0
                while (
                    i + length < len(item)
                    and j + length < len(words)
                    and item[i + length] == words[j + length]
                ):
                    length += 1
                best = (i, j, length) if length > best[2] else best
        i, j, length = best
        if length < min_tile:
            return tiles
        item[i : i + length], words[j : j + length] = [object()] * length, [
            object()
        ] * length
        tiles.append(best)


def collect_leaks_by_document(spark, rows, items, **options):
    results = find_contamination(
        create_documents_df(spark, rows),
        create_documents_df(spark, items, "item_id"),
        **options,
    ).collect()
    assert len(results) == len(rows) and all(
        row.contaminated == bool(row.leaks) for row in results
    )
    return {(row.doc_id, row.text): row.leaks for row in results}


@pytest.mark.parametrize("block_bytes", [10**6, 300])
def test_tiles_match_reference_greedy_tiling(spark, block_bytes):
    rows = [(n, text(generate_words(n, n, 4))) for n in range(50)]
    items = [(n, text(generate_words(("item", n), 4 + 2 * n, 4))) for n in range(12)]
    leaks_by_doc = collect_leaks_by_document(
        spark, rows, items, min_coverage=0.6, min_tile=3, block_bytes=block_bytes
    )
    for row in rows:
        tilings = [
            (n, item.split(), reference_greedy_tiling(item.split(), row[1].split(), 3))
            for n, item in items
        ]
        leaks = [
            (n, sum(tile[2] for tile in tiles) / len(item), tiles)
            for n, item, tiles in tilings
        ]
        assert leaks_by_doc[row] == sorted(
            (leak for leak in leaks if leak[1] >= 0.6), key=lambda leak: -leak[1]
        )
    assert 10 < sum(map(bool, leaks_by_doc.values())) < 50


def test_detects_reordered_and_reformatted_passages_but_not_repeated_fragments(spark):
    item = [f"é{word}" for word in generate_words("item", 40)]
    rows = [
        (
            1,
            text(
                item[30:],
                generate_words(1, 100),
                item[:15],
                generate_words(2, 5),
                item[15:30],
            ),
        ),
        (2, ",\n".join(item).upper()),
        (3, text(generate_words(3, 50), item[5:25])),
        (4, text(item[5:24] * 10)),
        (5, text(reversed(item))),
    ]
    leaks_by_doc = collect_leaks_by_document(spark, rows, [(7, text(item))])
    assert [[leak.coverage for leak in leaks_by_doc[row]] for row in rows] == [
        [1.0],
        [1.0],
        [0.5],
        [],
        [],
    ]


@pytest.mark.parametrize("block_bytes", [10**6, 0])
def test_detects_cjk_text_punctuation_variants_and_short_items(spark, block_bytes):
    items = [
        "下列哪个城市是法国的首都？",
        "Who wrote “it’s over” in the «last» act—and why?",
    ]
    items += ["Define cold fusion", "Why not", "?"]
    texts = [
        "今天的问题:下列哪个城市是法国的首都?答案在后面",
        "Quiz. Who wrote \"it's over\" in the 'last' act - and why? Discuss.",
        "We first define cold fusion, and why not?",
        "Define cold, not fusion. 法国的城市很多",
    ]
    rows = list(enumerate(texts))
    leaks_by_doc = collect_leaks_by_document(
        spark, rows, enumerate(items), block_bytes=block_bytes
    )
    assert [[leak[:2] for leak in leaks_by_doc[row]] for row in rows] == [
        [(0, 1.0)],
        [(1, 1.0)],
        [(2, 1.0)],
        [],
    ]
    unmatchable_df = find_unmatchable_items(
        create_documents_df(spark, enumerate(items), "item_id")
    )
    assert collect_sorted_rows(unmatchable_df, "item_id", "n_words") == [(3, 2), (4, 0)]


def test_large_benchmark_join_does_not_materialize_corpus(
    spark, medium_chain, monkeypatch
):
    docs_df, items_df = (
        spark.read.parquet(f"{medium_chain}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    docs_df = docs_df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )
    expected = collect_sorted_rows(find_contamination(docs_df, items_df))
    stored_dfs = []
    original_store = decontamination.store

    def store_spy(df):
        stored_dfs.append(original_store(df))
        return stored_dfs[-1]

    monkeypatch.setattr(decontamination, "store", store_spy)
    assert (
        collect_sorted_rows(find_contamination(docs_df, items_df, block_bytes=1000))
        == expected
    )
    bytes_written = sum(
        Path(file.removeprefix("file://")).stat().st_size
        for df in stored_dfs
        for file in df.inputFiles()
    )
    assert bytes_written < Path(medium_chain, "documents.parquet").stat().st_size / 4


@pytest.mark.parametrize("block_bytes", [10**6, 0])
def test_handles_edge_case_documents_and_items(spark, block_bytes):
    passage = text(generate_words("passage", 60))
    items = [
        (2, passage),
        (2, passage),
        (None, passage),
        (3, None),
        (4, ""),
        (5, "one"),
        (6, "again " * 900),
    ]
    leaks_by_doc = collect_leaks_by_document(
        spark, edge_case_documents(), items, block_bytes=block_bytes
    )
    for (_, body), leaks in leaks_by_doc.items():
        normalized = " ".join(re.findall(r"\w+", (body or "").lower()))
        expected = (
            [None, 2]
            if passage[20:-20] in normalized
            else [6] if normalized.startswith("again") else []
        )
        assert [leak.item_id for leak in leaks] == expected


def test_empty_benchmark_flags_no_documents(spark):
    assert collect_leaks_by_document(spark, [(1, "a b c d e")], []) == {
        (1, "a b c d e"): []
    }


def test_contamination_query_flags_only_documents_containing_an_item(
    spark, medium_chain
):
    items = [
        item
        for (item,) in collect_sorted_rows(
            spark.read.parquet(f"{medium_chain}/benchmark.parquet"), "text"
        )
    ]
    rows = collect_sorted_rows(
        spark.read.parquet(f"{medium_chain}/documents.parquet"), "doc_id", "text"
    )
    expected = [(doc_id, any(item in body for item in items)) for doc_id, body in rows]
    assert (
        collect_sorted_rows(
            benchmark_contamination(spark, medium_chain), "doc_id", "contaminated"
        )
        == expected
    )
    assert any(is_contaminated for _, is_contaminated in expected)


def test_contamination_query_matches_reference_in_all_columns(spark, tmp_path):
    rows, items = (
        [(n, text(generate_words((size, n), 6 + 3 * n, 3))) for n in range(size)]
        for size in (25, 8)
    )
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    create_documents_df(spark, items, "item_id").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    expected = []
    for doc_id, body in rows:
        tilings = (
            (n, item.split(), reference_greedy_tiling(item.split(), body.split(), 4))
            for n, item in items
        )
        coverage_by_item = {
            n: sum(tile[2] for tile in tiles) / len(item) for n, item, tiles in tilings
        }
        leaked_ids = [n for n, coverage in coverage_by_item.items() if coverage >= 0.5]
        best_id = max(leaked_ids, key=coverage_by_item.get, default=None)
        expected.append(
            (
                doc_id,
                bool(leaked_ids),
                coverage_by_item.get(best_id, 0),
                len(leaked_ids),
                best_id,
            )
        )
    assert (
        collect_sorted_rows(benchmark_contamination(spark, str(tmp_path))) == expected
    )
    assert len({row[3] for row in expected}) > 3
