from __future__ import annotations

import re
from collections import Counter

import pytest

from shelfshare.llm.substrings import remove_repeats
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    edge_case_documents,
    generate_words,
    text,
)


def reference_substring_dedup(rows, window):
    tokenized_docs = [(body or "").encode().split() for _, body in rows]
    doc_ngrams = [
        [b" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in tokenized_docs
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, tokenized_docs, doc_ngrams):
        removed_indices = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield doc_id, len(words), len(removed_indices), b" ".join(
            w for i, w in enumerate(words) if i not in removed_indices
        ).decode()


def assert_matches_reference(spark, rows, window):
    deduplicated_df = remove_repeats(
        create_documents_df(spark, rows), window, keep_layout=False
    )
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "n_words", "n_removed", "kept_text"
    ) == sort_rows(reference_substring_dedup(rows, window))


def test_edge_case_rows_match_reference(spark):
    assert_matches_reference(spark, edge_case_documents(), 35)


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 5000), (6, 5), (9, 3)])
def test_random_repeats_in_small_vocabulary_match_reference(spark, window, vocabulary):
    assert_matches_reference(
        spark,
        [(n, text(generate_words(n, n % 50, vocabulary))) for n in range(200)],
        window,
    )


def test_detects_full_window_at_any_offset_and_ignores_shorter_repeats(spark):
    rows = [
        (
            100 * length + offset,
            text(
                generate_words((length, offset), offset),
                generate_words(length, length),
                generate_words((offset, length), 3),
            ),
        )
        for length in (34, 35)
        for offset in range(20)
    ]
    actual = collect_sorted_rows(
        remove_repeats(create_documents_df(spark, rows)), "doc_id", "removed_spans"
    )
    assert actual == [(3400 + offset, []) for offset in range(20)] + [
        (3500 + start, [(start, start + 35)]) for start in range(20)
    ]


def test_frequent_block_is_extended_separately_per_context(spark):
    passages = [
        generate_words(("before", n), 8)
        + generate_words("common", 25)
        + generate_words(("after", n), 8)
        for n in range(400)
    ]
    rows = [(n, text(generate_words(n, n % 7), passages[n % 400])) for n in range(500)]
    assert_matches_reference(spark, rows, 35)


def test_preserves_whitespace_outside_removed_spans(spark):
    rows = [(1, " Title\n\na b\tc  end\n"), (2, "x\na b c")]
    assert collect_sorted_rows(
        remove_repeats(create_documents_df(spark, rows), 3), "kept_text"
    ) == [(" Title\n\nend\n",), ("x\n",)]


def test_text_column_is_shuffled_once(spark, configure, small_chain):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deduplicated_df = remove_repeats(
        spark.read.parquet(f"{small_chain}/documents.parquet").select("doc_id", "text")
    )
    deduplicated_df.collect()
    plan = (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert (
        sum("FileScan" in line and "text:string" in line for line in plan.splitlines())
        == 1
    )
    assert not re.search(r"Exchange.*\n.*WindowGroupLimit", plan)
