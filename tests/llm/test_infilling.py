from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from shelfshare.llm.fenwick import BLOCK_BYTES, FenwickTree
from shelfshare.llm.infilling import InfillingConfig, fill_in_middle, restore_text
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import create_documents_df, sort_rows, edge_case_documents

UNIT_PATTERNS = {
    "token": "[A-Za-z]+|[^A-Za-z]",
    "character": "(?s).",
    "line": "[^\n]*\n|[^\n]+",
}


def reference_infilling_example(
    doc_id: int | None, body: str | None, config: InfillingConfig
) -> tuple:
    body = body or ""
    units = re.findall(UNIT_PATTERNS[config.unit], body)
    hex_digest = sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(hex_digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if (
        not body
        or any(sentinel in body for sentinel in config.sentinels)
        or draws[2] % 100 >= config.percent
    ):
        return doc_id, len(units), "plain", None, None, body
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    segments = ["".join(part) for part in (units[:low], units[high:], units[low:high])]
    prefix, suffix, middle = (
        sentinel + segment for sentinel, segment in zip(config.sentinels, segments)
    )
    suffix_first = draws[3] % 100 < config.suffix_first_percent
    form, context = (
        ("spm", suffix + prefix) if suffix_first else ("psm", prefix + suffix)
    )
    return (
        doc_id,
        len(units),
        form,
        len(segments[0]),
        len(segments[2]),
        context + middle,
    )


@pytest.mark.parametrize(
    "chosen",
    [
        InfillingConfig(),
        InfillingConfig(unit="character", percent=100, suffix_first_percent=50, seed=7),
        InfillingConfig(unit="line", sentinels=("«before»", "«after»", "«gap»")),
    ],
)
def test_examples_match_reference_and_round_trip(spark, chosen):
    edge_case_texts = [
        "a<S>b",
        "<",
        "<P",
        "<<<S<M",
        "é" * 500,
        "a" * BLOCK_BYTES * 5 + " b",
        "x\n\ny\n",
        "😀a😀" * 99,
        "ab",
    ]
    rows = [*edge_case_documents(), *enumerate(edge_case_texts * 20, 1000)]
    examples_df = fill_in_middle(create_documents_df(spark, rows), chosen)
    actual = collect_sorted_rows(
        examples_df,
        "doc_id",
        "n_units",
        "form",
        "prefix_chars",
        "middle_chars",
        "output",
    )
    assert actual == sort_rows(
        reference_infilling_example(*row, chosen) for row in rows
    )
    assert {row[2] for row in actual} == {"plain", "psm", "spm"}
    restored_df = examples_df.select(
        "doc_id", restore_text(col("output"), col("form"), chosen)
    )
    assert collect_sorted_rows(restored_df) == sort_rows(
        (doc_id, body or "") for doc_id, body in rows
    )


def test_invalid_utf8_round_trips(spark):
    # This text is deliberately corrupted.
    invalid_utf8 = b"\x80\x80 caf\xc3 \xff\xfe tail \xe2\x82"
    examples_df = fill_in_middle(
        spark.range(40).select(
            col("id").alias("doc_id"), lit(invalid_utf8).alias("text")
        )
    )
    assert set(
        collect_sorted_rows(
            examples_df.select(restore_text(col("output"), col("form")).cast("binary"))
        )
    ) == {(invalid_utf8,)}


@settings(deadline=None)
@given(
    st.integers(1, 20 * BLOCK_BYTES),
    st.sampled_from([0.002, 0.3, 1.0]),
    st.integers(0, 9),
)
def test_fenwick_rank_and_select_match_prefix_sums(length, density, seed):
    masks = np.random.default_rng(seed).random((2, length)) < [[density], [0.5]]
    tree = FenwickTree(masks)
    prefix_sums = np.pad(masks.cumsum(axis=1), ((0, 0), (1, 0)))
    assert np.array_equal(tree.before(np.arange(length + 1)), prefix_sums)
    offsets, counts_before = tree.find(0, np.arange(masks[0].sum()))
    assert np.array_equal(offsets, np.flatnonzero(masks[0])) and np.array_equal(
        counts_before, prefix_sums[:, offsets]
    )


@pytest.mark.parametrize(
    "wrong",
    [
        {"unit": "byte"},
        {"percent": 101},
        {"sentinels": ("<a>", "<a>", "<b>")},
        {"sentinels": ("|a|", "<b>", "<c>")},
    ],
)
def test_rejects_invalid_config(wrong):
    with pytest.raises(ValueError):
        InfillingConfig(**wrong)
