"""Contract tests for all document operators: passthrough columns, empty input and invalid UTF-8."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, concat, create_map, lit, when

from shelfshare.llm.bpe import BytePairCodec, tokenize
from shelfshare.llm.decontamination import find_contamination
from shelfshare.llm.infilling import fill_in_middle
from shelfshare.llm.jaccard import count_near_duplicates, group_near_duplicates
from shelfshare.llm.licenses import scan_licenses
from shelfshare.llm.lines import remove_common_lines
from shelfshare.llm.quality import score_quality, train_quality_model
from shelfshare.llm.sharding import assign_shards
from shelfshare.llm.substrings import remove_repeats
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    create_documents_df,
    generate_words,
    text,
)

OPERATORS = {
    "repeats": remove_repeats,
    "near_duplicates": group_near_duplicates,
    "links": count_near_duplicates,
    "shards": lambda df: assign_shards(df, 2),
    "quality": lambda df: score_quality(
        df, train_quality_model(df, df.withColumn("quality", df.doc_id % 2))
    ),
    "licenses": scan_licenses,
    "tokens": lambda df: tokenize(
        df, BytePairCodec({bytes([byte]): byte for byte in range(256)})
    ),
    "contamination": lambda df: find_contamination(
        df, df.withColumn("item_id", df.doc_id)
    ),
    "lines": remove_common_lines,
    "infilling": fill_in_middle,
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_extra_columns_pass_through_and_empty_input_preserves_schema(spark, operator):
    # Deliberately corrupt the last document by appending invalid UTF-8 bytes.
    corrupted_text = concat(col("text").cast("binary"), lit(b" \xff\xc3")).cast(
        "string"
    )
    base_df = create_documents_df(
        spark, [(n, text(generate_words("same", 40))) for n in range(4)]
    )
    base_df = base_df.withColumn(
        "text", when(col("doc_id") == 3, corrupted_text).otherwise(col("text"))
    )
    expected_df = operator(base_df)
    passthrough_columns = [
        name
        for name in CONFLICTING_COLUMN_NAMES
        if name.lower() not in expected_df.columns
    ]

    actual_df = operator(
        base_df.withColumns(
            {name: create_map(lit(name), lit(1)) for name in CONFLICTING_COLUMN_NAMES}
        )
    )
    assert sorted(actual_df.columns) == sorted(
        expected_df.columns + passthrough_columns
    )
    rows = sorted(actual_df.collect(), key=lambda row: row.doc_id)
    assert [
        tuple(row[name] for name in expected_df.columns) for row in rows
    ] == collect_sorted_rows(expected_df)
    assert all(row[name] == {name: 1} for row in rows for name in passthrough_columns)

    empty_df = operator(create_documents_df(spark, []))
    assert empty_df.dtypes == expected_df.dtypes and empty_df.collect() == []
