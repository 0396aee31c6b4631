from __future__ import annotations

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from shelfshare.llm.queries import load_multilingual_codec
from shelfshare.workspace import store
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    create_documents_df,
    edge_case_documents,
    generate_words,
    text,
)

FOOTER = text(generate_words("footer", 6))
BENCHMARK_ITEM = generate_words("item", 30)
CLEAN_DOCS = [(n, text(generate_words(n, 80))) for n in range(30)]
# Synthetic spam: a single repeated word.
LOW_QUALITY_DOCS = [(100 + n, f"BUY{n}!! " * 80) for n in range(30)]
DOCS_WITH_FOOTER = [
    (n, f"{text(generate_words(n, 80))}\n{FOOTER}") for n in (200, 201, 202)
]
DUPLICATE_DOCS = [(300, CLEAN_DOCS[0][1]), (301, text(generate_words(1, 80)[3:]))]
CONTAMINATED_DOCS = [
    (400, text(BENCHMARK_ITEM[15:], generate_words(400, 50), BENCHMARK_ITEM[:15]))
]


def write_tables(spark, data_dir, rows, labels, items) -> str:
    docs_df = create_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_documents_df(spark, items, "item_id").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, tmp_path):
    labels = [
        (doc_id, int(doc_id < 100)) for doc_id, _ in CLEAN_DOCS + LOW_QUALITY_DOCS
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + DOCS_WITH_FOOTER
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS,
        labels,
        [(1, text(BENCHMARK_ITEM))],
    )
    decoded = load_multilingual_codec().decode("token_ids").cast("string")
    tokens_df = corpus_pipeline.run(spark, data_dir).withColumn("text", decoded)
    expected = [
        *CLEAN_DOCS,
        (200, text(generate_words(200, 80))),
        (201, text(generate_words(201, 80))),
        DOCS_WITH_FOOTER[2],
    ]
    assert collect_sorted_rows(tokens_df, "doc_id", "text", "n_chars", "lossless") == [
        (n, body, len(body), True) for n, body in expected
    ]


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).collect()
        == []
    )


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality", 0),
        ("line_dedup", 0),
        ("near_duplicates", 6),
        ("decontamination", 7),
        ("tokens", 0),
    ],
)
def test_stage_handles_edge_cases_and_conflicting_columns(
    spark, tmp_path, name, dropped
):
    data_dir = write_tables(
        spark,
        tmp_path,
        edge_case_documents(),
        [(None, 0), (5, None)],
        [(1, text(generate_words("passage", 60)))],
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").withColumns(
        {c: lit(c) for c in CONFLICTING_COLUMN_NAMES}
    )
    result_df = store(dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir))
    assert result_df.count() == docs_df.count() - dropped
    if name == "tokens":
        assert result_df.filter("lossless").count() == docs_df.count()
    else:
        assert (
            result_df.dtypes == docs_df.dtypes
            and result_df.exceptAll(docs_df).isEmpty()
        )


def test_quality_filter_and_line_dedup_apply_with_edge_cases_and_conflicting_columns(
    spark, tmp_path
):
    labels = [
        (1000 + doc_id, int(doc_id < 100))
        for doc_id, _ in CLEAN_DOCS + LOW_QUALITY_DOCS
    ]
    rows = [
        *edge_case_documents(),
        *((1000 + doc_id, body) for doc_id, body in CLEAN_DOCS + LOW_QUALITY_DOCS),
        *DOCS_WITH_FOOTER,
    ]
    rows += [(None, LOW_QUALITY_DOCS[0][1]), (None, FOOTER), DOCS_WITH_FOOTER[0]]
    data_dir = write_tables(spark, tmp_path, rows, labels, [])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").withColumns(
        {c: lit(c) for c in CONFLICTING_COLUMN_NAMES}
    )

    filtered_df = store(corpus_pipeline.keep_good_quality(spark, docs_df, data_dir))
    assert (
        filtered_df.exceptAll(docs_df).isEmpty()
        and filtered_df.filter("text LIKE 'BUY%'").isEmpty()
    )
    assert filtered_df.filter("doc_id BETWEEN 1000 AND 1029").count() == len(CLEAN_DOCS)

    deduped_df = store(corpus_pipeline.strip_common_lines(spark, docs_df, data_dir))
    changed_rows = [
        (None, ""),
        *((n, text(generate_words(n, 80))) for n in (200, 200, 201)),
    ]
    assert deduped_df.dtypes == docs_df.dtypes and deduped_df.count() == len(rows)
    assert collect_sorted_rows(deduped_df.exceptAll(docs_df)) == [
        (*row, len(row[1]), *CONFLICTING_COLUMN_NAMES) for row in changed_rows
    ]
