from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfshare.llm import queries, sql
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import edge_case_documents

REFERENCE_SQL_BY_QUERY = {
    queries.substring_dedup: sql.TEXTS_WITHOUT_REPEATS,
    queries.jaccard_join: sql.NEAR_DUPLICATE_GROUPS,
    queries.top_k_search: sql.HIGHEST_INNER_PRODUCTS,
    queries.line_dedup: sql.TEXTS_WITHOUT_COMMON_LINES,
    queries.merkle_manifest: sql.MANIFEST_WITH_TAMPERING_DRILL,
    queries.warc_round_trip: sql.ARCHIVED_PAGES,
    queries.infilling_examples: sql.INFILLING_EXAMPLES,
}


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, medium_chain, query):
    assert_same_rows(
        query(spark, medium_chain), run_sql(medium_chain, REFERENCE_SQL_BY_QUERY[query])
    )


@pytest.mark.parametrize("count", [0, 400])
@pytest.mark.parametrize(
    "query",
    [queries.merkle_manifest, queries.warc_round_trip, queries.infilling_examples],
)
def test_query_matches_reference_sql_on_edge_cases_and_empty_input(
    spark, tmp_path, query, count
):
    edge_case_texts = [
        body for _, body in edge_case_documents() if len(body or "") < 10_000
    ] + ["A<M>b", "<P"]
    ids = pa.array([7 * i - 99 for i in range(count)], pa.int64())
    texts = pa.array(
        [edge_case_texts[i % len(edge_case_texts)] for i in range(count)], pa.string()
    )
    sources = pa.array(
        [[None, "", "É", f"s{i % 90}"][i % 4] for i in range(count)], pa.string()
    )
    metadata_columns = {
        "lang": sources[::-1],
        "source": sources,
        "n_chars": pa.nulls(count, pa.int64()),
    }
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts, **metadata_columns}),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pa.table({"page_id": ids[::-1], "url": sources, "html": texts}),
        tmp_path / "pages.parquet",
    )
    assert_same_rows(
        query(spark, str(tmp_path)),
        run_sql(str(tmp_path), REFERENCE_SQL_BY_QUERY[query]),
    )
