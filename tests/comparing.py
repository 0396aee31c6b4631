"""Helpers for comparing a DataFrame with DuckDB reference results computed from the same files."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfshare.queries import sql


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                f"{table_path}/*.parquet" if table_path.is_dir() else str(table_path)
            ).create_view(table_path.stem)
        return conn.sql(statement).to_arrow_table()


def run_reference_query(data_dir: str, query_name: str) -> pa.Table:
    """Run one of the library's SQL files in DuckDB and return the result."""
    return run_sql(data_dir, sql.load_query(query_name))


def run_queries(
    spark: SparkSession, data_dir: str, queries: Iterable[Callable]
) -> dict[str, Future[pa.Table]]:
    """Return result futures by query name. Queries run concurrently because planning dominates on small tables."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            query.__name__: pool.submit(lambda q: q(spark, data_dir).toArrow(), query)
            for query in queries
        }


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) of a small DataFrame as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*columns or ["*"]).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def count_scanned_rows(df: DataFrame) -> int:
    """Run a query and count the rows output by its file scans, before Spark applies its own filters."""

    def sum_scan_rows(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return sum_scan_rows(
                node.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else node.plan()
            )
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    fresh_df = df.select("*")
    fresh_df.collect()
    return sum_scan_rows(fresh_df._jdf.queryExecution().executedPlan())


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and small floating-point differences."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    assert [column.null_count for column in actual] == [
        column.null_count for column in expected
    ]
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual),
        _to_sorted_pandas(expected),
        rtol=1e-9,
        atol=1e-9,
        check_dtype=False,
    )


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    """Convert to pandas, sorting by non-float columns first so that rounding errors do not change the order."""
    normalized_columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table
    ]
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return (
        pa.table(normalized_columns, table.column_names)
        .sort_by([(field.name, "ascending") for field in sort_fields])
        .to_pandas()
    )


def collect_shuffle_stats(df: DataFrame) -> list[tuple[list[str], int]]:
    """Run a query and return the column names and row count of each shuffle."""

    def find_shuffles(node) -> list[tuple[list[str], int]]:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return find_shuffles(
                node.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else node.plan()
            )
        shuffles = [
            shuffle
            for i in range(node.children().size())
            for shuffle in find_shuffles(node.children().apply(i))
        ]
        if node_type == "ShuffleExchangeExec":
            shuffles.append(
                (
                    list(node.schema().fieldNames()),
                    node.metrics().apply("shuffleRecordsWritten").value(),
                )
            )
        return shuffles

    fresh_df = df.select("*")
    fresh_df.collect()
    return find_shuffles(fresh_df._jdf.queryExecution().executedPlan())
