"""Tests for report file contents."""

from __future__ import annotations

from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import lit
from shelfshare.operators.units import UNIT_KEY
from shelfshare.sources import outputs
from shelfshare.sources.inputs import read_raw_table
from shelfshare.sources.outputs import OutputFolder
from tests.tables import WORKED_EXAMPLE_POLICY


def assign_clusters(units_df):
    return units_df.selectExpr(*UNIT_KEY, "int(store_number % 2) AS cluster_id")


def read_report(
    output: OutputFolder, name: str, key_columns: list[str]
) -> pd.DataFrame:
    parts = [
        pd.read_csv(part) for part in Path(output.report_path(name)).rglob("part-*")
    ]
    return (
        pd.DataFrame([row for part in parts for row in part.to_dict("records")])
        .set_index(key_columns)
        .sort_index()
    )


@pytest.mark.parametrize("ending", [".csv", ".txt"])
def test_writes_csv_files_per_review_and_removes_stale_files_on_retry(
    spark, output, monkeypatch, ending
):
    if ending == ".txt":
        monkeypatch.setattr(outputs, "reachable", lambda location: False)
    headers_df = spark.sql(
        "FROM VALUES ('a', 0, 'z,y'), ('a', 1, 'z,y'), ('b', 0, 'x') AS headers(review, part, line)"
    )
    lines_df = headers_df.where("part = 0").withColumn("line", lit('"é\n\n""", 1'))
    with output.edition():
        output.write_report_lines("main", headers_df, lines_df)
        output.write_report_lines(
            "main", headers_df.where("review = 'a'"), lines_df.where("review = 'a'")
        )
    report_dir = Path(output.report_path("main"))
    files = [
        (file.suffix, file.read_bytes().decode())
        for file in sorted(report_dir.rglob("part-*"))
    ]
    assert (
        files == [(ending, 'z,y\n"é\n\n""", 1\n'), (ending, "z,y\n")]
        and (report_dir / "_SUCCESS").exists()
    )
