from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from shelfshare.session import build_session
from shelfshare.sources.keyed_table import KeyedTable
from shelfshare.sources.outputs import OutputFolder
from tests import tables


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "3",
            "spark.driver.memory": "6g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_chain() -> str:
    """Generated dataset for a chain of about 200 stores."""
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_chain() -> str:
    """Generated dataset for a chain of about 2,000 stores."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_chain(tmp_path_factory) -> str:
    """Dataset of a few stores covering edge cases and data quality issues."""
    return tables.write(tmp_path_factory.mktemp("odd"), **tables.edge_case_rows())


@pytest.fixture(scope="session")
def empty_chain(tmp_path_factory) -> str:
    """Dataset in which every table exists but is empty."""
    return tables.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def worked_example(tmp_path_factory) -> str:
    """Dataset of six stores and four brands, small enough to verify by hand."""
    return tables.write(
        tmp_path_factory.mktemp("worked"), **tables.worked_example_rows()
    )


@pytest.fixture
def output(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "output"))


@pytest.fixture
def table_reads(monkeypatch) -> list[DataFrame]:
    """Record every DataFrame returned by ``KeyedTable.read`` during the test."""
    reads, original_read = [], KeyedTable.read

    def record_read(table: KeyedTable, touching: DataFrame | None = None) -> DataFrame:
        reads.append(df := original_read(table, touching))
        return df

    monkeypatch.setattr(KeyedTable, "read", record_read)
    return reads


@pytest.fixture
def configure(spark):
    """Override Spark session settings and restore them after the test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
