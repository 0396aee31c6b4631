"""Tests for listing the hidden files that Spark's readers skip."""

from __future__ import annotations

import pytest

from shelfshare.sources.files import StoragePath
from shelfshare.sources.listing import hidden_files, list_files
from shelfshare.sources.task_files import new_file, open_file
from tests.comparing import collect_sorted_rows

VISIBLE_PATHS = [
    "a.csv",
    "100% é/b.csv",
    *(f"many/{number}/deep/c.csv" for number in range(20)),
]
HIDDEN_PATHS = ["_a.CSV", "100% é/.b.csv", "many/3/_drafts/deeper/d.csv"]


@pytest.fixture
def tree(tmp_path):
    # Only path components below the input directory can mark a file as hidden.
    for name in [*VISIBLE_PATHS, *HIDDEN_PATHS, "._a.csv", "_SUCCESS"]:
        (tmp_path / "_root" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "_root" / name).write_text("abc")
    return tmp_path / "_root"


def test_distributed_listing_finds_visible_and_hidden_files(spark, tree, monkeypatch):
    for method_name in ("hidden_files", "children"):
        monkeypatch.setattr(
            StoragePath,
            method_name,
            lambda _: pytest.fail("the tree is walked outside the tasks"),
        )
    binary_df = spark.read.format("binaryFile").load(
        str(tree), recursiveFileLookup=True
    )
    assert collect_sorted_rows(
        list_files(spark, str(tree)).filter("NOT hidden"), "path", "size"
    ) == collect_sorted_rows(binary_df, "path", "length")
    assert collect_sorted_rows(hidden_files(spark, str(tree), ".csv")) == sorted(
        (f"file:{tree}/{name}",) for name in HIDDEN_PATHS
    )


def test_lists_hidden_files_on_hadoop_only_filesystem(spark, tree):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.listing.link./in", tree.as_uri()
    )
    actual = collect_sorted_rows(hidden_files(spark, "viewfs://listing/in", ".csv"))
    assert actual == sorted((f"viewfs://listing/in/{name}",) for name in HIDDEN_PATHS)


def test_failed_write_preserves_existing_file(tmp_path):
    location = f"file:{tmp_path}/100% é/report"
    with new_file(location) as file:
        file.write(b"complete")
    with pytest.raises(ZeroDivisionError), new_file(location) as file:
        file.write(b"half")
        raise ZeroDivisionError
    assert open_file(location).read() == b"complete"
