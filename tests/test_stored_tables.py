"""Tests for stored tables under replayed, out-of-order and interrupted updates."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from shelfshare.operators.revisions import split_revisions_by_month
from shelfshare.plans.chain import Chain
from shelfshare.sources import keyed_table
from shelfshare.sources.keyed_table import BUCKETS_SETTING, PAGE_ROWS, KeyedTable
from tests.comparing import collect_sorted_rows, count_scanned_rows


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    notes_table = KeyedTable(
        spark,
        str(tmp_path / "table"),
        {"id": "int", "note": "string"},
        ["id"],
        max_patches=2,
    )
    assert notes_table.read().isEmpty()
    notes_table.start_with(
        lambda: create_notes_df(spark, "(1, 'a'), (1, 'b'), (2, 'c'), (NULL, 'd')")
    )
    notes_table.start_with(lambda: pytest.fail("the table has been started already"))
    return notes_table


def create_notes_df(spark, values_sql: str):
    return spark.sql(f"SELECT * FROM VALUES {values_sql} AS notes(id, note)")


def test_replace_upserts_by_key_and_deletes_keys_without_rows(spark, table):
    snapshot_df = table.read()
    table.replace(
        create_notes_df(spark, "(1, 'x'), (3, 'y'), (3, 'y')"),
        keys=create_notes_df(spark, "(2, '')"),
    )
    assert collect_sorted_rows(table.read()) == [
        (None, "d"),
        (1, "x"),
        (3, "y"),
        (3, "y"),
    ]
    assert snapshot_df.count() == 4 and ("a",) in collect_sorted_rows(
        snapshot_df, "note"
    )


def test_failed_update_preserves_last_committed_version(spark, table):
    failing_df = spark.range(0, 8, numPartitions=4).selectExpr(
        "id", "if(id = 7, raise_error('stop'), 'x') AS note"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read()) == [
        (None, "d"),
        (1, "a"),
        (1, "b"),
        (2, "c"),
    ]
    table.replace(create_notes_df(spark, "(1, 'x')"))
    assert collect_sorted_rows(table.read()) == [(None, "d"), (1, "x"), (2, "c")]


def test_replayed_batches_are_skipped_and_patches_are_compacted(
    spark, tmp_path, configure
):
    configure({BUCKETS_SETTING: "1"})
    table = KeyedTable(
        spark,
        str(tmp_path / "table"),
        {"id": "int", "note": "string"},
        ["id"],
        max_patches=2,
    )
    table.overwrite(create_notes_df(spark, "(1, 'a'), (1, 'b'), (2, 'c'), (NULL, 'd')"))
    for batch_id in range(3):
        for attempt in ("first", "replay"):
            table.replace(
                create_notes_df(spark, f"({batch_id}, '{attempt}')"),
                label=f"batch-{batch_id}",
            )
    assert collect_sorted_rows(table.read()) == [
        (None, "d"),
        (0, "first"),
        (1, "first"),
        (2, "first"),
    ]
    active_dirs = {Path(file).parent.parent.name for file in table.read().inputFiles()}
    superseded_dirs = {Path(folder).name for folder in table.superseded_folders()}
    assert (
        len(active_dirs) == 1
        and len(superseded_dirs) == 4
        and not active_dirs & superseded_dirs
    )


def test_only_bucket_exceeding_max_patches_is_compacted(spark, table):
    table.overwrite(spark.range(500).selectExpr("id", "'old' AS note"))
    for batch_id in range(4):
        table.replace(create_notes_df(spark, f"(14, 'new {batch_id}')"))
    (compacted_dir,) = Path(table.path).glob("*-fold-*")
    assert len(list(compacted_dir.glob("_bucket=*"))) == 1
    assert len(table.read(touching=spark.range(14, 15)).inputFiles()) == 2
    assert dict(collect_sorted_rows(table.read())) == {
        **dict.fromkeys(range(500), "old"),
        14: "new 3",
    }
    assert table.read().count() == 500


def test_empty_bucket_stays_empty_after_compaction(spark, table):
    table.overwrite(create_notes_df(spark, "(1, 'a')"))
    for _ in range(3):
        table.replace(
            create_notes_df(spark, "(1, '')").limit(0),
            keys=create_notes_df(spark, "(1, '')"),
        )
    assert [
        "fold" in Path(file).parent.parent.name for file in table.read().inputFiles()
    ] == [True]
    assert table.read().isEmpty()


def test_cold_bucket_does_not_retain_old_versions_indefinitely(
    spark, tmp_path, configure
):
    configure({BUCKETS_SETTING: "2"})
    table = KeyedTable(
        spark,
        str(tmp_path / "table"),
        {"id": "int", "note": "string"},
        ["id"],
        max_patches=0,
    )
    table.overwrite(spark.range(20).selectExpr("id", "'old' AS note"))
    for batch_id in range(3):
        table.replace(create_notes_df(spark, f"(1, 'new {batch_id}')"))
    assert "-full-" in Path(table.superseded_folders()[0]).name
    assert dict(collect_sorted_rows(table.read())) == {
        **dict.fromkeys(range(20), "old"),
        1: "new 2",
    }


def test_single_key_lookup_prunes_other_buckets(spark, table):
    table.overwrite(spark.range(500).selectExpr("id", "'old' AS note"))
    table.replace(spark.range(0, 500, 7).selectExpr("id", "'new' AS note"))
    pruned_df = table.read(touching=spark.range(14, 15))
    assert (
        len({Path(file).parent.name for file in pruned_df.inputFiles()}) == 1
        and pruned_df.count() < 60
    )
    assert (
        collect_sorted_rows(pruned_df.filter("id = 14")) == [(14, "new")]
        and pruned_df.subtract(table.read()).isEmpty()
    )


def test_lookup_scans_about_one_page_per_key_regardless_of_table_size(spark, table):
    lookup_keys_df = spark.range(0, 200 * 97, 97)
    scanned_row_counts = []
    for num_rows in (200_000, 2_000_000):
        table.overwrite(
            spark.range(num_rows).selectExpr("id div 10 AS id", "'old' AS note")
        )
        table.replace(spark.range(0, 1000).selectExpr("id", "'new' AS note"))
        result_df = table.read(touching=lookup_keys_df)
        assert collect_sorted_rows(result_df.groupBy("note").count()) == [
            ("new", 11),
            ("old", 1890),
        ]
        scanned_row_counts.append(count_scanned_rows(result_df))
    assert (
        max(scanned_row_counts) < 1.3 * 200 * PAGE_ROWS
        and scanned_row_counts[1] < 1.15 * scanned_row_counts[0]
    )


@pytest.mark.parametrize("most", [10, 10_000])
def test_lookup_returns_all_matches_above_and_below_max_lookups(
    spark, table, monkeypatch, most
):
    monkeypatch.setattr(keyed_table, "MAX_LOOKUPS", most)
    monkeypatch.setattr(keyed_table, "_PAGE_BYTES", 1)
    table.overwrite(spark.range(3_000).selectExpr("id", "'old' AS note"))
    table.replace(create_notes_df(spark, "(0, 'new')"), keys=spark.range(0, 3_000, 10))
    lookup_keys_df = spark.range(0, 3_000, 2)
    result_df = table.read(touching=lookup_keys_df).join(
        lookup_keys_df, "id", "left_semi"
    )
    assert collect_sorted_rows(result_df) == [(0, "new")] + [
        (key, "old") for key in range(0, 3_000, 2) if key % 10
    ]
    assert table.read(touching=lookup_keys_df.limit(0)).inputFiles() == []


def test_reads_legacy_files_without_slot_column(spark, tmp_path):
    legacy_df = create_notes_df(spark, "(1, 'a'), (2, 'b')").selectExpr(
        "*", "false AS _removal", "1L AS _version", "0 AS _bucket"
    )
    legacy_df.write.partitionBy("_bucket").parquet(
        f"{tmp_path}/table/0000000001-full-.1"
    )
    table = KeyedTable(
        spark, f"{tmp_path}/table", {"id": "int", "note": "string"}, ["id"]
    )
    table.replace(create_notes_df(spark, "(2, 'c')"))
    assert [
        collect_sorted_rows(table.read(touching=spark.range(n, n + 1))) for n in (1, 2)
    ] == [[(1, "a")], [(2, "c")]]


def test_small_patches_are_compacted_without_rewriting_large_table(
    spark, tmp_path, configure
):
    configure({BUCKETS_SETTING: "2"})
    table = KeyedTable(
        spark,
        str(tmp_path / "table"),
        {"id": "int", "note": "string"},
        ["id"],
        max_patches=2,
    )
    table.overwrite(spark.range(50_000).selectExpr("id", "'old' AS note"))
    expected = dict.fromkeys(range(50_000), "old")
    for batch_id, num_rows in enumerate([3_000, 9, 9, 9]):
        delete_range = 100 * batch_id, 100 * batch_id + 200
        table.replace(
            spark.range(num_rows).selectExpr("id", f"'{batch_id}' AS note"),
            keys=spark.range(*delete_range),
        )
        retained_notes = {
            key: note
            for key, note in expected.items()
            if key not in range(*delete_range)
        }
        expected = retained_notes | dict.fromkeys(range(num_rows), str(batch_id))
    assert collect_sorted_rows(table.read()) == sorted(expected.items())
    active_dirs = sorted(
        {Path(file).parent.parent.name for file in table.read().inputFiles()}
    )
    assert len(active_dirs) == 3 and active_dirs[:2] == [
        "0000000001-full-.2",
        "0000000002-patch-.2",
    ]


def test_month_range_filter_is_pushed_down_to_scan(spark, odd_chain, capsys):
    split_revisions_by_month(Chain(spark, odd_chain).sales_revisions)[
        "2024-03"
    ].explain("formatted")
    pushed_filters = (
        "GreaterThanOrEqual(received_at,2024-03-01",
        "LessThan(received_at,2024-04-01",
    )
    plan = capsys.readouterr().out
    assert all(predicate in plan for predicate in pushed_filters)
