"""Tests for query plan properties that only matter at scale."""

from __future__ import annotations

import re
import subprocess
import sys
from functools import partial
from itertools import permutations
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from shelfshare import workspace
from shelfshare.operators import joins, sales, space
from shelfshare.plans.chain import Chain
from shelfshare.queries import documents, opportunities, segments, store_table
from shelfshare.queries import sales as sales_queries
from shelfshare.segmentation import blocks, kmeans
from shelfshare.sources import inputs, pdf_documents
from shelfshare.sources.files import StoragePath
from tests import tables
from tests.comparing import assert_same_rows, collect_sorted_rows


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def no_broadcast(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "32",
        }
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, no_broadcast, how):
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 997) AS key", "xxhash64(id) AS x"
    )
    lookup_df = (
        spark.range(2_000)
        .selectExpr("id % 900 AS key")
        .groupBy("key")
        .count()
        .filter("count > 1")
    )
    plain_join_df = skewed_df.join(lookup_df, "key", how)
    skew_join_df = joins.join_lookup(skewed_df, lookup_df, ["key"], how)
    assert "skew=true" not in get_final_plan(plain_join_df.groupBy("key").max())
    assert "skew=true" in get_final_plan(skew_join_df.groupBy("key").max())
    assert_same_rows(skew_join_df, plain_join_df)


@pytest.mark.parametrize(
    "join", [joins.join_lookup, partial(joins.join_salted, salt_by="id")]
)
def test_lookup_joins_match_plain_join(spark, join):
    df = spark.range(40).selectExpr("id", "int(nullif(id % 4, 3)) AS key")
    lookup_df = spark.range(4).selectExpr("nullif(id, 2) AS key", "id AS found")
    assert_same_rows(
        join(df, lookup_df, ["key"], how="left"), df.join(lookup_df, "key", "left")
    )


def test_lookup_is_broadcast_only_below_size_threshold(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)
    plans = [
        get_final_plan(
            joins.join_lookup(
                spark.range(9), joins.broadcast_if_small(spark.range(size)), ["id"]
            )
        )
        for size in (10, 1_000)
    ]
    assert ["BroadcastHashJoin" in plan for plan in plans] == [True, False]


@pytest.mark.parametrize(
    "query",
    [
        documents.clean_grid,
        sales_queries.merge_brand_sheets,
        store_table.brand_coverage,
        opportunities.store_opportunity_excess,
        opportunities.priority_brand_scenarios,
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_single_partition_shuffles(
    spark, small_chain, query
):
    plan = get_final_plan(query(spark, small_chain))
    assert [
        keyword
        for keyword in ("Python", "Cartesian", "NestedLoop", "SinglePartition")
        if keyword in plan
    ] == []


def test_downstream_filters_do_not_duplicate_brand_merge(spark, small_chain, configure):
    configure({"spark.sql.debug.maxToStringFields": "1000"})
    assert (
        get_final_plan(opportunities.excess_wasted_space(spark, small_chain)).count(
            "map_zip_with("
        )
        == 1
    )


def test_file_names_are_parsed_per_file_and_not_per_token(
    spark, small_chain, configure
):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    scans = [
        line
        for line in get_final_plan(
            documents.planogram_files(spark, small_chain)
        ).splitlines()
        if "Scan" in line
    ]
    assert scans and not any("regexp" in scan for scan in scans)


def test_top_n_by_state_applies_partial_limit_before_shuffle(spark, small_chain):
    assert "row_number(), 10, Partial" in get_final_plan(
        opportunities.best_opportunities_by_state(spark, small_chain)
    )


def test_count_uses_column_pruning_and_predicate_pushdown(spark, small_chain):
    plan = get_final_plan(sales_queries.count_large_sales(spark, small_chain))
    assert (
        "GreaterThan(dollar_sales,1000000.0)" in plan
        and "ReadSchema: struct<dollar_sales:double>" in plan
    )


def test_clean_sales_handles_stores_with_many_rows(spark):
    sales_df = spark.range(30_000).selectExpr(
        "id % 2 AS store_number",
        "'Kelm' AS geography",
        "'Metro' AS price_zone",
        "'Spreads - ' || id % 5 AS product",
        "double(if(id % 2 = 0, 10, id)) AS dollar_sales",
    )
    shares_df = sales.explode_sales_shares(sales.clean_sales(sales_df))
    assert "collect_set" not in get_final_plan(shares_df)
    assert (
        collect_sorted_rows(shares_df, "store_number", "dollar_sales", "sales_share")
        == [(0, 10, 0.2)] * 5
    )


def test_store_totals_are_independent_of_row_order_and_data_skew(spark):
    orderings = list(permutations([0.7, 0.2, 0.1]))
    rows = [
        tables.make_sale(store, brand, amount)
        for store, amounts in enumerate(orderings)
        for brand, amount in zip(
            ["Zorvi", "ZORVI", "Zor vi", "Tolvane"], [*amounts, -1.0]
        )
    ]
    for large_store_rows in (
        [],
        [tables.make_sale(99, f"Zorvi - {n}", 1.0) for n in range(10_001)],
    ):
        shares_df = sales.explode_sales_shares(
            sales.clean_sales(
                spark.createDataFrame(
                    rows + large_store_rows, inputs.schema_to_ddl(inputs.SALES_SCHEMA)
                )
            )
        )
        actual = collect_sorted_rows(
            shares_df.filter("store_number < 99 AND brand = 'ZORVI'"),
            "dollar_sales",
            "sales_share",
        )
        assert actual == [(1.0, None)] * len(orderings)


def test_long_format_results_support_thousands_of_brands(spark, tmp_path):
    sales_rows = [tables.make_sale(1 + n % 2, f"B{n:04}", 1.0) for n in range(3_000)]
    input_dir = tables.write(
        tmp_path, **{**tables.worked_example_rows(), "store_sales": sales_rows}
    )
    assert collect_sorted_rows(
        store_table.brand_ranks(spark, input_dir), "brand", "brand_rank"
    )[-1] == ("DUNE", 3_004)
    assert (
        collect_sorted_rows(
            segments.scale_sales_shares(spark, input_dir), "scaled_share"
        )
        == [(0,)] * 3_000 + [(1,)] * 3_000
    )


def test_store_list_join_does_not_reshuffle_clean_sales(
    spark, small_chain, no_broadcast
):
    plan = (
        Chain(spark, small_chain).units._jdf.queryExecution().executedPlan().toString()
    )
    store_shuffles = re.findall(
        r"Exchange hashpartitioning\(store_number#\d+L, (?:_key_hash|\d)", plan
    )
    assert (
        len(store_shuffles) == 2
    ), "one to fold the sales and one to bring the store list to them"


def test_upc_skewed_on_both_sides_avoids_join_explosion(spark):
    placements_df = spark.range(1_000_000).selectExpr(
        "1L AS dbkey", "'01' AS upc", "2 AS facings"
    )
    items_df = spark.range(1_000_000).selectExpr(
        "'01' AS upc", "'ZORVI' AS brand", "0.5D AS width"
    )
    assert collect_sorted_rows(space.compute_brand_space(placements_df, items_df)) == [
        (1, "ZORVI", 1e12, 1)
    ]


@pytest.mark.parametrize(
    "task", [pdf_documents._decode_pages, kmeans._compute_cluster_stats]
)
def test_tasks_deserialize_without_package_installed(task, tmp_path):
    unpickle_script = "import pickle, sys; sys.modules['shelfshare'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(task),
        cwd=tmp_path,
        check=True,
    )


def test_intermediate_results_are_checkpointed_in_shared_dir(spark):
    checkpointed_rdd = (
        workspace.materialize(spark.range(3))._jdf.queryExecution().analyzed().rdd()
    )
    assert workspace.get_shared_dir(spark) in checkpointed_rdd.getCheckpointFile().get()


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(cluster_session)


def test_multi_block_segmentation_has_bounded_job_count(
    spark, medium_chain, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_SIZE", 500)
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    segments.segment_stores(spark, medium_chain)
    assert scheduler.numTotalJobs() - jobs_before <= 45


def test_store_and_clean_up_deletes_only_its_own_intermediate_tables(spark):
    existing_df = workspace.store(spark.range(3))
    intermediate_dfs = []

    def run_step() -> DataFrame:
        intermediate_dfs.extend(
            [
                workspace.store(existing_df),
                workspace.store_and_clean_up(lambda: existing_df),
            ]
        )
        return DataFrame.union(*intermediate_dfs)

    assert (
        workspace.store_and_clean_up(run_step).count() == 6 and existing_df.count() == 3
    )
    assert not any(
        StoragePath(spark, file).exists()
        for df in intermediate_dfs
        for file in df.inputFiles()
    )


def test_concurrent_queries_do_not_modify_session_config(spark):
    def get_shuffle_cleanup_conf() -> str | None:
        with workspace._enable_shuffle_cleanup(spark):
            return spark.conf.get(workspace.SHUFFLE_CLEANUP_CONF, None)

    assert get_shuffle_cleanup_conf() == "true"
    assert workspace.run_concurrently(
        spark, get_shuffle_cleanup_conf, get_shuffle_cleanup_conf
    ) == [None, None]
