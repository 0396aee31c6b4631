"""Queries that load, publish and update persisted tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfshare.plans import maintenance, publish
from shelfshare.plans.chain import Chain
from shelfshare.sources import catalog
from shelfshare.sources.outputs import OutputFolder
from shelfshare.workspace import materialize


def upsert_sales_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each month's revisions into the persisted sales table and return the updated table."""
    return maintenance.upsert_revisions(
        Chain(spark, data_dir), OutputFolder.scratch(spark, "sales-ledger")
    )


def refresh_shelf_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh and return the persisted store table, recomputing only stores with revised sales."""
    return maintenance.refresh_store_table(
        Chain(spark, data_dir), OutputFolder.scratch(spark, "refresh")
    )


def merge_planogram_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each planogram in the persisted space table with its printed version, if any, and return the table."""
    return maintenance.merge_printed_space(
        Chain(spark, data_dir), OutputFolder.scratch(spark, "space-merge")
    )


def create_and_load_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store list into a new catalog table with a 20-character limit on string columns and return it."""
    output = OutputFolder.scratch(spark, "store-list")
    return publish.load_store_list(
        Chain(spark, data_dir), output, catalog.unique_name("store_list")
    )


def publish_results_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the result tables to a temporary namespace and return their sizes. The namespace is then dropped."""
    with catalog.temporary_namespace(spark, "shelf_review") as namespace:
        return materialize(publish.publish_results(Chain(spark, data_dir), namespace))
