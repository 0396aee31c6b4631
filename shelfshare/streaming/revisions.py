"""Streaming ingestion of sales revisions, which may be duplicated or arrive out of order."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfshare.operators import revisions
from shelfshare.operators.sales import explode_sales_shares
from shelfshare.operators.units import build_units, units_to_fact
from shelfshare.plans.chain import Chain
from shelfshare.plans.maintenance import SPACE_SCHEMA, SalesLedger
from shelfshare.sources import inputs
from shelfshare.sources.keyed_table import KeyedTable
from shelfshare.sources.outputs import OutputFolder
from shelfshare.streaming.feed import StreamingTableWriter, LandingZone
from shelfshare.workspace import materialize, run_concurrently

LATEST_SALES: inputs.Schema = {
    "store_number": "bigint",
    "product": "string",
    "revision_id": "bigint",
    "issued_at": "timestamp",
    "dollar_sales": "double",
    "withdrawn": "boolean",
    "revisions": "bigint",
}
SALES_SHARES: inputs.Schema = {
    "store_number": "bigint",
    "brand": "string",
    "geography": "string",
    "price_zone": "string",
    "dollar_sales": "double",
    "sales_share": "double",
}
LISTED_UNITS: inputs.Schema = {
    "store_number": "bigint",
    "dbkey": "bigint",
    "state": "string",
    "pog": "string",
}
INDEXES: inputs.Schema = {
    "store_number": "bigint",
    "dbkey": "bigint",
    "brand": "string",
    "brand_index": "double",
}
ALERTS: inputs.Schema = {
    "store_number": "bigint",
    "dbkey": "bigint",
    "brand": "string",
    "old_index": "double",
    "new_index": "double",
    "old_band": "string",
    "new_band": "string",
}


def latest_sales_feed(
    chain: Chain, inbox: LandingZone, output: OutputFolder
) -> StreamingTableWriter:
    """Build a stream that updates ``live_figures`` with the latest revision and revision count per store and product.

    Spark's state store holds the revision IDs seen so far and one running aggregate per key.
    """
    table = KeyedTable(
        chain.spark, output.path("live_figures"), LATEST_SALES, revisions.LEDGER_KEY
    )
    deduped_revisions = inbox.stream(
        chain.spark, inputs.REVISIONS_SCHEMA
    ).dropDuplicates(["revision_id"])
    latest_revisions = revisions.get_latest_revisions(
        deduped_revisions, expr("count(*) AS revisions")
    )
    latest_sales = latest_revisions.selectExpr("*", "dollar_sales IS NULL AS withdrawn")
    # Sorting reads its input twice, so materialize the batch to update the state only once.
    return StreamingTableWriter(
        latest_sales, table, lambda batch_df, _: table.replace(materialize(batch_df))
    )


def sales_shares_feed(
    chain: Chain, inbox: LandingZone, output: OutputFolder
) -> StreamingTableWriter:
    """Build a stream that updates each store's brand shares in ``live_shares``, initialized from the chain's sales."""
    table = KeyedTable(
        chain.spark, output.path("live_shares"), SALES_SHARES, ["store_number"]
    )
    initialize = partial(table.start_with, lambda: explode_sales_shares(chain.sales))
    return _build_store_sales_writer(
        chain,
        inbox,
        table,
        initialize,
        lambda sales, stores: explode_sales_shares(sales),
    )


def index_alerts_feed(
    chain: Chain, inbox: LandingZone, output: OutputFolder
) -> StreamingTableWriter:
    """Build a stream that updates ``live_alerts`` with brands whose index crossed a threshold due to revisions.

    Indexes are always compared with the pre-revision baseline, which the first run writes to
    ``baseline/``. An alert is therefore cleared when a later revision reverts the change that caused it.
    """
    table = KeyedTable(
        chain.spark, output.path("live_alerts"), ALERTS, ["store_number"]
    )
    store_list_table = KeyedTable(
        chain.spark, output.path("baseline/store_list"), LISTED_UNITS, ["store_number"]
    )
    indexes_table = KeyedTable(
        chain.spark, output.path("baseline/indexes"), INDEXES, ["store_number"]
    )
    space_table = KeyedTable(
        chain.spark, output.path("baseline/planogram_space"), SPACE_SCHEMA, ["dbkey"]
    )

    def write_baseline() -> None:
        store_list_table.overwrite(chain.store_list)
        indexes_table.overwrite(
            units_to_fact(
                build_units(chain.sales, space_table.read(), store_list_table.read())
            )
        )

    def compute_alerts(sales: DataFrame, stores: DataFrame) -> DataFrame:
        baseline_indexes = revisions.filter_by_stores(
            indexes_table.read(touching=stores), stores
        )
        # Materialize the listed units, which are used for both the planogram lookup and the join.
        listed_units = materialize(store_list_table.read(touching=stores))
        revised_indexes = units_to_fact(
            build_units(sales, space_table.read(touching=listed_units), listed_units)
        )
        # Sorting reads its input twice, so materialize the result to compare the indexes only once.
        return materialize(
            revisions.detect_index_band_changes(
                baseline_indexes, revised_indexes, chain.settings.policy
            )
        )

    def initialize() -> None:
        space_table.start_with(lambda: chain.planned_space)
        output.run_once("baseline", "written", write_baseline)

    return _build_store_sales_writer(chain, inbox, table, initialize, compute_alerts)


def _build_store_sales_writer(
    chain: Chain,
    inbox: LandingZone,
    table: KeyedTable,
    initialize: Callable[[], None],
    transform: Callable[[DataFrame, DataFrame], DataFrame],
) -> StreamingTableWriter:
    """Build a writer that merges each batch into a sales ledger, then replaces the affected stores in ``table``.

    One revision changes all of a store's shares and can change whether the store passes validation, so stores
    are recomputed in full: ``transform`` receives their cleaned sales and store numbers. The ledger is stored
    in the table's directory, which lets several streams share an output directory.
    """
    ledger = SalesLedger(OutputFolder(chain.spark, table.path))
    run_concurrently(chain.spark, initialize, lambda: ledger.open(chain.store_sales))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Persist the batch to avoid rereading its files, with all their columns, on every use.
        batch_df.persist(StorageLevel.DISK_ONLY)
        try:
            stores = materialize(revisions.get_revised_stores(batch_df))
            ledger.merge(batch_df, f"batch-{batch_id}", stores)
        finally:
            batch_df.unpersist()
        ledger_sales = revisions.filter_by_stores(
            ledger.table.read(touching=stores), stores
        )
        cleaned_sales = revisions.clean_ledger_sales(
            ledger_sales, chain.settings.aliases
        )
        table.replace(transform(cleaned_sales, stores), stores)

    return StreamingTableWriter(
        inbox.stream(chain.spark, inputs.REVISIONS_SCHEMA), table, process_batch
    )
