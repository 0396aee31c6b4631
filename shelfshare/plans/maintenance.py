"""Jobs that incrementally update stored tables, replacing only what has changed.

Each update is atomic and idempotent, so every job can safely be interrupted at any point
or rerun.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfshare.operators import revisions
from shelfshare.operators.units import (
    MEASURES,
    UNIT_KEY,
    UNIT_ATTRIBUTES,
    build_units,
    units_to_fact,
)
from shelfshare.plans.chain import Chain
from shelfshare.plans.extraction import PlanogramExtraction
from shelfshare.sources import inputs
from shelfshare.sources.keyed_table import KeyedTable
from shelfshare.sources.outputs import OutputFolder
from shelfshare.workspace import materialize, run_concurrently

LEDGER_SCHEMA: inputs.Schema = {
    **inputs.SALES_SCHEMA,
    "revision_id": "bigint",
    "issued_at": "timestamp",
}
SPACE_SCHEMA: inputs.Schema = {
    "dbkey": "bigint",
    "brand": "string",
    "space": "double",
    "space_share": "double",
}
FACT_SCHEMA: inputs.Schema = {
    **dict.fromkeys(UNIT_KEY, "bigint"),
    **dict.fromkeys(("brand", *UNIT_ATTRIBUTES), "string"),
    **dict.fromkeys(MEASURES, "double"),
}


@dataclass(frozen=True)
class SalesLedger:
    """The stored ``sales_ledger`` table, into which batches of revisions are merged."""

    output: OutputFolder

    @property
    def table(self) -> KeyedTable:
        """The underlying table, including tombstones for deleted sales records."""
        return KeyedTable(
            self.output.spark,
            self.output.path("sales_ledger"),
            LEDGER_SCHEMA,
            revisions.LEDGER_KEY,
        )

    def open(self, sales: DataFrame) -> None:
        """Initialize the ledger from ``sales`` if it does not exist yet."""
        self.table.start_with(lambda: revisions.build_initial_ledger(sales))

    def merge(
        self, batch: DataFrame, batch_name: str, revised_stores: DataFrame | None = None
    ) -> None:
        """Upsert the revisions in ``batch`` that are newer than the stored rows, and quarantine those missing a key.

        The resulting ledger is the same even if batches overlap, repeat or arrive out of order. Pass
        ``revised_stores`` if already known, to avoid extra scans of the batch.
        """
        table = self.table
        affected_keys = batch if revised_stores is None else revised_stores
        run_concurrently(
            self.output.spark,
            lambda: table.replace(
                revisions.get_superseding_revisions(
                    table.read(touching=affected_keys), batch
                )
            ),
            lambda: self.output.write(
                f"quarantine/revisions/delivery={batch_name}",
                revisions.get_rejected_revisions(batch),
            ),
        )

    def sales(self) -> DataFrame:
        """Return the active sales records, each with its source revision ID."""
        return revisions.get_active_sales(self.table.read())


def upsert_revisions(chain: Chain, output: OutputFolder) -> DataFrame:
    """Merge all revisions into the sales ledger, in one batch per arrival month."""
    ledger = SalesLedger(output)
    revisions_df = chain.sales_revisions
    _, batches = run_concurrently(
        chain.spark,
        lambda: ledger.open(chain.store_sales),
        lambda: revisions.split_revisions_by_month(revisions_df),
    )
    for month, batch in batches.items():
        ledger.merge(batch, month)
    return ledger.sales()


def refresh_store_table(chain: Chain, output: OutputFolder) -> DataFrame:
    """Recompute the stores affected by revisions in ``current_store_table``, marking their rows ``refreshed``.

    A single revision changes all of a store's shares and indexes, so all of its rows are replaced.
    Stores with no remaining valid sales are deleted. The first run initializes the table.
    """
    schema = {**FACT_SCHEMA, "refreshed": "boolean"}
    table = KeyedTable(
        chain.spark, output.path("current_store_table"), schema, ["store_number"]
    )
    revised_stores = revisions.get_revised_stores(chain.sales_revisions)
    ledger = revisions.build_revised_ledger(
        revisions.filter_by_stores(chain.store_sales, revised_stores),
        chain.sales_revisions,
    )
    space, revised_sales = run_concurrently(
        chain.spark,
        lambda: materialize(chain.planned_space),
        lambda: revisions.clean_ledger_sales(ledger, chain.settings.aliases),
    )

    def build_fact(sales: DataFrame, refreshed: bool) -> DataFrame:
        return units_to_fact(build_units(sales, space, chain.store_list)).withColumn(
            "refreshed", lit(refreshed)
        )

    table.start_with(lambda: build_fact(chain.sales, refreshed=False))
    table.replace(build_fact(revised_sales, refreshed=True), revised_stores)
    return table.read()


def merge_printed_space(chain: Chain, output: OutputFolder) -> DataFrame:
    """Upsert each planogram that has a valid document into ``current_space``.

    All of a planogram's rows are replaced, so brands missing from the new version are deleted. The first
    run initializes the table from the planning system's positions; ``source`` records each row's origin.
    """
    table = KeyedTable(
        chain.spark,
        output.path("current_space"),
        {**SPACE_SCHEMA, "source": "string"},
        ["dbkey"],
    )
    _, extraction = run_concurrently(
        chain.spark,
        lambda: table.start_with(
            lambda: chain.planned_space.withColumn("source", lit("positions"))
        ),
        lambda: PlanogramExtraction.read(chain),
    )
    run_concurrently(
        chain.spark,
        lambda: table.replace(
            extraction.space(chain.items).withColumn("source", lit("documents"))
        ),
        lambda: output.write_all(extraction.quarantine()),
    )
    return table.read()
