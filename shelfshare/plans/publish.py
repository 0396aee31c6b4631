"""Jobs that publish tables to the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from shelfshare.operators.recommend import REALLOCATION_COLUMNS
from shelfshare.operators.reports import planogram_rows
from shelfshare.operators.units import units_to_fact
from shelfshare.plans.chain import Chain
from shelfshare.sources import catalog, inputs
from shelfshare.sources.outputs import OutputFolder

STORE_LIST_TABLE_SCHEMA: inputs.Schema = {
    **inputs.STORE_LIST_SCHEMA,
    "desc9": "varchar(20)",
    "pog_name": "varchar(20)",
}


def load_store_list(chain: Chain, output: OutputFolder, table: str) -> DataFrame:
    """Load the store list into a catalog table in two batches: even store numbers, then the rest.

    Rows that exceed a varchar limit go to ``quarantine/store_list`` instead of being truncated.
    """
    is_even = expr("store_number % 2 <=> 0")
    batches = [
        chain.store_planograms.filter(is_even),
        chain.store_planograms.filter(~is_even),
    ]
    location = output.claim(output.path("store_list"))
    rejected_df = catalog.load_table(
        chain.spark, table, STORE_LIST_TABLE_SCHEMA, location, batches
    )
    output.write(
        "quarantine/store_list", rejected_df.withColumn("reason", lit("text_too_long"))
    )
    return chain.spark.table(table)


def publish_results(chain: Chain, namespace: str) -> DataFrame:
    """Save the store table and the store and planogram recommendations to ``namespace``, and describe its tables."""
    results = {
        "shelf_fact": units_to_fact(chain.stored_units),
        "store_opportunity": chain.moves.select(*REALLOCATION_COLUMNS),
        "planogram_report": planogram_rows(chain.moves),
    }
    catalog.save_tables(chain.spark, namespace, results)
    return catalog.describe_tables(chain.spark, namespace)
