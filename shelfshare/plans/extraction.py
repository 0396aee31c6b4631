"""Jobs that build the space, sales and store tables from raw inputs and quarantine invalid records.

Each job writes to the output folder, overwriting its previous results, and returns the written table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfshare.operators import documents, grid, space, units, workbooks
from shelfshare.operators.joins import broadcast_if_small
from shelfshare.operators.sales import nest_sales_shares, get_rejected_sales
from shelfshare.plans.chain import Chain
from shelfshare.sources.outputs import OutputFolder
from shelfshare.sources.pdf_documents import decode_documents
from shelfshare.workspace import materialize, run_concurrently, store

BY_WORKBOOK = ("workbook",)


@dataclass(frozen=True)
class PlanogramExtraction:
    """The extraction results for a set of planogram documents."""

    # Every file with its planogram key and rejection reason, if any.
    files: DataFrame
    # The lines below the headers of the accepted files.
    table: DataFrame

    @classmethod
    def read(cls, chain: Chain, tokens: DataFrame | None = None) -> PlanogramExtraction:
        """Extract and clean the tables in ``tokens`` (default: ``chain.pog_tokens``) once, for reuse by all outputs."""
        tokens = chain.pog_tokens if tokens is None else tokens
        lines, files = run_concurrently(
            chain.spark,
            lambda: materialize(
                grid.clean_lines(grid.build_grid(tokens, chain.settings.page))
            ),
            lambda: materialize(
                documents.with_file_status(tokens.select("file_path").distinct())
            ),
        )
        validated_files = broadcast_if_small(
            documents.screen_files(
                files, documents.find_headers(lines, chain.settings.page)
            )
        )
        return cls(
            validated_files, store(documents.table_lines(lines, validated_files))
        )

    def placements(self) -> DataFrame:
        """Return the planogram key, UPC, facings and description of every valid line."""
        return documents.placements(self.table)

    def space(self, items: DataFrame) -> DataFrame:
        """Compute shelf space per planogram and brand."""
        return space.compute_brand_space(self.placements(), items)

    def quarantine(self) -> dict[str, DataFrame]:
        """Return the rejected files and lines, keyed by output name."""
        return {
            "quarantine/files": documents.rejected_files(self.files),
            "quarantine/lines": documents.rejected_lines(self.table),
        }


def extract_placements(chain: Chain, output: OutputFolder) -> DataFrame:
    """Write the valid lines of all planogram documents to ``placements``."""
    extraction = PlanogramExtraction.read(chain)
    output.write_all({"placements": extraction.placements(), **extraction.quarantine()})
    return output.read("placements")


def extract_space(chain: Chain, output: OutputFolder) -> DataFrame:
    """Write shelf inches and share of shelf per planogram document and brand to ``space``."""
    items = chain.items
    extraction = PlanogramExtraction.read(chain)
    output.write_all({"space": extraction.space(items), **extraction.quarantine()})
    return output.read("space")


def scrape_space(chain: Chain, output: OutputFolder) -> DataFrame:
    """Write ``space`` directly from the PDF files, including each planogram's source file path.

    Text is split at column boundaries character by character, which separates cells with no gap between them.
    Files that are unreadable or have no text go to ``quarantine/documents`` and are excluded from duplicate key checks.
    """
    items = chain.items
    page_layout = chain.settings.page
    decoded = decode_documents(
        chain.pog_files, page_layout.cuts, page_layout.max_file_bytes
    )
    extraction = PlanogramExtraction.read(chain, decoded.pages)
    space_with_files = extraction.space(items).join(
        extraction.files.filter("reason IS NULL"), "dbkey"
    )
    space_df = space_with_files.select(
        "dbkey", "brand", "file_path", "space", "space_share"
    )
    output.write_all(
        {
            "space": space_df,
            "quarantine/documents": decoded.unreadable,
            **extraction.quarantine(),
        }
    )
    return output.read("space")


def extract_sales(chain: Chain, output: OutputFolder) -> DataFrame:
    """Write dollar sales and sales share per workbook, store and brand to ``sales``."""
    layout = chain.settings.workbook
    aliases = chain.settings.aliases
    records = materialize(chain.sheet_records)
    validated_stores = materialize(workbooks.validate_stores(records))
    output.write_all(
        {
            "sales": workbooks.compute_workbook_sales(
                records, validated_stores, aliases
            ),
            "quarantine/workbooks": workbooks.validate_workbooks(chain.sheets, layout),
            "quarantine/cells": workbooks.find_unparseable_cells(records),
            "quarantine/stores": workbooks.get_rejected_stores(validated_stores),
            "quarantine/sales_rows": workbooks.get_rejected_long_rows(records),
        }
    )
    return output.read("sales")


def extract_store_table(
    chain: Chain, output: OutputFolder, run_id: str | None = None
) -> DataFrame:
    """Run the full extraction: write ``space`` and ``sales``, then build ``store_table`` for all workbooks.

    Also writes ``units``, the same data with one row per unit, which is the format reviews read.

    Rerunning with the same ``run_id`` skips completed steps.
    """
    return write_store_table(output, extract_units(chain, output, run_id))


def extract_units(
    chain: Chain, output: OutputFolder, run_id: str | None = None
) -> str | None:
    """Write ``space``, ``sales`` and ``units`` for all workbooks, and return the run key for downstream steps."""
    # Open all four inputs up front to fail fast on a missing column.
    run_concurrently(
        chain.spark,
        lambda: chain.pog_tokens,
        lambda: chain.item_master,
        lambda: chain.workbook_rows,
        lambda: chain.store_planograms,
    )
    run_key = chain.run_key(run_id)
    run_concurrently(
        chain.spark,
        lambda: output.run_once("space", run_key, lambda: extract_space(chain, output)),
        lambda: output.run_once("sales", run_key, lambda: extract_sales(chain, output)),
    )
    _join_workbook_sales(chain, output, run_key)
    return run_key


def extract_ready_units(
    chain: Chain, output: OutputFolder, run_id: str | None = None
) -> str | None:
    """Like ``extract_units``, but use precomputed space measurements instead of planogram documents."""
    run_concurrently(
        chain.spark,
        lambda: chain.ready_space,
        lambda: chain.workbook_rows,
        lambda: chain.store_planograms,
    )
    space_outputs = {
        "space": space.ready_space(chain.ready_space, chain.settings.aliases),
        "quarantine/ready_space": space.get_rejected_ready_space(chain.ready_space),
    }
    run_key = chain.run_key(run_id, "ready space")
    run_concurrently(
        chain.spark,
        lambda: output.run_once(
            "space", run_key, lambda: output.write_all(space_outputs)
        ),
        lambda: output.run_once("sales", run_key, lambda: extract_sales(chain, output)),
    )
    _join_workbook_sales(chain, output, run_key)
    return run_key


def write_store_table(output: OutputFolder, run_key: str | None = None) -> DataFrame:
    """Write the extracted ``units`` to ``store_table``, with one row per unit and brand."""
    fact_df = units.units_to_fact(output.read("units"), BY_WORKBOOK)
    output.run_once(
        "store_table", run_key, lambda: output.write("store_table", fact_df)
    )
    return output.read("store_table")


def build_store_table(chain: Chain, output: OutputFolder) -> DataFrame:
    """Write ``store_table`` from the planning system's positions and long-format sales."""
    # Brands are map keys within a unit, so unique units guarantee unique fact rows.
    units.require_unique(chain.stored_units, units.UNIT_KEY)
    output.write("store_table", units.units_to_fact(chain.stored_units))
    return output.read("store_table")


def build_store_table_from_ready_space(chain: Chain, output: OutputFolder) -> DataFrame:
    """Write ``store_table`` from precomputed space measurements and long-format sales."""
    space_df = space.ready_space(chain.ready_space, chain.settings.aliases)
    output.write_all(
        {
            "store_table": units.units_to_fact(
                units.build_units(chain.sales, space_df, chain.store_list)
            ),
            "quarantine/ready_space": space.get_rejected_ready_space(chain.ready_space),
        }
    )
    return output.read("store_table")


def quarantine_sales(chain: Chain, output: OutputFolder) -> DataFrame:
    """Write invalid long-format sales rows to ``quarantine/sales_rows``."""
    output.write("quarantine/sales_rows", get_rejected_sales(chain.store_sales))
    return output.read("quarantine/sales_rows")


def _join_workbook_sales(
    chain: Chain, output: OutputFolder, run_key: str | None
) -> None:
    def write_units() -> None:
        store_sales = nest_sales_shares(output.read("sales"), BY_WORKBOOK)
        output.write(
            "units",
            units.build_units(
                store_sales, output.read("space"), chain.store_list, BY_WORKBOOK
            ),
        )

    output.run_once("units", run_key, write_units)
