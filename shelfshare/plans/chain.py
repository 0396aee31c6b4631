"""The raw tables of one retail chain, and the cleaned tables that most jobs start from."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfshare.config import Settings
from shelfshare.operators import recommend, space, units, workbooks
from shelfshare.operators.grid import build_grid
from shelfshare.operators.joins import broadcast_if_small
from shelfshare.operators.sales import clean_sales
from shelfshare.sources import inputs
from shelfshare.workspace import materialize, run_concurrently

TABLES = (
    "pog_files",
    "pog_tokens",
    "item_master",
    "shelf_positions",
    "ready_space",
    "store_planograms",
    "store_sales",
    "workbook_rows",
    "sales_revisions",
)


@dataclass(frozen=True, eq=False)
class Chain:
    """Lazily loaded raw and derived tables for a retail chain.

    Each raw table is read from ``<folder>/<table>.parquet`` unless ``locations`` overrides its path.
    Tables are opened on first access, so only the inputs a job reads need to exist.
    """

    spark: SparkSession
    folder: str | None = None
    settings: Settings = field(default_factory=Settings)
    locations: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown_tables = sorted(set(self.locations) - set(TABLES))
        if unknown_tables:
            raise inputs.InputError(
                f"unknown tables {unknown_tables}; expected some of {list(TABLES)}"
            )

    def location(self, table: str) -> str:
        """Return the input path of a raw table."""
        if table in self.locations:
            return self.locations[table]
        if self.folder is None:
            raise inputs.InputError(f"no location was given for {table}")
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def run_key(self, run_id: str | None, job: str = "") -> str | None:
        """Build a key from the run ID, job, input paths and settings. A run only resumes if its key matches."""
        return run_id and repr(
            (run_id, job, self.folder, sorted(self.locations.items()), self.settings)
        )

    def _read(self, table: str, schema: inputs.Schema) -> DataFrame:
        return inputs.read_input(self.spark, self.location(table), schema)

    @cached_property
    def pog_files(self) -> DataFrame:
        """Raw planogram PDF files."""
        return self._read("pog_files", inputs.FILES_SCHEMA)

    @cached_property
    def pog_tokens(self) -> DataFrame:
        """Word tokens from planogram documents, with their page coordinates."""
        return self._read("pog_tokens", inputs.TOKENS_SCHEMA)

    @cached_property
    def item_master(self) -> DataFrame:
        """Items with their raw, unparsed brand and width."""
        return self._read("item_master", inputs.ITEMS_SCHEMA)

    @cached_property
    def shelf_positions(self) -> DataFrame:
        """Planogram shelf positions from the planning system."""
        return self._read("shelf_positions", inputs.POSITIONS_SCHEMA)

    @cached_property
    def ready_space(self) -> DataFrame:
        """Precomputed space measurements in wide format. The brand columns vary by input."""
        return inputs.read_raw_table(self.spark, self.location("ready_space"))

    @cached_property
    def store_planograms(self) -> DataFrame:
        """The store-to-planogram mapping."""
        return self._read("store_planograms", inputs.STORE_LIST_SCHEMA)

    @cached_property
    def store_sales(self) -> DataFrame:
        """Dollar sales per store and product."""
        return self._read("store_sales", inputs.SALES_SCHEMA)

    @cached_property
    def workbook_rows(self) -> DataFrame:
        """Sales workbooks as rows of raw cells."""
        return self._read("workbook_rows", inputs.WORKBOOK_ROWS_SCHEMA)

    @cached_property
    def sales_revisions(self) -> DataFrame:
        """Revisions that update, insert or delete sales records."""
        return self._read("sales_revisions", inputs.REVISIONS_SCHEMA)

    @cached_property
    def items(self) -> DataFrame:
        """The item master with brand keys and widths in inches."""
        return space.parse_items(
            self.item_master, self.settings.aliases, self.settings.items.width_pattern
        )

    @cached_property
    def grid(self) -> DataFrame:
        """The text lines of all documents, split into cells."""
        return build_grid(self.pog_tokens, self.settings.page)

    @cached_property
    def sheets(self) -> DataFrame:
        """The sheets of all workbooks, with their roles and header positions."""
        settings = self.settings
        return broadcast_if_small(
            workbooks.describe_sheets(
                self.workbook_rows, settings.workbook, settings.aliases
            )
        )

    @cached_property
    def sheet_records(self) -> DataFrame:
        """The data rows of all sheets, parsed into typed sales columns."""
        return workbooks.read_records(self.workbook_rows, self.sheets)

    @cached_property
    def planned_space(self) -> DataFrame:
        """Space per planogram and brand according to the planning system."""
        return space.compute_brand_space(self.shelf_positions.distinct(), self.items)

    @cached_property
    def sales(self) -> DataFrame:
        """Cleaned sales, one row per store with dollar sales and share by brand."""
        return clean_sales(self.store_sales, self.settings.aliases)

    @cached_property
    def store_list(self) -> DataFrame:
        """Deduplicated store and planogram pairs."""
        return units.clean_store_list(self.store_planograms)

    @cached_property
    def units(self) -> DataFrame:
        """The store table, one row per unit, built from ``sales`` and ``planned_space``."""
        input_dfs = run_concurrently(
            self.spark,
            lambda: self.sales,
            lambda: self.planned_space,
            lambda: self.store_list,
        )
        return units.build_units(*input_dfs)

    @cached_property
    def stored_units(self) -> DataFrame:
        """Materialized ``units``, to avoid recomputation in jobs that read them more than once."""
        return materialize(self.units)

    @cached_property
    def fact(self) -> DataFrame:
        """The store fact table, one row per unit and brand."""
        return units.units_to_fact(self.units)

    @cached_property
    def assessed(self) -> DataFrame:
        """Units with their cohort, unit-level donor brands and recommended brand."""
        return recommend.assess_units(self.units, self.settings.policy)

    @cached_property
    def moves(self) -> DataFrame:
        """Assessed units with their shelf reallocation and its dollar value, computed by cohort."""
        return recommend.reallocate_by_cohort(
            recommend.assess_units(self.stored_units, self.settings.policy)
        )
