"""Settings that vary by category, retailer or print layout."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace
from pathlib import Path

# Maps abbreviated brand keys to their canonical keys.
BRAND_ALIASES: Mapping[str, str] = {"QUEMBER": "QUEMBERS", "PVL": "PRIVATELABEL"}

# Width format in the item master: digits, any single character, digits.
WIDTH_PATTERN = r"[0-9]+[^\n][0-9]+"

# Methods for counting wasted space; see ``shelfshare.operators.recommend``.
COUNTING_METHODS = ("cohort", "excess")

# Brands used as pivot columns by default.
HEADLINE_BRANDS = ("ZORVI", "QUEMBERS", "PRIVATELABEL", "TOLVANE", "OLDFENNICK")


def key_of_brand(name: str, aliases: Mapping[str, str] | None = None) -> str:
    """Normalize a configured brand name to the key that ``functions.text.brand_key`` produces for the data."""
    key = name.replace(" ", "").upper()
    return (aliases or {}).get(key, key)


@dataclass(frozen=True)
class PageLayout:
    """Page layout of the table in a printed planogram. Distances are in points."""

    # Column boundaries: the left edge of every column but the first in the standard 13-column layout.
    cuts: tuple[float, ...] = (
        63,
        120,
        155,
        199,
        219,
        335,
        362,
        389,
        419,
        450,
        487,
        513,
    )
    # Maximum distance between the baselines of words on the same line.
    line_gap: float = 2.0
    # Infer each document's column boundaries from its words instead of using ``cuts``.
    guess_cuts: bool = False
    # Printed headers of the columns to extract.
    upc_heading: str = "UPC#"
    facings_heading: str = "Fac..."
    description_heading: str = "Long Description"
    # Larger PDFs are rejected, because a single task holds the whole file while splitting it into pages.
    max_file_bytes: int = 2**30

    def __post_init__(self) -> None:
        if not self.cuts or list(self.cuts) != sorted(set(self.cuts)):
            raise ValueError(
                f"cuts must be one or more rising positions, got {self.cuts}"
            )


@dataclass(frozen=True)
class WorkbookLayout:
    """Header positions and names in a sales workbook. Row indices are zero-based."""

    header_row: int = 8
    single_sheet_header_row: int = 0
    # Keywords that identify the contents sheet and the store list in upper-cased sheet names.
    contents_word: str = "INDEX"
    store_list_word: str = "TOTAL"
    # Headers of the columns to read.
    store_number_heading: str = "Store Number"
    geography_heading: str = "Geography"
    price_zone_heading: str = "Price Zone"
    product_heading: str = "Product"
    dollar_sales_heading: str = "Dollar Sales"

    @property
    def headings(self) -> dict[str, str]:
        """Mapping from each sales column name to its workbook header."""
        return {
            "store_number": self.store_number_heading,
            "geography": self.geography_heading,
            "price_zone": self.price_zone_heading,
            "product": self.product_heading,
            "dollar_sales": self.dollar_sales_heading,
        }


@dataclass(frozen=True)
class TableSheet:
    """Layout of a sheet that contains a single flat table. Row indices are zero-based."""

    # Maps each column to read to its header in the sheet.
    headings: Mapping[str, str]
    header_row: int = 0
    skip_rows: tuple[int, ...] = ()
    # Names of sheets to skip, such as notes. All other sheets must contain the headers.
    skip_sheets: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if isinstance(self.skip_sheets, str):
            raise ValueError("skip_sheets must be a list of names, not one text")


@dataclass(frozen=True)
class ItemSheet(TableSheet):
    """Layout of the item master sheet, plus the regex that extracts the numeric width."""

    width_pattern: str = WIDTH_PATTERN


# Default layouts of the item master and store list exports.
ITEM_MASTER_SHEET = ItemSheet(
    {"upc": "UPC", "brand": "Brand", "width": "Width"}, header_row=1
)
STORE_LIST_SHEET = TableSheet(
    {
        "store_number": "Store Number",
        "dbkey": "dbkey",
        "desc9": "Desc9",
        "pog_name": "name",
    }
)


@dataclass(frozen=True)
class ReallocationPolicy:
    """Rules for which brands may gain or lose shelf space. Case and spaces in brand names are ignored."""

    # Receives the freed space wherever it over-indexes, and never loses space.
    priority_brand: str = "ZORVI"
    # Brands that never lose space.
    protected_brands: tuple[str, ...] = ("QUEMBERS",)
    # A brand has too little space at or above ``over_index``, and too much at or below ``under_index``.
    over_index: float = 120.0
    under_index: float = 80.0

    def __post_init__(self) -> None:
        if isinstance(self.protected_brands, str):
            raise ValueError("protected_brands must be a list of brands, not one text")
        if self.under_index >= self.over_index:
            raise ValueError("under_index must be below over_index")
        object.__setattr__(self, "priority_brand", key_of_brand(self.priority_brand))
        object.__setattr__(
            self, "protected_brands", tuple(map(key_of_brand, self.protected_brands))
        )

    def resolving(self, aliases: Mapping[str, str]) -> ReallocationPolicy:
        """Return a copy of the policy with aliases resolved to canonical brand keys."""
        priority, *protected = (
            key_of_brand(brand, aliases)
            for brand in (self.priority_brand, *self.protected_brands)
        )
        return replace(self, priority_brand=priority, protected_brands=protected)


@dataclass(frozen=True)
class ReportConfig:
    """Settings for review reports."""

    # Each counting method produces recommendations, a store report and a planogram report.
    countings: tuple[str, ...] = ("cohort",)
    # The brand whose over- and under-indexed stores are listed; None uses the priority brand.
    listed_brand: str | None = None
    # Wide reports with more brands raise an error: at six columns per brand, they would not fit in a spreadsheet.
    max_brands: int = 2_700

    def __post_init__(self) -> None:
        if not self.countings or sorted(self.countings) != sorted(
            set(self.countings) & set(COUNTING_METHODS)
        ):
            raise ValueError(
                f"countings must list one or both of {COUNTING_METHODS}, got {self.countings!r}"
            )


@dataclass(frozen=True)
class SegmentationConfig:
    """Settings for clustering stores by brand mix."""

    # Scale each brand's share to 0..1 first, so that small and large brands have equal weight.
    scaled: bool = False
    # Number of principal components to cluster on; 0 clusters on the shares directly.
    components: int = 2
    # Fixed number of clusters; None selects the elbow of the error curve over 1..max_k.
    k: int | None = None
    max_k: int = 25
    # Used when the error curve has no elbow.
    fallback_k: int = 2
    seed: int = 0
    # Number of initializations to try for each k.
    restarts: int = 24
    # Raise an error if any k has not converged after this many passes over the data.
    max_passes: int = 500
    # The silhouette score compares each point with this many cells per cluster. It is exact for clusters with
    # at most this many distinct points, and otherwise accurate to a few thousandths.
    silhouette_cells: int = 256
    # Each brand adds a dimension to the matrices in task memory; exceeding this limit raises an error.
    max_brands: int = 2_700

    def __post_init__(self) -> None:
        if self.components < 0:
            raise ValueError("components must not be negative")
        for name in (
            "k",
            "max_k",
            "fallback_k",
            "restarts",
            "max_passes",
            "silhouette_cells",
            "max_brands",
        ):
            if getattr(self, name) is not None and getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")


@dataclass(frozen=True)
class Settings:
    """Top-level settings for a review."""

    page: PageLayout = PageLayout()
    workbook: WorkbookLayout = WorkbookLayout()
    policy: ReallocationPolicy = ReallocationPolicy()
    segmenting: SegmentationConfig = SegmentationConfig()
    aliases: Mapping[str, str] = field(default_factory=lambda: dict(BRAND_ALIASES))
    items: ItemSheet = ITEM_MASTER_SHEET
    stores: TableSheet = STORE_LIST_SHEET
    reporting: ReportConfig = ReportConfig()

    def __post_init__(self) -> None:
        object.__setattr__(self, "policy", self.policy.resolving(self.aliases))
        for sheet, default in (
            (self.items, ITEM_MASTER_SHEET),
            (self.stores, STORE_LIST_SHEET),
        ):
            if sheet.headings.keys() != default.headings.keys():
                raise ValueError(
                    f"expected a heading for each of {list(default.headings)}, got {list(sheet.headings)}"
                )

    @classmethod
    def from_toml(cls, path: str | Path) -> Settings:
        """Read settings from a TOML file with one table per field. Omitted settings keep their defaults."""
        sections = [section.name for section in fields(cls)]
        overrides = {}
        for name, table in tomllib.loads(
            Path(path).read_text(encoding="utf-8")
        ).items():
            if name not in sections:
                raise ValueError(
                    f"{path}: unknown section [{name}]; expected one of {sections}"
                )
            values = {
                key: tuple(value) if isinstance(value, list) else value
                for key, value in table.items()
            }
            try:
                overrides[name] = (
                    values
                    if name == "aliases"
                    else replace(getattr(cls, name), **values)
                )
            except TypeError as error:
                raise ValueError(f"{path}: bad setting in [{name}]: {error}") from error
        return cls(**overrides)
