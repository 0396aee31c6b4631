"""Small raw tables for tests. All stores, brands and values are synthetic, and many rows are deliberately invalid."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfshare.config import PageLayout, ReallocationPolicy
from shelfshare.sources import inputs

READY_BRANDS = ("zorvi", "quember", "pvl", "tolvane", "old_fennick", "marrowick")
SCHEMAS = {
    "pog_files": inputs.FILES_SCHEMA,
    "pog_tokens": inputs.TOKENS_SCHEMA,
    "item_master": inputs.ITEMS_SCHEMA,
    "shelf_positions": inputs.POSITIONS_SCHEMA,
    "ready_space": {
        "dbkey": "bigint",
        **{
            f"{brand}_{measure}": "double"
            for brand in READY_BRANDS
            for measure in ("space", "space_share")
        },
    },
    "store_planograms": inputs.STORE_LIST_SCHEMA,
    "store_sales": inputs.SALES_SCHEMA,
    "workbook_rows": inputs.WORKBOOK_ROWS_SCHEMA,
    "sales_revisions": inputs.REVISIONS_SCHEMA,
}
ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
PLANOGRAM_HEADERS = [
    "Loc",
    "UPC#",
    "a",
    "b",
    "c",
    "Long Description",
    "d",
    "e",
    "Fac...",
    "f",
    "g",
    "h",
    "i",
]
LONG_SALES_HEADERS = [
    "Geography",
    "Store Number",
    "Price Zone",
    "Product",
    "Dollar Sales",
]
WORKED_EXAMPLE_POLICY = ReallocationPolicy(
    priority_brand="ACME", protected_brands=("BOLT",)
)


def write_raw_table_file(path: Path, table: str, rows: Sequence[tuple]) -> None:
    """Write rows to a Parquet file using the schema of the given raw table."""
    schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in SCHEMAS[table].items()
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write(folder: Path, **rows: Sequence[tuple]) -> str:
    """Write all raw tables to ``folder`` and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_raw_table_file(folder / f"{table}.parquet", table, rows.get(table, []))
    return str(folder)


def line(
    location: str, upc: str, facings: str, description: str = "ZORVI Smooth Spread"
) -> list[str]:
    """Return the cells of a planogram table row in ``PLANOGRAM_HEADERS`` order."""
    return [
        location,
        upc,
        "1",
        "2",
        "3",
        description,
        "4",
        "5",
        facings,
        "6",
        "7",
        "8",
        "9",
    ]


def page(
    path: str,
    page_no: int,
    lines: Sequence[Sequence[str]],
    column_boundaries: Sequence[float] = PageLayout().cuts,
    uppercase_width: float = 2.75,
) -> list[tuple]:
    """Return tokens for a page with a title, the given lines and a footer. Non-uppercase characters are 2.75 wide."""
    tokens = [
        (path, page_no, 30.0, 40.0, "Listing"),
        (path, page_no, 270.0, 760.0, f"p{page_no}"),
    ]
    for line_index, cells in enumerate(lines):
        for left, text in zip([28, *column_boundaries], cells):
            x = left + 1.0
            for word in text.split():
                tokens.append((path, page_no, x, 80.0 + 15 * line_index, word))
                x += sum(
                    uppercase_width if char.isupper() else 2.75 for char in word + " "
                )
    return tokens


def sheet(
    workbook: str, name: str, header_row: int, rows: Sequence[Sequence[str | None]]
) -> list[tuple]:
    """Return worksheet rows starting at ``header_row``, preceded by title rows if there is room for them."""
    title_rows = (
        [(workbook, name, 0, ["Store ranking"]), (workbook, name, 3, [])]
        if header_row > 3
        else []
    )
    return title_rows + [
        (workbook, name, header_row + offset, list(cells))
        for offset, cells in enumerate(rows)
    ]


def make_sale(
    store: int | None, brand: str, amount: float | None, zone: str | None = "Metro"
) -> tuple:
    """Build a long-format sales row."""
    return store, f"Kelm #{store}", zone, f"Spreads - {brand}", amount


def make_revision(
    revision_id: int, sale_row: tuple, issued_day: int, received_day: int
) -> tuple:
    """Build a revision of a ``make_sale`` row. Days are offsets from 2024-02-29 23:00 UTC."""
    start = datetime(2024, 2, 29, 23, tzinfo=UTC)
    return (
        revision_id,
        *sale_row,
        start + timedelta(issued_day),
        start + timedelta(received_day),
    )


def worked_example_rows() -> dict[str, list[tuple]]:
    """Return the worked example's rows, keyed by table name.

    ACME, BOLT, CORE and DUNE have 20, 10, 30 and 40 inches of shelf space in planogram 101,
    and 20, 20, 40 and 0 inches in planogram 102.
    """
    facings = {
        101: {"0004": 10, "0001": 8, "0002": 2, "0003": 15, "0005": 1, "9999": 3},
        102: {"0001": 8, "0002": 4, "0003": 20},
        103: {"0002": 4, "0003": 10},
    }
    sales = {
        1: (400, 50, 150, 400),
        2: (300, 50, 300, 350),
        3: (100, 100, 600, 200),
        4: (275, 275, 350, 100),
        5: (250, 250, 250, 250),
        6: (250, 250, 250, 250),
    }
    return {
        "item_master": [
            ("0004", "Dune", "4.0 in"),
            ("0001", "Acme", "2.5 in"),
            ("0002", "Bolt", "5.0 in"),
            ("0003", "Core", "2.0 in"),
            ("0005", "Dune", "3 in"),
        ],
        "shelf_positions": [
            (dbkey, 1, 1, upc, n, "")
            for dbkey, shelf in facings.items()
            for upc, n in shelf.items()
        ],
        "store_planograms": [
            (store, dbkey, "North", f"POG {dbkey}")
            for store, dbkey in {1: 101, 2: 101, 3: 101, 4: 102, 5: 103}.items()
        ],
        "store_sales": [
            make_sale(store, brand, float(amount))
            for store, amounts in sales.items()
            for brand, amount in zip(("Acme", "Bolt", "Core", "Dune"), amounts)
        ],
    }


def edge_case_rows() -> dict[str, list[tuple]]:
    """Return rows by table name, covering nulls, duplicates, conflicts, ties, boundary values and unusual names."""
    return {
        "pog_tokens": edge_case_tokens(),
        "item_master": _edge_case_items(),
        "shelf_positions": edge_case_positions(),
        "ready_space": _edge_case_ready_space(),
        "store_planograms": _edge_case_store_list(),
        "store_sales": _edge_case_sales(),
        "workbook_rows": _edge_case_workbooks(),
        "sales_revisions": edge_case_revisions(),
    }


def edge_case_tokens() -> list[tuple]:
    """Return PDF tokens covering out-of-order pages, duplicates, invalid file names, missing headers and stray text."""
    pdf_path = "P:\\v1.2\\re-set\\book-1.pdf"
    table = [PLANOGRAM_HEADERS, line("1", "01", "2"), line("2", "02", "1")]
    lines = [
        line("3", "03", "n/a"),
        line("4", "03", ""),
        line("5", "77", "1.5"),
        line("6", "04", "-1"),
        table[1],
    ]
    return [
        *page(
            pdf_path,
            2,
            [PLANOGRAM_HEADERS, *lines, line("7", "03", "4"), line("8", "05", "1e3")],
        ),
        *page(pdf_path, 1, table) * 2,
        *[
            (pdf_path, 1, x, y, text)
            for x, y, text in [
                (nan, 95, "x"),
                (9, inf, "x"),
                (9, 95, None),
                (9, 95, "  "),
            ]
        ],
        *[
            (pdf_path, 3, x, y, text)
            for x, y, text in [
                (63, 10, "é"),
                (63, 10, "Z"),
                (63, 10, " Z"),
                (62.9, 12, "\tb"),
            ]
        ],
        *[(pdf_path, 3, -5.0, 14.0, "chained"), (pdf_path, 3, 900.0, 16.01, "apart")],
        *page(
            "/a.b/2.PDF",
            1,
            [cells[::-1] for cells in [*table, line("3", "06", "3", "x")]],
        ),
        *page(
            "/plans/no-description-3.pdf",
            1,
            [
                [*PLANOGRAM_HEADERS[:5], "Text", *PLANOGRAM_HEADERS[6:]],
                line("1", "07", "2"),
            ],
        ),
        *page(
            "/plans/no-upc-4.pdf",
            1,
            [["Loc", "upc#", *PLANOGRAM_HEADERS[2:]], line("1", "01", "2")],
        ),
        *page("/plans/twin-5.pdf", 1, table),
        *page("/plans/twin-005.pdf", 1, []),
        *page("/plans/unknown-6.pdf", 1, [PLANOGRAM_HEADERS, line("1", "1", "2")]),
        *page("/plans/empty-7.pdf", 1, []),
        *page("/plans/book-1.pdf.bak", 1, table),
        *page("/plans-8/draft.pdf", 1, table),
        *page("/plans/long-1234567890123456789.pdf", 1, table),
        ("/plans/blank-9.pdf", 4, 1.0, 1.0, None),
    ]


def edge_case_positions() -> list[tuple]:
    """Return edge-case shelf positions. In planogram 1, ZORVI and QUEMBERS each have 25% of the space, TOLVANE 50%."""
    return [
        *[(1, 1, 1, "01", 2, "ZORVI Dip XL")] * 3,
        (1, 1, 2, "02", 1, "OLD FENNICK Creamy XL"),
        (1, None, None, "03", 2, "DÉLUVO Dip 2PK"),
        (1, None, None, "03", 2, None),
        *[
            (
                2,
                1,
                slot,
                f"0{slot}",
                slot,
                f"A_B {'long ' * 500}NO{'' if slot % 2 else 'é'}",
            )
            for slot in range(1, 10)
        ],
        (2, 2, 1, "10", 3, ""),
        (2, 2, 2, "01", None, "a-BC,DE"),
        (2, 2, 3, None, 1, None),
        (2, 2, 4, "1", None, None),
        (3, 1, 1, "01", 0, None),
        (3, 1, 2, "07", 4, None),
        (4, 1, 1, "03", 1, None),
        (5, 1, 1, " 01", 1, None),
    ]


def edge_case_revisions() -> list[tuple]:
    """Return revisions covering late arrivals, duplicates, tied timestamps and missing keys."""
    return [
        make_revision(1, make_sale(1, "Zorvi", 5.0), 10, 0),
        *[make_revision(2, make_sale(1, "Zorvi", 999.0), 5, 45)] * 2,
        make_revision(3, make_sale(2, "Tolvane", None), 9, 10),
        make_revision(4, make_sale(2, "Tolvane", 70.0), 8, 70),
        make_revision(5, make_sale(3, "Zorvi", 10.0), 20, 40),
        make_revision(6, make_sale(3, "Zorvi", 20.0), 20, 21),
        make_revision(7, make_sale(5, "Zorvi", 15.0), 1, 2),
        make_revision(8, make_sale(4, "Zorvi", 8.0, "Other zone"), 1, 2),
        make_revision(9, make_sale(90, "Zorvi", 10.0), 30, 31),
        make_revision(10, make_sale(90, "Newcomer", 30.0), 30, 65),
        make_revision(11, make_sale(7, "Zorvi", nan), 3, 3),
        make_revision(12, make_sale(None, "Zorvi", 1.0), 3, 3),
        make_revision(13, (20, "Kelm #20", "Metro", None, 1.0), 3, 50),
        make_revision(14, make_sale(21, "", 1.0), 3, 50),
        make_revision(15, make_sale(8, "Zorvi", 9e6), 3, 4),
        make_revision(16, make_sale(8, "Zorvi", 25.0), 60, 66),
    ]


def _edge_case_items() -> list[tuple]:
    widths = [
        "3 in",
        "12",
        "3/4",
        "2x6 pack 4.5 in",
        "2,75",
        "1e5",
        "1\n2",
        "1.2.3",
        "105",
        "",
        None,
    ]
    return [
        ("01", "Zorvi ", "W 2.5 in"),
        ("02", "quember", "5.0"),
        ("03", "Tol Vane", '2.5"'),
        *[("04", "PVL", "1.25 x 3.5")] * 2,
        ("05", "Déluvo", "3.0"),
        ("05", "De\u0301luvo", "1.5"),
        ("06", "St. `Odd` & Co-op Index", "2.0"),
        ("07", "Total Plenn", "tbd"),
        ("08", " ", "2.0"),
        ("09", None, "2.0"),
        ("09", "deluvo", None),
        ("10", "DELUVO ", "4.0"),
        *[(None, "Zorvi", width) for width in widths],
    ]


def _edge_case_ready_space() -> list[tuple]:
    return [
        *[(1, 10.0, 0.25, 0.0, 0.0, 30.0, None, None, 0.5)] * 2,
        (2, 10.0, 1.0),
        (2, 11.0, 1.0),
        (3, 5.0, 0.5, nan, inf),
        (3, 5.0, 0.5, None, None),
        (4,),
        (None, 1.0, 1.0),
    ]


def _edge_case_store_list() -> list[tuple]:
    return [
        *[
            (store, 1, "North", "Four foot")
            for store in (1, 1, 2, 3, 4, 5, 6, 7, 8, 90, 99, -3)
        ],
        *[
            (store, 2, "North" if store % 3 else "SÜD", 'Six foot, "low"')
            for store in (1, *range(20, 50))
        ],
        (2, 1, "Zone", "Another name"),
        (2, 1, "Éast", "Another name"),
        (2, 3, "", ""),
        (9, 4, "North", "Twenty characters ok   "),
        (10, 5, "North", "é" * 20),
        (11, None, "North", "x"),
        (11, 1, None, "x"),
        (None, 1, "North", None),
    ]


def _edge_case_sales() -> list[tuple]:
    rng = random.Random(1)
    brands = [
        "zorvi",
        "Quembers",
        "PVL",
        "Tolvane",
        "Déluvo",
        "St. `Odd` & Co-op Index",
        "Unshelved",
    ]
    random_sales = [
        make_sale(
            store, brand, rng.randrange(1, 400) / 4, ["Metro", "", "Rural"][store % 3]
        )
        for store in range(20, 50)
        for brand in rng.sample(brands, 5)
    ]
    amounts_by_store = {
        1: (30, 30, 40),
        2: (20, 20, 60),
        3: (0, 0, 0),
        4: (-10, 60, 50),
        8: (25, 25, 50),
    }
    return [
        *random_sales,
        *[
            make_sale(store, *brand_amount)
            for store, amounts in amounts_by_store.items()
            for brand_amount in zip(("Zorvi", "Quember", "Tolvane"), amounts)
        ],
        make_sale(1, "Zorvi", 30.0),
        *[make_sale(1, "Nimbrel", amount) for amount in (nan, inf, -inf, None)],
        *[
            (1, "Kelm #1", "Metro", product, 5.0)
            for product in ("Spreads", "Spreads -  ", "Spreads-Zorvi", None)
        ],
        *[
            make_sale(5, "Zorvi", 1.0),
            make_sale(5, "Zorvi", 2.0, "Rural"),
            make_sale(5, "Tolvane", 2.0),
            make_sale(5, "Tolvane", 2.0),
        ],
        *[make_sale(6, "Zorvi", 1.0), make_sale(6, "Tolvane", 2.0, "metro")],
        *[
            make_sale(7, "Zorvi", 2_000_000.0, "Alone"),
            make_sale(9, "Tolvane", 1_000_000.0),
            make_sale(9, "TOL VANE - Jars", 7.0),
        ],
        *[
            make_sale(10, "Zorvi", 1.0),
            make_sale(11, "Zorvi", 1.0),
            make_sale(None, "Zorvi", 1.0),
            make_sale(12, "Zorvi", 1.0, None),
        ],
        *[
            (13, label, "Metro", "Spreads - Zorvi", 1.0)
            for label in ("ka", " Ka", "Ķa", "\u212aa", "K", None)
        ],
    ]


def _edge_case_workbooks() -> list[tuple]:
    brand_headers = ["Dollar Sales", "Store Number", "Dollar Sales"]
    store_rows = [
        LONG_SALES_HEADERS[:3],
        *([f"Kelm #{n}", str(n), "Metro"] for n in (1, 1, 2, 3, 4, 5, 8)),
    ]
    zorvi_rows = [
        brand_headers,
        *([f"{n}0.5", f" {n} ", "9"] for n in (1, 1, 2, 3, 4, 5, 6, 8)),
        ["Total"],
        [],
    ]
    tolvane_rows = [
        brand_headers,
        ["7", "1"],
        ["-2", "2"],
        ["$1,204.50", "3"],
        ["1", "4"],
        ["2", "4"],
        ["1", "6"],
        ["9", "8"],
    ]
    long_rows = [
        [
            f"Kelm #{store}",
            str(store),
            "Metro",
            f"Spreads - {brand}",
            f"{store * brand_index % 17}.25",
        ]
        for store in range(20, 32)
        for brand_index, brand in enumerate(["Zorvi", "PVL", "Tolvane"], start=1)
    ]
    long_rows += [
        long_rows[0],
        ["Kelm #21", "21", "Metro", "Spreads - PVL", "n/a"],
        ["x", "22", "Metro", "Spreads - Odd", "1"],
    ]
    return [
        *sheet("Région 1/2", "Total Index", 8, store_rows),
        *sheet("Région 1/2", "  ", 8, store_rows),
        *sheet(
            "Région 1/2",
            "Subtotals",
            8,
            [*store_rows, ["x", "7", None], ['a "b",\r\nc', "1" * 19, " "]],
        ),
        *sheet("Région 1/2", "Zorvi", 8, zorvi_rows),
        *sheet("Région 1/2", "zor vi", 8, zorvi_rows),
        *sheet("Région 1/2", "Tolvane", 8, tolvane_rows),
        *sheet("_long 100%+", ".Index", 0, [LONG_SALES_HEADERS, *long_rows]),
        *sheet("one mix", "Data", 0, [LONG_SALES_HEADERS, *long_rows[:3]]),
        *sheet("", "", 0, [LONG_SALES_HEADERS, *long_rows[:6]]),
        *sheet("no product", "Data", 0, [["Store Number"], ["1"]]),
        *(
            row
            for name in ("Total", "Total 2")
            for row in sheet("two lists", name, 8, store_rows)
        ),
        *sheet("two lists", "Zorvi", 8, zorvi_rows),
        *(
            row
            for name in ("Zorvi", "PVL")
            for row in sheet("no list", name, 8, zorvi_rows)
        ),
        *(
            row
            for name in ("Total", "Index")
            for row in sheet("no brand", name, 8, store_rows)
        ),
        *sheet("shifted", "Total", 8, store_rows),
        *sheet("shifted", "Zorvi", 9, zorvi_rows),
    ]
