"""Apply sales corrections as upserts. A revision replaces all rows for its store and product; it is never additive.

The *ledger* is the sales table with the latest revision applied to each revised product. A withdrawn
amount is kept as a tombstone with a null value, so that a late-arriving older revision cannot restore it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from shelfshare.config import BRAND_ALIASES, ReallocationPolicy
from shelfshare.functions.numbers import finite
from shelfshare.operators.joins import join_lookup
from shelfshare.operators.recommend import classify_index
from shelfshare.operators.sales import SALES_COLUMNS, clean_sales
from shelfshare.operators.units import UNIT_KEY
from shelfshare.workspace import materialize

LEDGER_KEY = ("store_number", "product")


def build_initial_ledger(sales: DataFrame) -> DataFrame:
    """Build the ledger with no revisions applied."""
    return sales.withColumn("dollar_sales", finite(col("dollar_sales"))).selectExpr(
        *SALES_COLUMNS, "bigint(NULL) AS revision_id", "timestamp(NULL) AS issued_at"
    )


def get_rejected_revisions(revisions: DataFrame) -> DataFrame:
    """Return distinct revisions with a null store or product, along with the rejection reason."""
    return (
        revisions.filter("store_number IS NULL OR product IS NULL")
        .distinct()
        .selectExpr("*", "if(store_number IS NULL, 'no_store', 'no_product') AS reason")
    )


def get_revised_stores(revisions: DataFrame) -> DataFrame:
    """Return the stores that have at least one valid revision."""
    return revisions.dropna(subset=LEDGER_KEY).select("store_number").distinct()


def get_latest_revisions(revisions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the most recently issued revision per store and product, breaking ties by highest id.

    Supports batch and streaming input. ``extra_aggs`` are additional aggregates over each key's revisions.
    """
    latest_expr = expr(
        "max(struct(issued_at, revision_id, geography, price_zone, dollar_sales)) AS newest"
    )
    return (
        revisions.dropna(subset=LEDGER_KEY)
        .groupBy(*LEDGER_KEY)
        .agg(latest_expr, *extra_aggs)
        .selectExpr("* EXCEPT (newest)", "newest.*")
        .withColumn("dollar_sales", finite(col("dollar_sales")))
    )


def get_superseding_revisions(ledger: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the latest revision per key, unless the ledger already has the same or a newer one."""
    current_versions = ledger.filter("revision_id IS NOT NULL").selectExpr(
        *LEDGER_KEY, "struct(issued_at, revision_id) AS held"
    )
    return (
        get_latest_revisions(revisions)
        .join(current_versions, list(LEDGER_KEY), "left")
        .filter("held IS NULL OR held < struct(issued_at, revision_id)")
        .drop("held")
    )


def build_revised_ledger(sales: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build the ledger with all ``revisions`` applied in a single batch."""
    latest = get_latest_revisions(revisions)
    return join_lookup(
        build_initial_ledger(sales), latest, LEDGER_KEY, "left_anti"
    ).unionByName(latest)


def get_active_sales(ledger: DataFrame) -> DataFrame:
    """Return the ledger rows, excluding tombstones."""
    return ledger.filter("revision_id IS NULL OR dollar_sales IS NOT NULL").select(
        *SALES_COLUMNS, "revision_id"
    )


def filter_by_stores(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the rows whose store number appears in ``stores``."""
    return join_lookup(df, stores, ["store_number"], "left_semi")


def clean_ledger_sales(
    ledger: DataFrame, aliases: Mapping[str, str] = BRAND_ALIASES
) -> DataFrame:
    """Clean the active sales of a full ledger, or of one filtered to a subset of stores."""
    return clean_sales(materialize(get_active_sales(ledger)), aliases)


def split_revisions_by_month(revisions: DataFrame) -> dict[str, DataFrame]:
    """Split revisions by the UTC month they were received, such as ``2024-03``, in chronological order.

    Each DataFrame uses a range filter on ``received_at``, which can be pushed down to skip other months.
    """
    month_expr = "trunc(date_from_unix_date(int(floor(unix_seconds(received_at) / 86400))), 'month') AS month"
    months = revisions.selectExpr(month_expr).dropna().distinct().orderBy("month")
    ranges = months.selectExpr(
        "date_format(month, 'yyyy-MM')",
        "unix_date(month)",
        "unix_date(add_months(month, 1))",
    )
    range_filter = (
        "received_at >= timestamp_seconds({}) AND received_at < timestamp_seconds({})"
    )
    return {
        month: revisions.filter(range_filter.format(86400 * start, 86400 * end))
        for month, start, end in ranges.collect()
    }


def detect_index_band_changes(
    old_fact: DataFrame, new_fact: DataFrame, policy: ReallocationPolicy
) -> DataFrame:
    """Return each unit and brand whose index band differs between the old and new fact tables."""
    join_key = [*UNIT_KEY, "brand"]
    return (
        old_fact.selectExpr(*join_key, "brand_index AS old_index")
        .join(
            new_fact.selectExpr(*join_key, "brand_index AS new_index"), join_key, "full"
        )
        .withColumns(
            {
                f"{side}_band": classify_index(col(f"{side}_index"), policy)
                for side in ("old", "new")
            }
        )
        .filter("old_band <> new_band")
    )
