"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfshare.config import Settings
from shelfshare.plans.chain import Chain
from shelfshare.queries import (
    documents,
    opportunities,
    reports,
    sales,
    segments,
    space,
    store_table,
    stored_tables,
)
from shelfshare.sources.outputs import OutputFolder

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        documents,
        space,
        sales,
        store_table,
        opportunities,
        segments,
        reports,
        stored_tables,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def answer(name: str, chain: Chain, output: OutputFolder) -> None:
    """Run a predefined query and write the result as a report with the same name.

    A query reads from a single input folder and accepts a policy if it involves thresholds or
    reallocations. Any other non-default setting is rejected because it would have no effect.
    """
    query = QUERIES[name]
    options = (
        {"policy": chain.settings.policy}
        if "policy" in inspect.signature(query).parameters
        else {}
    )
    if chain.folder is None or chain.locations:
        raise ValueError("a question reads all its tables from one input folder")
    if chain.settings != Settings(**options):
        raise ValueError(
            f"{name} takes no settings{' but a policy' if options else ''}"
        )
    output.write_report(name, query(chain.spark, chain.folder, **options))
