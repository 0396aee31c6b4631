"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import inspect
import logging
import tomllib
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException

from shelfshare.config import Settings
from shelfshare.plans import (
    extraction,
    ingest,
    maintenance,
    publish,
    review,
    segmentation,
    spreadsheets,
)
from shelfshare.plans.chain import TABLES, Chain
from shelfshare.queries.index import QUERIES, answer
from shelfshare.session import build_session
from shelfshare.sources.catalog import create_namespace
from shelfshare.sources.jdbc import Database
from shelfshare.sources.outputs import REPORT_FORMATS, OutputFolder
from shelfshare.streaming import planograms, revisions
from shelfshare.streaming.feed import LandingZone

RESTARTABLE_JOBS = {
    "review": review.run_review,
    "ready-review": review.review_ready_space,
    "spreadsheets": spreadsheets.deliver_spreadsheets,
    "extract": extraction.extract_store_table,
    "reports": review.report_on_planned_space,
}
JOBS = {
    "decode-documents": ingest.decode_delivered_files,
    "placements": extraction.extract_placements,
    "printed-space": extraction.extract_space,
    "scrape-documents": extraction.scrape_space,
    "workbook-sales": extraction.extract_sales,
    "store-table": extraction.build_store_table,
    "ready-store-table": extraction.build_store_table_from_ready_space,
    "check-sales": extraction.quarantine_sales,
    "split-by-cluster": segmentation.write_by_cluster,
    "assign-new-stores": segmentation.assign_new_stores,
    "merge-revisions": maintenance.upsert_revisions,
    "refresh-store-table": maintenance.refresh_store_table,
    "merge-space": maintenance.merge_printed_space,
}
INGESTS = {
    "ingest-documents": ingest.ingest_documents,
    "ingest-workbooks": ingest.ingest_workbooks,
    "ingest-items": ingest.ingest_item_master,
    "ingest-stores": ingest.ingest_store_list,
}
STREAMING_JOBS = {
    "stream-placements": planograms.placements_feed,
    "stream-space": planograms.space_feed,
    "stream-figures": revisions.latest_sales_feed,
    "stream-shares": revisions.sales_shares_feed,
    "stream-alerts": revisions.index_alerts_feed,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exit with a short message and status 1 on invalid settings or input."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfshare").setLevel(logging.INFO)
    try:
        settings = (
            Settings.from_toml(options.settings) if options.settings else Settings()
        )
        spark = build_session(options.master, dict(options.conf))
        chain = Chain(spark, options.input, settings, dict(options.table))
        options.run(options, chain, OutputFolder(spark, options.output, options.format))
    except (ValueError, OSError, AnalysisException) as error:
        raise SystemExit(f"shelfshare {options.command}: {error}") from error


def _run_job(options: Namespace, chain: Chain, output: OutputFolder) -> None:
    options.job(chain, output)


def _run_restartable_job(
    options: Namespace, chain: Chain, output: OutputFolder
) -> None:
    options.job(chain, output, options.run_id)


def _run_ingest(options: Namespace, chain: Chain, output: OutputFolder) -> None:
    options.job(options.folder, output, chain.settings)


def _run_database_ingest(
    options: Namespace, chain: Chain, output: OutputFolder
) -> None:
    properties = (
        tomllib.loads(options.properties.read_text(encoding="utf-8"))
        if options.properties
        else {}
    )
    database = Database(
        options.url, {key: str(value) for key, value in properties.items()}
    )
    options.job(database, options.query, options.raw_table, output, options.split_on)


def _run_streaming_job(options: Namespace, chain: Chain, output: OutputFolder) -> None:
    feed = options.job(
        chain, LandingZone(options.inbox, options.files_per_batch), output
    )
    feed.start(options.every).awaitTermination()


def _run_publish(options: Namespace, chain: Chain, output: OutputFolder) -> None:
    create_namespace(chain.spark, options.namespace, output.path(options.namespace))
    options.job(chain, options.namespace).show()


def _run_query(options: Namespace, chain: Chain, output: OutputFolder) -> None:
    options.job(options.question, chain, output)


def _build_parser() -> ArgumentParser:
    common = ArgumentParser(add_help=False)
    kv_options = {"action": "append", "default": [], "type": _parse_key_value}
    common.add_argument(
        "--input",
        metavar="FOLDER",
        help="folder that holds the raw tables as <table>.parquet",
    )
    common.add_argument(
        "--table",
        metavar="NAME=LOCATION",
        help="read one raw table from elsewhere",
        **kv_options,
    )
    common.add_argument(
        "--output",
        metavar="FOLDER",
        required=True,
        help="folder for tables, reports and rejects",
    )
    common.add_argument(
        "--settings",
        metavar="FILE",
        help="TOML file of layouts, aliases, policy and so on",
    )
    common.add_argument(
        "--format",
        choices=REPORT_FORMATS,
        default="csv",
        help="of the reports (default: csv)",
    )
    common.add_argument(
        "--master", help="Spark master, unless spark-submit supplies it"
    )
    common.add_argument(
        "--conf", metavar="KEY=VALUE", help="a Spark setting", **kv_options
    )

    parser = ArgumentParser(
        prog="shelfshare", description="Shelf-space analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(name: str, job: Callable, runner: Callable) -> ArgumentParser:
        text = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, parents=[common], help=text.splitlines()[0], description=text
        )
        subparser.set_defaults(job=job, run=runner)
        return subparser

    for name, job in RESTARTABLE_JOBS.items():
        add_command(name, job, _run_restartable_job).add_argument(
            "--run-id", help="give it again to resume a stopped run"
        )
    for name, job in JOBS.items():
        add_command(name, job, _run_job)
    for name, job in INGESTS.items():
        add_command(name, job, _run_ingest).add_argument(
            "folder", help="folder of the files to read"
        )
    db_parser = add_command(
        "ingest-database", ingest.ingest_from_database, _run_database_ingest
    )
    db_parser.add_argument(
        "raw_table", choices=TABLES, metavar="TABLE", help="the raw table to write"
    )
    db_parser.add_argument(
        "--url", required=True, help="JDBC address that all executors can reach"
    )
    db_parser.add_argument(
        "--query", required=True, help="a SELECT that gives the table's columns"
    )
    db_parser.add_argument(
        "--split-on",
        metavar="COLUMN",
        help="whole-number column by which to read in parallel",
    )
    db_parser.add_argument(
        "--properties",
        metavar="FILE",
        type=Path,
        help="TOML file with user, password and so on",
    )
    for name, job in STREAMING_JOBS.items():
        stream_parser = add_command(name, job, _run_streaming_job)
        stream_parser.add_argument("inbox", help="folder in which Parquet files arrive")
        stream_parser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="such as '1 minute'; without it, stop when caught up",
        )
        stream_parser.add_argument(
            "--files-per-batch",
            metavar="N",
            type=int,
            help="take at most this many files at a time",
        )
    add_command("publish", publish.publish_results, _run_publish).add_argument(
        "namespace", help="the namespace to create"
    )
    add_command("ask", answer, _run_query).add_argument(
        "question", choices=QUERIES, metavar="NAME", help="%(choices)s"
    )
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value
