"""Queries over planogram documents."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfshare.config import PageLayout, Settings
from shelfshare.operators import documents, grid
from shelfshare.operators.space import union_sources
from shelfshare.plans import extraction, ingest
from shelfshare.plans.chain import Chain
from shelfshare.sources.outputs import OutputFolder
from shelfshare.sources.pdf_documents import decode_documents
from shelfshare.workspace import materialize, run_concurrently


def planogram_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every planogram file with its key, page count and whether its file name is accepted."""
    return documents.list_files(Chain(spark, data_dir).pog_tokens)


def decode_planogram_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract word tokens and their page coordinates from the raw PDF files. Unreadable files are quarantined."""
    return ingest.decode_delivered_files(
        Chain(spark, data_dir), OutputFolder.scratch(spark, "words")
    )


def guess_column_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column boundaries of chain and partner documents from their tokens alone."""
    datasets = {
        "pog_tokens": Chain(spark, data_dir),
        "layout_tokens": _load_partner_dataset(spark, data_dir),
    }
    inferred_boundaries = run_concurrently(
        spark,
        *(partial(grid.guess_cuts, chain.pog_tokens) for chain in datasets.values()),
    )
    return union_sources(dict(zip(datasets, inferred_boundaries)))


def tokens_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text lines of all documents, split into cells using the standard layout."""
    return grid.expand_cells_to_columns(Chain(spark, data_dir).grid)


def clean_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid without titles, footers, incomplete lines, duplicate lines and repeated page headers."""
    return grid.expand_cells_to_columns(grid.clean_lines(Chain(spark, data_dir).grid))


def document_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate each document's header row and its UPC, facings and description columns."""
    return documents.find_headers(grid.clean_lines(Chain(spark, data_dir).grid))


def extract_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed shelf placements from all valid documents. Rejected files and lines are quarantined."""
    return extraction.extract_placements(
        Chain(spark, data_dir), OutputFolder.scratch(spark, "placements")
    )


def extract_placements_guessing_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract shelf placements using column boundaries inferred per document instead of a configured layout."""
    chain = Chain(spark, data_dir, Settings(page=PageLayout(guess_cuts=True)))
    return extraction.extract_placements(
        chain, OutputFolder.scratch(spark, "placements")
    )


def foreign_layout_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column boundaries of partner documents, which use their own layouts."""
    return grid.guess_cuts(_load_partner_dataset(spark, data_dir).pog_tokens)


def foreign_layout_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed shelf placements from partner documents. Rejected files and lines are quarantined."""
    return extraction.extract_placements(
        _load_partner_dataset(spark, data_dir),
        OutputFolder.scratch(spark, "placements"),
    )


def extraction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped per document and cleaning step, to detect wrong column boundaries or missing items."""
    chain = Chain(spark, data_dir)
    tokens = chain.pog_tokens
    files, lines = run_concurrently(
        spark,
        lambda: materialize(documents.list_files(tokens)),
        lambda: materialize(chain.grid),
    )
    return documents.audit(files, lines, chain.item_master)


def planogram_space_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shelf inches and share of shelf per planogram and brand from document tokens and the item master."""
    return extraction.extract_space(
        Chain(spark, data_dir), OutputFolder.scratch(spark, "space")
    )


def pdf_scraping_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shelf space per planogram and brand directly from the raw PDF files, including the source file path."""
    return extraction.scrape_space(
        Chain(spark, data_dir), OutputFolder.scratch(spark, "space")
    )


def unreadable_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PDF files that yield no text and need to be resent, with the reason."""
    return decode_documents(Chain(spark, data_dir).pog_files).unreadable


def _load_partner_dataset(spark: SparkSession, data_dir: str) -> Chain:
    locations = {"pog_tokens": f"{data_dir}/layout_tokens.parquet"}
    return Chain(spark, data_dir, Settings(page=PageLayout(guess_cuts=True)), locations)
