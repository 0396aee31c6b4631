"""Streaming ingestion of printed planogram pages and of shelf positions from the planning system."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit

from shelfshare.config import PageLayout
from shelfshare.functions.text import planogram_key
from shelfshare.operators import documents, grid, space
from shelfshare.operators.joins import join_lookup
from shelfshare.plans.chain import Chain
from shelfshare.plans.maintenance import SPACE_SCHEMA
from shelfshare.sources import inputs
from shelfshare.sources.keyed_table import KeyedTable
from shelfshare.sources.outputs import OutputFolder
from shelfshare.streaming.feed import StreamingTableWriter, LandingZone
from shelfshare.workspace import materialize, run_concurrently

PLACEMENTS: inputs.Schema = {
    "file_path": "string",
    "page_no": "int",
    "row_no": "int",
    "dbkey": "bigint",
    "upc": "string",
    "facings": "double",
    "description": "string",
}
_LINE_POSITION_SCHEMA: inputs.Schema = {
    "file_path": "string",
    "page_no": "int",
    "row_no": "int",
}
_STORED_LINE_SCHEMA: inputs.Schema = {
    "dbkey": "bigint",
    "batch": "bigint",
    **_LINE_POSITION_SCHEMA,
    "cells": "array<string>",
}
_LINE_INDEX_SCHEMA: inputs.Schema = {
    "digest": "binary",
    "batch": "bigint",
    "dbkey": "bigint",
    **_LINE_POSITION_SCHEMA,
}
_LINE_DIGEST_EXPR = "unhex(sha2(to_json(struct(file_path, cells)), 256))"
_ITEM_WIDTH_SCHEMA: inputs.Schema = {
    "upc": "string",
    "brand": "string",
    "width": "double",
}


def placements_feed(
    chain: Chain, inbox: LandingZone, output: OutputFolder
) -> StreamingTableWriter:
    """Build a stream that updates ``live_placements`` as the tokens of complete pages arrive, in any order.

    Each page is parsed into lines once. Each batch extracts its own lines and deduplicates them against earlier
    batches using a digest index, so the cost per page is independent of document length. Only lines that are the
    first occurrence in document order so far are stored. They are reread only if a late page changes their
    file's header text, or a second file with the same key invalidates the file.
    """
    spark, layout = chain.spark, chain.settings.page
    if layout.guess_cuts:
        raise ValueError(
            "a stream needs configured cuts; guessing them takes the whole document"
        )
    table = KeyedTable(
        spark, output.path("live_placements"), PLACEMENTS, ["dbkey", *grid.LINE_KEY]
    )
    lines_table = KeyedTable(
        spark, output.path("kept_lines"), _STORED_LINE_SCHEMA, ["dbkey", "batch"]
    )
    first_lines_table = KeyedTable(
        spark, output.path("kept_openings"), _STORED_LINE_SCHEMA, ["dbkey", "batch"]
    )
    line_index = KeyedTable(
        spark, output.path("line_index"), _LINE_INDEX_SCHEMA, ["digest", "batch"]
    )
    # Backfill the index from stored lines for streams that predate it.
    if lines_table.exists():
        line_index.start_with(
            lambda: lines_table.read().withColumn("digest", expr(_LINE_DIGEST_EXPR))
        )

    def process_batch(tokens: DataFrame, batch_id: int) -> None:
        def read_prior_rows(
            state_table: KeyedTable, keys: DataFrame, join_key: str
        ) -> DataFrame:
            # Exclude rows written by an interrupted attempt at this batch so that replays are deterministic.
            prior_rows = state_table.read(touching=keys).filter(col("batch") < batch_id)
            return join_lookup(
                prior_rows, keys.select(join_key).distinct(), [join_key], "left_semi"
            )

        lines = materialize(
            _prepare_lines_for_storage(
                grid.clean_lines(grid.build_grid(tokens, layout)), batch_id
            )
        )
        lines_and_paths = lines.unionByName(
            tokens.select("file_path").distinct(), allowMissingColumns=True
        )
        first_lines = materialize(
            _prepare_lines_for_storage(
                _get_first_lines(lines_and_paths), batch_id
            ).drop("digest")
        )
        prior_first_lines = materialize(
            read_prior_rows(first_lines_table, first_lines, "dbkey")
        )
        prior_files = documents.with_file_status(_get_first_lines(prior_first_lines))
        files = materialize(
            documents.with_file_status(
                _get_first_lines(prior_first_lines.unionByName(first_lines))
            )
        )
        changed_files = materialize(
            prior_files.drop("page_no", "row_no").subtract(
                files.drop("page_no", "row_no")
            )
        )

        prior_duplicates = join_lookup(
            read_prior_rows(line_index, lines, "digest"),
            lines.select("digest", "cells"),
            ["digest"],
        )
        lines_to_reprocess = materialize(
            prior_duplicates.drop("digest").unionByName(
                read_prior_rows(lines_table, changed_files, "file_path")
            )
        )
        deduped_lines = materialize(
            grid.deduplicate_lines(lines.drop("digest").unionByName(lines_to_reprocess))
        )
        lines_to_store = lines.join(deduped_lines, list(grid.LINE_KEY), "left_semi")
        updated_first_lines = _prepare_lines_for_storage(
            files.select(*_LINE_POSITION_SCHEMA, "cells").subtract(
                prior_first_lines.select(*_LINE_POSITION_SCHEMA, "cells")
            ),
            batch_id,
        )
        label = f"batch-{batch_id}"
        run_concurrently(
            spark,
            lambda: table.replace(
                _extract_placements(deduped_lines, files, layout),
                lines_to_reprocess,
                label,
            ),
            lambda: line_index.replace(lines_to_store, label=label),
            lambda: lines_table.replace(lines_to_store, label=label),
            lambda: first_lines_table.replace(updated_first_lines, label=label),
        )

    return StreamingTableWriter(
        inbox.stream(spark, inputs.TOKENS_SCHEMA), table, process_batch
    )


def _prepare_lines_for_storage(lines: DataFrame, batch_id: int) -> DataFrame:
    """Add ``dbkey``, ``batch`` and ``digest``. Drop files without a key, since they cannot produce placements."""
    new_columns = {
        # The explode blocks predicate pushdown, which would make Spark parse the path of every token.
        "dbkey": explode(array(planogram_key(col("file_path")))),
        "batch": lit(batch_id).cast("bigint"),
        "digest": expr(_LINE_DIGEST_EXPR),
    }
    return lines.withColumns(new_columns).filter("dbkey IS NOT NULL")


def _get_first_lines(lines: DataFrame) -> DataFrame:
    """Return the first line of each file, or nulls if none of the file's rows have ``cells``."""
    first_line = expr(
        "min(struct(page_no, row_no, cells)) FILTER (WHERE cells IS NOT NULL) AS first"
    )
    return lines.groupBy("file_path").agg(first_line).select("file_path", "first.*")


def _extract_placements(
    lines: DataFrame, files: DataFrame, layout: PageLayout
) -> DataFrame:
    """Extract placements from a subset of lines, using each file's status and first line from ``files``."""
    headers = documents.find_headers(files.filter("cells IS NOT NULL"), layout)
    screened_files = documents.screen_files(
        files.select("file_path", "dbkey", "status"), headers
    )
    return documents.placements(documents.table_lines(lines, screened_files))


def space_feed(
    chain: Chain, inbox: LandingZone, output: OutputFolder
) -> StreamingTableWriter:
    """Build a stream that updates ``live_space`` from shelf positions, using the first run's item master snapshot.

    Positions are deduplicated in Spark's state store, and each batch adds the inches of its new positions to
    the stored totals. Addition is not idempotent, so writes are labeled with the batch ID to apply them once.
    """
    table = KeyedTable(chain.spark, output.path("live_space"), SPACE_SCHEMA, ["dbkey"])
    widths_table = KeyedTable(
        chain.spark, f"{table.path}/widths", _ITEM_WIDTH_SCHEMA, ["upc"]
    )
    widths_table.start_with(lambda: space.sum_item_widths(chain.items))
    new_positions = (
        inbox.stream(chain.spark, inputs.POSITIONS_SCHEMA)
        .filter("upc IS NOT NULL")
        # Deduplicate on a digest of the description instead of the full text to keep the state small.
        .withColumn("long_description", expr("unhex(sha2(long_description, 256))"))
        .dropDuplicates()
        .select("dbkey", "upc", "facings")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streaming disables adaptive query execution. Write the batch and read it back as a
        # regular table so that skew join optimization can handle hot UPCs.
        output.write("last_positions", batch_df)
        positions = output.read("last_positions")
        affected_keys = positions.select("dbkey").distinct()
        existing_space = join_lookup(
            table.read(touching=affected_keys), affected_keys, ["dbkey"], "left_semi"
        )
        added_space = space.compute_placement_space(
            positions, widths_table.read(touching=positions)
        )
        table.replace(
            space.aggregate_space(
                added_space.unionByName(existing_space.drop("space_share"))
            ),
            label=f"batch-{batch_id}",
        )

    return StreamingTableWriter(new_positions, table, process_batch)
