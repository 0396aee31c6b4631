"""Reconstruct tables from words and their page coordinates.

Only line numbering needs a whole page. Words and lines are never collected per document, so
a single million-page document parallelizes as well as a million single-page documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    expr,
    lit,
    size,
    trim,
)

from shelfshare.config import PageLayout
from shelfshare.functions.arrays import select_with_pushdown_barrier
from shelfshare.functions.numbers import is_finite
from shelfshare.operators.joins import broadcast_if_small, join_lookup
from shelfshare.operators.shuffles import repartition_by_key
from shelfshare.operators.sieve import sieve
from shelfshare.workspace import materialize

PAGE_KEY = ("file_path", "page_no")
LINE_KEY = (*PAGE_KEY, "row_no")

# Page and line number packed into a bigint that sorts in reading order. Spark can use hash aggregation
# for a number but falls back to sort aggregation for a struct.
READING_ORDER = "shiftleft(bigint(page_no), 32) + row_no"

# Cell index of a word starting at {x}, given its document's column boundaries in ``cuts``.
_CELL_INDEX_SQL = "size(filter(cuts, cut -> cut <= {x}))"

# Words that start within this many points of each other belong to the same column.
_COLUMN_TOLERANCE = 6
# A word is a continuation of the preceding text if its pitch is at most this multiple of the document's
# character pitch. In a proportional font, uppercase text is about this much wider than the narrowest words.
_RUN_ON_PITCH = 1.5
# Minimum support for an x position and for a column, as a fraction of the highest cell start count for each.
_LEAST_POSITION_SUPPORT = 0.01
_LEAST_COLUMN_SUPPORT = 0.5
# Minimum relative support for a position to define its column's left edge. Excludes title and footer words.
_MIN_EDGE_SUPPORT = 0.25
# A narrow band with at least this relative support is flagged ``firm`` and counts as a column even without a header.
_STRONG_EDGE_SUPPORT = 0.75
# A header word does not start a column if text continues across its left edge on more than this fraction of lines.
_MAX_CROSSING_RATIO = 0.5
# Exception: it still starts a column if continuations are misaligned with it on at most this fraction of lines.
_MAX_MISALIGNED_RATIO = 0.15
# Minimum word count and width of a table line, relative to the document's long lines.
_TABLE_WORDS, _TABLE_WIDTH = 0.45, 0.55


def decode_reading_order(reading_order: str) -> tuple[str, str]:
    """Return SQL expressions that unpack ``page_no`` and ``row_no`` from a ``READING_ORDER`` value."""
    return (
        f"int(shiftright({reading_order}, 32)) AS page_no",
        f"int({reading_order} & 4294967295) AS row_no",
    )


def build_grid(tokens: DataFrame, layout: PageLayout = PageLayout()) -> DataFrame:
    """Return one row per printed line, with the text of each column in the ``cells`` array.

    Each word is assigned to the column containing its left edge. Cells with no words are empty strings.

    ``tokens`` has either one row per word, or one row per page with a ``words`` array of ``x, y, token`` structs.
    """
    lines = _group_tokens_into_lines(tokens, layout.line_gap)
    if layout.guess_cuts:
        return _split_at_inferred_boundaries(materialize(lines), layout)
    cells_sql = ", ".join(
        _cell_text_sql(cell_index) for cell_index in range(len(layout.cuts) + 1)
    )
    return lines.selectExpr(
        *LINE_KEY, _assign_cells_sql(_bisect_cell_index_sql(layout.cuts))
    ).selectExpr(
        *LINE_KEY, select_with_pushdown_barrier(f"array({cells_sql})", "cells")
    )


def expand_cells_to_columns(
    grid: DataFrame, layout: PageLayout = PageLayout()
) -> DataFrame:
    """Expand the ``cells`` array into one ``cell_<n>`` column per cell in the layout."""
    return grid.selectExpr(
        *LINE_KEY,
        *(f"get(cells, {n}) AS cell_{n}" for n in range(len(layout.cuts) + 1)),
    )


def drop_incomplete_lines(grid: DataFrame) -> DataFrame:
    """Drop lines with an empty cell, such as titles, footers, wrapped text and malformed lines."""
    return grid.filter("NOT array_contains(cells, '')")


def deduplicate_lines(grid: DataFrame) -> DataFrame:
    """Deduplicate lines per document, keeping the first occurrence. This also removes repeated page headers."""
    return (
        grid.groupBy("file_path", "cells")
        .agg(expr(f"min({READING_ORDER}) AS first_place"))
        .selectExpr("file_path", *decode_reading_order("first_place"), "cells")
    )


def clean_lines(grid: DataFrame) -> DataFrame:
    """Drop incomplete and duplicate lines, leaving each document's header and data rows."""
    return deduplicate_lines(drop_incomplete_lines(grid))


def guess_cuts(tokens: DataFrame, layout: PageLayout = PageLayout()) -> DataFrame:
    """Infer each document's column boundaries from the start positions of its words.

    Left-aligned values cluster into narrow bands of x positions, one per column. If the bands don't give each
    header its own column, as with centered or right-aligned numbers, the headers' left edges are used instead.

    Returns one row per boundary with a 1-based ``cut_no``, its position ``x``, and ``support``, the number of
    lines with a word in the column that starts there. Documents without a table produce no rows.
    """
    lines = materialize(_group_tokens_into_lines(tokens, layout.line_gap))
    boundaries = materialize(_infer_column_boundaries(lines, layout))
    starts = lines.selectExpr(
        "file_path", select_with_pushdown_barrier("words.x", "starts")
    )
    cut_no_sql = f"explode(array_distinct(transform(starts, start -> {_CELL_INDEX_SQL.format(x='start')}))) AS cut_no"
    grouped = (
        join_lookup(starts, boundaries, ["file_path"])
        .selectExpr("file_path", cut_no_sql)
        .groupBy("file_path", "cut_no")
    )
    indexed = boundaries.selectExpr(
        "file_path",
        "inline(transform(cuts, (x, n) -> struct(n + 1 AS cut_no, x AS x)))",
    )
    with_support = indexed.join(grouped.count(), ["file_path", "cut_no"], "left")
    return with_support.selectExpr(
        "file_path", "cut_no", "x", "coalesce(count, 0) AS support"
    )


def _group_tokens_into_lines(tokens: DataFrame, line_gap: float) -> DataFrame:
    """Group nearby baselines into lines, each with a ``words`` array of distinct ``x, y, token`` structs.

    Words are shuffled once by page, with the partition count based on the word count. They are then grouped
    by baseline, so the per-page window processes a few rows per line instead of every word. Input that
    already has one row per page needs no shuffle.
    """
    if "words" in tokens.columns:
        return _split_pages_into_lines(tokens, line_gap)
    page_window = "PARTITION BY file_path, page_no ORDER BY y"
    valid_tokens = tokens.filter(_is_valid_token(col("x"), col("y"), col("token")))
    return (
        repartition_by_key(valid_tokens, PAGE_KEY, tokens.count())
        # Lead with a hash: Spark sorts fastest on a prefix of the first key, and file paths share their prefixes.
        .groupBy(expr("xxhash64(file_path, page_no, y)"), "file_path", "page_no", "y")
        .agg(expr("collect_set(struct(x, y, token)) AS words"))
        .selectExpr(
            "*", f"y - lag(y) OVER ({page_window}) > {float(line_gap)!r}D AS after_gap"
        )
        .selectExpr(
            "*",
            f"int(count_if(after_gap) OVER ({page_window} ROWS UNBOUNDED PRECEDING)) + 1 AS row_no",
        )
        .groupBy(*LINE_KEY)
        .agg(expr("flatten(collect_list(words)) AS words"))
    )


def _split_pages_into_lines(pages: DataFrame, line_gap: float) -> DataFrame:
    """Sort each page's ``words`` top to bottom, deduplicate them, and split into lines at gaps above ``line_gap``."""
    valid_words = F.filter(
        "words", lambda word: _is_valid_token(word.x, word.y, word.token)
    )
    sorted_words_sql = "sort_array(transform(words, word -> struct(word.y AS y, word.x AS x, word.token AS token)))"
    distinct_words_sql = "filter(words, (word, n) -> n = 0 OR word <> words[n - 1])"
    starts_new_line = f"words[n].y - words[n - 1].y > {max(float(line_gap), 0.0)!r}D"
    bounds_sql = f"filter(sequence(0, size(words)), n -> n = 0 OR n = size(words) OR {starts_new_line})"
    spans_sql = "transform(slice(bounds, 2, size(bounds)), (next, n) -> sequence(bounds[n], next - 1))"
    return (
        pages.select(*PAGE_KEY, valid_words.alias("words"))
        .selectExpr(*PAGE_KEY, select_with_pushdown_barrier(sorted_words_sql, "words"))
        .selectExpr(
            *PAGE_KEY, select_with_pushdown_barrier(distinct_words_sql, "words")
        )
        .selectExpr("*", select_with_pushdown_barrier(bounds_sql, "bounds"))
        .selectExpr(
            *PAGE_KEY,
            f"posexplode(transform({spans_sql}, span -> transform(span, n -> words[n]))) AS (n, words)",
        )
        .selectExpr(*PAGE_KEY, "n + 1 AS row_no", "words")
    )


def _is_valid_token(x: Column, y: Column, token: Column) -> Column:
    return is_finite(x) & is_finite(y) & (trim(token) != "")


def _assign_cells_sql(cell: str) -> str:
    """Return SQL that trims a line's ``words``, evaluates ``cell`` for each ``word``, and sorts them left to right."""
    word_struct_sql = (
        f"struct(word.x AS x, word.y AS y, trim(word.token) AS token, {cell} AS cell)"
    )
    return select_with_pushdown_barrier(
        f"sort_array(transform(words, word -> {word_struct_sql}))", "words"
    )


def _bisect_cell_index_sql(boundaries: Sequence[float], offset: int = 0) -> str:
    """Return SQL that counts the boundaries at or left of ``word.x`` using binary search."""
    if not boundaries:
        return str(offset)
    mid = len(boundaries) // 2
    left = _bisect_cell_index_sql(boundaries[:mid], offset)
    right = _bisect_cell_index_sql(boundaries[mid + 1 :], offset + mid + 1)
    return f"if(word.x < {float(boundaries[mid])!r}D, {left}, {right})"


def _cell_text_sql(cell_index: int | str) -> str:
    return f"array_join(filter(words, word -> word.cell = {cell_index}).token, ' ')"


def _split_at_inferred_boundaries(lines: DataFrame, layout: PageLayout) -> DataFrame:
    return (
        join_lookup(
            lines,
            broadcast_if_small(_infer_column_boundaries(lines, layout)),
            ["file_path"],
        )
        .selectExpr(
            *LINE_KEY, "cuts", _assign_cells_sql(_CELL_INDEX_SQL.format(x="word.x"))
        )
        .selectExpr(
            *LINE_KEY,
            select_with_pushdown_barrier(
                f"transform(sequence(0, size(cuts)), n -> {_cell_text_sql('n')})",
                "cells",
            ),
        )
    )


def _infer_column_boundaries(lines: DataFrame, layout: PageLayout) -> DataFrame:
    """Return each document's column boundaries as a ``cuts`` array, ordered left to right.

    A document without a header line has no table and produces no row.
    """
    transitions = materialize(_count_word_transitions(lines))
    has_band = (
        "exists(bands, band -> band.x > heading.before AND band.x <= heading.start)"
    )
    # A ``firm`` band with no matching header means a word is missing from the header line.
    is_column = f"band.firm OR exists(headings, heading -> abs(heading.x - band.x) <= {_COLUMN_TOLERANCE})"
    valid_bands_sql = f"if(size(bands) = size(headings), bands, filter(coalesce(bands, array()), band -> {is_column}))"
    bands_match = f"forall(headings, heading -> {has_band})"
    header_edge_sql = (
        "array_min(filter(headings, heading -> heading.start >= band.x).x)"
    )
    band_edges_sql = f"transform(bands, band -> least(band.x, {header_edge_sql}))"
    candidates = _infer_boundaries_from_headers(
        _find_header_words(lines, layout), transitions
    ).join(_infer_boundaries_from_bands(transitions), "file_path", "left")
    candidates = candidates.withColumn("bands", expr(valid_bands_sql))
    return candidates.selectExpr(
        "file_path",
        f"array_distinct(if({bands_match}, {band_edges_sql}, headings.x)) AS cuts",
    )


def _count_word_transitions(lines: DataFrame) -> DataFrame:
    """Count each document's ``words`` by position ``x``, previous word position ``x_before`` and ``run_on`` flag.

    Word widths are unavailable, so character pitch is estimated from the document's most tightly spaced prose.
    ``run_on`` marks a word that continues the current cell: it follows a word with no digits at about that pitch.
    Bucketing positions to whole points bounds the row count per document, regardless of its page count.
    """
    transitions = lines.selectExpr("file_path", _assign_cells_sql(cell="0")).selectExpr(
        "file_path",
        """inline(transform(words, (word, n) -> struct(
               double(floor(word.x)) AS x,
               double(floor(get(words, n - 1).x)) AS x_before,
               if(n > 0 AND words[n - 1].token NOT RLIKE '[0-9]',
                  (word.x - words[n - 1].x) / (length(words[n - 1].token) + 1),
                  NULL) AS pitch)))""",
    )
    # Pre-aggregating by pitch needs only a hash aggregation; computing the percentile directly would sort all words.
    pitch_counts = transitions.groupBy(
        "file_path", expr("round(pitch, 1) AS pitch")
    ).count()
    prose_pitch = broadcast_if_small(
        pitch_counts.groupBy("file_path").agg(
            expr("percentile(pitch, 0.1, count) AS prose_pitch")
        )
    )
    is_continuation = expr(
        f"coalesce(pitch <= {_RUN_ON_PITCH} * prose_pitch, false) AS run_on"
    )
    grouped = join_lookup(transitions, prose_pitch, ["file_path"]).groupBy(
        "file_path", "x", "x_before", is_continuation
    )
    return grouped.agg(expr("count(*) AS words"))


def _infer_boundaries_from_bands(transitions: DataFrame) -> DataFrame:
    """Infer column boundaries from ``bands``, narrow clusters of x positions where a cell starts on most lines.

    Rare positions are ignored so that outliers cannot merge two adjacent columns.
    """
    document_window = "PARTITION BY file_path"
    return (
        transitions.filter("NOT run_on")
        .groupBy("file_path", "x")
        .agg(expr("sum(words) AS starts"))
        .selectExpr(
            "*",
            f"starts >= {_LEAST_POSITION_SUPPORT} * max(starts) OVER ({document_window}) AS common",
        )
        .filter("common")
        .selectExpr(
            "*",
            f"x - lag(x) OVER ({document_window} ORDER BY x) > {_COLUMN_TOLERANCE} AS after_gap",
        )
        .selectExpr(
            "*", f"count_if(after_gap) OVER ({document_window} ORDER BY x) AS band"
        )
        .selectExpr(
            "*",
            f"starts >= {_MIN_EDGE_SUPPORT} * max(starts) OVER ({document_window}, band) AS usual",
        )
        .groupBy("file_path", "band")
        .agg(
            expr(f"min(x) FILTER (WHERE usual) - {_COLUMN_TOLERANCE} / 2 AS x"),
            expr("max(x) FILTER (WHERE usual) - min(x) FILTER (WHERE usual) AS width"),
            expr("sum(starts) AS starts"),
        )
        .selectExpr("*", f"starts / max(starts) OVER ({document_window}) AS support")
        .filter(f"support >= {_LEAST_COLUMN_SUPPORT} AND starts > 1")
        .selectExpr(
            "*",
            f"width <= {_COLUMN_TOLERANCE} AND support >= {_STRONG_EDGE_SUPPORT} AS firm",
        )
        .transform(_collect_inner_edges, "x, firm", "bands")
    )


def _find_header_words(lines: DataFrame, layout: PageLayout) -> DataFrame:
    """Return the ``start`` position of each word in a document's most common header line.

    The header repeats across pages and any copy may be missing a word, so the most frequent variant is used,
    with ties going to the one with the most words. For multi-word headers configured in ``layout``, only the
    first word is kept, since the others do not start a column.
    """
    upc, facings, description = (
        header.split()
        for header in (
            layout.upc_heading,
            layout.facings_heading,
            layout.description_heading,
        )
    )
    required_words = lit(upc + facings).cast("array<string>")
    header_bigrams = lit(
        [
            " ".join(pair)
            for header in (upc, facings, description)
            for pair in pairwise(header)
        ]
    )
    bigram = expr("concat_ws(' ', get(words, n - 1).token, word.token)")
    return (
        _find_header_lines(
            lines,
            size(
                array_except(
                    required_words, expr("transform(words, w -> trim(w.token))")
                )
            )
            == 0,
        )
        .selectExpr(
            "file_path",
            "named",
            f"{READING_ORDER} AS place",
            _assign_cells_sql(cell="0"),
        )
        .groupBy("file_path", "named", col("words.token"))
        .agg(
            expr("min_by(words, place) AS words"),
            expr("count(*) AS copies"),
            expr("min(place) AS place"),
        )
        .groupBy("file_path")
        .agg(expr("max_by(words, struct(named, copies, size(words), -place)) AS words"))
        .selectExpr("*", "posexplode(words) AS (n, word)")
        .filter(~array_contains(header_bigrams.cast("array<string>"), bigram))
        .selectExpr("file_path", "double(floor(word.x)) AS start")
        .distinct()
    )


def _find_header_lines(lines: DataFrame, matches_header: Column) -> DataFrame:
    """Return candidate headers: lines that satisfy ``matches_header``, plus the first table line on each page.

    A table has at least two lines that span the page; titles, footers and captions are shorter.
    Candidates are selected from per-line statistics alone to avoid shuffling the words of the other lines.
    """
    stat_exprs = (
        "size(words) AS count",
        "floor(array_min(words.x)) AS left",
        "floor(array_max(words.x)) AS right",
    )
    line_stats = lines.withColumn("named", matches_header).selectExpr(
        *LINE_KEY, "named", *stat_exprs
    )
    document_stats = line_stats.groupBy("file_path").agg(
        expr("percentile(count, 0.9) AS full_count"),
        expr("percentile(right, 0.9) - percentile(left, 0.1) AS full_width"),
    )
    is_table_line = f"count >= {_TABLE_WORDS} * full_count AND right - left >= {_TABLE_WIDTH} * full_width"
    page_window = "OVER (PARTITION BY file_path, page_no)"
    candidates = materialize(
        join_lookup(line_stats, document_stats, ["file_path"])
        .filter(f"named OR {is_table_line}")
        .selectExpr(
            "*",
            f"row_no = min(row_no) {page_window} AND count(*) {page_window} > 1 AS topmost",
        )
        .filter("named OR topmost")
        .select(*LINE_KEY, "named")
    )
    return sieve(lines, candidates, LINE_KEY).join(candidates, list(LINE_KEY))


def _infer_boundaries_from_headers(
    header_words: DataFrame, transitions: DataFrame
) -> DataFrame:
    """Infer column boundaries from header positions.

    Each entry in ``headings`` has the boundary ``x``, the header's ``start`` and the previous start as ``before``.
    """
    document_window = "PARTITION BY file_path"
    edges = header_words.selectExpr("*", f"start - {_COLUMN_TOLERANCE} / 2 AS edge")
    return (
        join_lookup(transitions, edges, ["file_path"])
        .filter("x >= edge AND (x_before IS NULL OR x_before < edge)")
        .groupBy("file_path", "start", "edge")
        .agg(
            expr("sum(if(run_on, words, 0)) / sum(words) AS crossings"),
            expr(
                "sum(if(run_on AND abs(x - start) > 1, words, 0)) / sum(words) AS not_flush"
            ),
        )
        .filter(
            f"crossings <= {_MAX_CROSSING_RATIO} OR not_flush <= {_MAX_MISALIGNED_RATIO}"
        )
        .selectExpr(
            "file_path",
            "edge AS x",
            "start",
            f"lag(start) OVER ({document_window} ORDER BY start) AS before",
        )
        .transform(_collect_inner_edges, "x, start, before", "headings")
    )


def _collect_inner_edges(columns: DataFrame, fields: str, name: str) -> DataFrame:
    """Collect each document's left column edges into a sorted array, dropping the first, which separates no columns."""
    edges = columns.groupBy("file_path").agg(
        expr(f"sort_array(collect_list(struct({fields}))) AS edges")
    )
    return edges.filter("size(edges) > 1").selectExpr(
        "file_path", f"slice(edges, 2, size(edges)) AS {name}"
    )
