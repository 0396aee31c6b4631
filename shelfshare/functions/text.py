"""String expressions for brand keys, file names and other text."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collate,
    concat,
    concat_ws,
    from_json,
    instr,
    lit,
    lower,
    nullif,
    nullifzero,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    substring,
    substring_index,
    trim,
    upper,
    when,
    xxhash64,
)

from shelfshare.config import BRAND_ALIASES
from shelfshare.functions.numbers import parse_identifier


def brand_key(text: Column, aliases: Mapping[str, str] = BRAND_ALIASES) -> Column:
    """Normalize a brand name to its canonical key, or null for blank text.

    Removes spaces and converts to upper case, preserving accents. ``aliases`` is then applied to whole keys.
    """
    # Keys never contain spaces, so padding with spaces ensures that an alias only matches the whole key.
    key = concat(lit(" "), upper(replace(text, lit(" "))), lit(" "))
    for alias, name in aliases.items():
        key = replace(key, lit(f" {alias} "), lit(name))
    return when(trim(text) != "", trim(key))


def product_brand(product: Column) -> Column:
    """Extract the raw brand, the second segment of ``<category> - <brand>``, or null if there is no separator."""
    separator = " - "
    remainder = substr(product, instr(product, separator) + len(separator))
    return when(product.contains(separator), substring_index(remainder, separator, 1))


def label_brand(label: Column) -> Column:
    """Extract the brand from a label: the first one or two words made up of at least two uppercase letters A-Z."""
    words = regexp_extract_all(label, lit(r"[\p{L}\p{N}_]+"), lit(0))
    uppercase_words = F.filter(words, lambda word: word.rlike(r"^[A-Z]{2,}\z"))
    return nullif(array_join(F.slice(uppercase_words, 1, 2), " "), lit(""))


def is_pdf(path: Column) -> Column:
    """Check whether a path ends in ``.pdf``, ignoring case."""
    return path.rlike(r"(?i)\.pdf\z")


def planogram_key(path: Column) -> Column:
    """Extract the key from a file name such as ``spreads-4ft-101.pdf``. Supports POSIX and Windows paths."""
    return parse_identifier(regexp_extract(path, r"(?i)(?:^|[-/\\])([0-9]+)\.pdf\z", 1))


def equals_ignore_case_and_accents(text: Column, target: str) -> Column:
    """Test for equality ignoring case and accents, as common database collations do."""
    return collate(text, "UNICODE_CI_AI") == lit(target)


def find_header_index(cells: Column, header: str) -> Column:
    """Return the zero-based index of the first cell that exactly matches ``header``, or null if none does."""
    return nullifzero(array_position(cells, header)).cast("int") - 1


def safe_folder_name(text: Column) -> Column:
    """Build a filesystem-safe name from a sanitized prefix of the text and a hash to avoid collisions."""
    slug = substring(regexp_replace(text, "[^A-Za-z0-9]+", "-"), 1, 80)
    return concat_ws("-", slug, lower(F.hex(xxhash64(text))))


def text_array(values: Iterable[str]) -> Column:
    """Build a constant string array that keeps its type even when empty."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def column_named(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
