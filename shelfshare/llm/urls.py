"""URL-based filtering of the pages in a corpus."""

from __future__ import annotations

import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    translate,
)
from pyspark.sql.pandas.types import from_arrow_type

from shelfshare.llm.frames import make_text_udf, with_struct_fields
from shelfshare.llm.url_rules import Rule, RuleIndex, host_word_rule, pattern_rule
from shelfshare.operators.joins import broadcast_if_small

# URLs that rarely lead to prose: advertising, gambling and adult sites; account, checkout and search pages.
BLOCKED_HOST_WORDS = (
    "ads",
    "adserver",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)
BLOCKED_URL_PARTS = (
    "/login^",
    "/signup^",
    "/wp-admin/",
    "/cart^",
    "/checkout^",
    "/search?*q=",
    "^sessionid=",
)
BLOCKED_PATTERNS = (
    *(host_word_rule("block", word) for word in BLOCKED_HOST_WORDS),
    *(pattern_rule("block", part) for part in BLOCKED_URL_PARTS),
)
VERDICT_TYPE = pa.struct(
    {"rule": pa.string(), "pattern": pa.string(), "verdict": pa.string()}
)


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[Rule],
    patterns: Sequence[Rule] = BLOCKED_PATTERNS,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, and a ``verdict`` of allow or block.

    The longest match in ``rules`` sets the verdict and is recorded in ``rule``. If none matches, the longest
    match in ``patterns`` is used and recorded in ``pattern``. Unmatched pages are allowed.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, is ASCII-lowercased and keeps any
    port. The path extends from there to ``?`` or ``#``. Both are empty if the URL is null or has no
    ``://``. Each row is classified independently, and its other columns pass through.

    The pages are not shuffled. The rules are sent to every task, and their size is independent of the pages.
    """
    host = _ascii_lower(_extract_after_scheme("([^/?#]*)"))
    schemeless_url = concat(host, _extract_after_scheme("[^/?#]*(.*)"))
    url_counts = _count_urls_per_token(
        pages_df,
        schemeless_url,
        {token for rule in [*rules, *patterns] for token in rule.tokens},
    )
    rule_index = RuleIndex(rules, url_counts)
    pattern_index = RuleIndex(patterns, url_counts)

    def classify_url(url: str) -> tuple[str | None, str | None, str]:
        if rule := rule_index.best(url):
            return rule.name, None, rule.verdict
        if pattern := pattern_index.best(url):
            return None, pattern.name, pattern.verdict
        return None, None, "allow"

    def classify_batch(urls: list[bytes]) -> pa.Array:
        return pa.array(
            [classify_url(url.decode(errors="replace")) for url in urls], VERDICT_TYPE
        )

    pages_df = pages_df.withColumns(
        {"host": host, "path": _extract_after_scheme("[^/?#]*([^?#]*)")}
    )
    return with_struct_fields(
        pages_df,
        make_text_udf(classify_batch, from_arrow_type(VERDICT_TYPE))(schemeless_url),
    )


def _extract_after_scheme(regex: str) -> Column:
    return coalesce(regexp_extract("url", f"(?s)://{regex}", 1), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _count_urls_per_token(
    pages_df: DataFrame, url: Column, tokens: set[str]
) -> dict[str, int]:
    """Count the URLs that contain each rule token."""
    rule_tokens_df = pages_df.sparkSession.createDataFrame(
        pa.table({"token": pa.array(tokens, pa.string())})
    )
    url_tokens = array_distinct(
        regexp_extract_all(_ascii_lower(url), lit("[a-z0-9]+"), 0)
    )
    occurrences_df = pages_df.select(explode(url_tokens).alias("token")).join(
        broadcast_if_small(rule_tokens_df), "token", "left_semi"
    )
    return dict(occurrences_df.groupBy("token").count().collect())
