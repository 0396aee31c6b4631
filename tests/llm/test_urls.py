"""All URLs in these tests are synthetic."""

from __future__ import annotations

import re
from itertools import product

import pytest
from pyspark.sql.functions import lit

from shelfshare.llm.queries import url_filter
from shelfshare.llm.url_rules import RuleIndex, pattern_rule, site_rule
from shelfshare.llm.urls import BLOCKED_HOST_WORDS, classify_urls
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import sort_rows

SITE_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
SCHEMA = "page_id bigint, url string"


def reference_url_rule_match(page_id, url, site_rules):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (h + p, verdict)
        for verdict, h, p in site_rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return (
        page_id,
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def test_handles_edge_case_urls_duplicate_rows_and_conflicting_columns(spark):
    site_rules = [
        *SITE_RULES,
        ("block", "example.org", "/f"),
        ("block", "é", ""),
        ("block", "com", "/a?b"),
    ]
    hosts = [
        "net",
        ".NET",
        "internet",
        "a.example.net",
        "myexample.net",
        "example.net:80",
        "me@example.com",
        "É",
    ]
    hosts += [
        "a\n.example.com",
        "example.org",
        "example.com.org",
        "net.",
        "a.é",
        "",
        "a." * 50_000 + "net",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/x",
        "/de/\n",
        "/fr/?a#b",
        "?/en/",
        "#/fr/",
        "/x://a.net/",
        "/a?b",
        "\n/",
    ]
    urls = [
        None,
        "",
        "a.net/",
        *("".join(parts) for parts in product(["http://", "://"], hosts, paths)),
    ]
    rows = [*enumerate(urls), (4, urls[4]), (None, urls[4])]
    pages_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: lit(7) for name in ("host", "token", "result")}
    )
    classified_df = classify_urls(
        pages_df, [site_rule(*rule_args) for rule_args in site_rules]
    )
    expected = sort_rows(
        (*reference_url_rule_match(*row, site_rules), 7, 7) for row in rows
    )
    assert (
        collect_sorted_rows(
            classified_df,
            "page_id",
            "host",
            "path",
            "rule",
            "verdict",
            "token",
            "result",
        )
        == expected
    )


def test_url_filter_matches_reference_on_crawl(spark, medium_chain):
    rows = collect_sorted_rows(
        spark.read.parquet(f"{medium_chain}/pages.parquet"), "page_id", "url"
    )
    expected = []
    for page_id, host, path, rule, verdict in (
        reference_url_rule_match(*row, SITE_RULES) for row in rows
    ):
        blocked_words = [
            word
            for word in re.split("[.-]", host)
            if word in BLOCKED_HOST_WORDS and not rule
        ]
        expected.append(
            (
                page_id,
                host,
                path,
                rule,
                *(("block", *blocked_words) if blocked_words else (verdict, None)),
            )
        )
    assert collect_sorted_rows(url_filter(spark, medium_chain)) == expected


def test_patterns_apply_only_when_no_site_rule_matches(spark):
    pages_df = spark.createDataFrame(
        list(enumerate(["x://a.org/fr/cart", "x://a.org/cart", "x://a.org/carts"])),
        SCHEMA,
    )
    assert collect_sorted_rows(
        classify_urls(pages_df, [site_rule(*SITE_RULES[3])]),
        "page_id",
        "rule",
        "pattern",
        "verdict",
    ) == [
        (0, "org/fr/", None, "allow"),
        (1, None, "/cart^", "block"),
        (2, None, None, "allow"),
    ]


def test_handles_empty_input_and_empty_rules(spark):
    assert classify_urls(
        spark.createDataFrame([], SCHEMA), [site_rule(*SITE_RULES[0])]
    ).isEmpty()
    assert collect_sorted_rows(
        classify_urls(spark.createDataFrame([(1, "x://ads.net/")], SCHEMA), [], []),
        "verdict",
    ) == [("allow",)]


@pytest.mark.parametrize(
    ("pattern", "fitting", "other"),
    [
        ("^ads^", "ads.example.com", "example.com/roads/"),
        ("track", "example.com/SoundTracks", "example.com/trac/k"),
        ("/img/*.gif^", "example.com/img/a/b.gifv.gif?1", "example.com/a.gif/img/"),
        ("a*a*a*a*b", "aaaab", "a" * 100_000),
    ],
    ids=range(4),
)
def test_pattern_syntax(pattern, fitting, other):
    index = RuleIndex([pattern_rule("block", pattern)], {})
    assert index.best(fitting) and not index.best(other)


def test_index_selects_candidates_by_url_token_and_block_wins_ties():
    rules = [
        site_rule(verdict, f"site{n}.example.com")
        for n in range(2000)
        for verdict in ("allow", "block")
    ]
    index = RuleIndex(
        [*rules, site_rule("block", "com", "/rare/")],
        {"example": 900, "com": 1000, "rare": 1},
    )
    assert [rule.name for rule in index.candidates("www.site7.example.com/")] == [
        "site7.example.com/"
    ] * 2
    assert index.best("www.site7.example.com/").verdict == "block"
