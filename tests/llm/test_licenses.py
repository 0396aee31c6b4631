"""All license notices and SPDX tags here are synthetic test data; none applies to this file."""

from __future__ import annotations

import random
import re

import pytest

from shelfshare.llm.license_expressions import to_postfix
from shelfshare.llm.licenses import BASE_PHRASES, LicenseScanner, scan_licenses
from shelfshare.llm.queries import license_scan
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import create_documents_df, sort_rows, edge_case_documents

BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")


def reference_license_matches(doc_id, body):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (body or "").encode().lower().decode()
    )
    phrases = [(phrase.split(), label) for phrase, label in BASE_PHRASES.items()]
    matches = [
        (pos, label)
        for pos in range(len(words))
        for p, label in phrases
        if words[pos : pos + len(p)] == p
    ]
    first, last = (matches[0][0], matches[-1][0]) if matches else (None, None)
    return (
        doc_id,
        len(words),
        len(matches),
        first,
        last,
        sorted({label for _, label in matches}),
    )


def test_base_phrases_match_reference_on_edge_cases_and_random_texts(spark):
    fragments = [
        "cc",
        "CC",
        "by",
        "bye",
        "écc",
        "general public",
        "License",
        "all",
        "rights_reserved",
        "4",
        "\u00a0",
    ]
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choice(fragments) + rng.choice(" -\n.") for _ in range(80))
        for _ in range(100)
    ]
    rows = edge_case_documents() + list(
        enumerate([*random_texts, "cc by", "cc by " * 20_000], 200)
    )
    assert collect_sorted_rows(
        scan_licenses(create_documents_df(spark, rows)), *BASE_COLUMNS
    ) == sort_rows(reference_license_matches(*row) for row in rows)


def test_license_scan_query_matches_reference(spark, medium_chain):
    rows = collect_sorted_rows(
        spark.read.parquet(f"{medium_chain}/documents.parquet"), "doc_id", "text"
    )
    expected = [reference_license_matches(*row) for row in rows]
    result_df = license_scan(spark, medium_chain)
    assert collect_sorted_rows(result_df, *BASE_COLUMNS) == [
        (*row[:-1], ",".join(row[-1])) for row in expected
    ]
    assert {("cc-by,cc-by-nc", 0.9), ("mit", 0.2), ("", 0.0)} <= set(
        collect_sorted_rows(result_df, "labels", "score")
    )


@pytest.mark.parametrize(
    ("expression", "postfix"),
    [
        ("a or b and c with d", "a b c d with and or"),
        ("( a or b ) and c", "a b or c and"),
        ("a and b and c", "a b and c and"),
        ("a or b ) then prose", "a b or"),
        ("( " * 5000 + "a" + " )" * 5000, "a"),
        ("( a or b", None),
        ("a and", None),
        ("", None),
    ],
    ids=range(8),
)
def test_shunting_yard(expression, postfix):
    assert to_postfix(expression.split()) == (postfix and postfix.split())


@pytest.mark.parametrize(
    ("statement", "labels", "score"),
    [
        ("{tag}: MIT OR GPL-3.0-or-later */", ["gpl", "mit"], 0.2),
        (
            "é {tag}: (Apache-2.0 OR MIT) AND AGPL-3.0\nor BSD-2-Clause",
            ["agpl", "apache", "mit"],
            0.8,
        ),
        ("{tag}: GPL-2.0+ WITH Classpath-exception-2.0", ["gpl"], 0.5),
        (
            "{tag}: CC-BY-NC-SA-4.0\n{tag}: CC0-1.0",
            ["cc-by", "cc-by-nc", "public-domain"],
            0.9,
        ),
        ("{tag}: MIT OR CC-BY-NC-4.0", ["cc-by", "cc-by-nc", "mit"], 0.2),
        ("{tag}: LicenseRef-Own OR Mitten", ["unknown"], 1.0),
        ("{tag}: (MIT", ["unknown"], 1.0),
        (
            "Under the Apache License, Version 2.0 or the GNU General Public License.",
            ["apache", "gpl"],
            0.2,
        ),
        ("Code: MIT License. Photos: all rights reserved.", ["mit", "reserved"], 1.0),
        ("GNU Lesser General Public License", ["gpl", "lgpl"], 0.5),
        ("Submit license renewals here.", [], 0.0),
    ],
)
def test_labels_and_scores_license_statements(statement, labels, score):
    text = statement.format(tag="SPDX-License-Identifier")
    assert LicenseScanner(BASE_PHRASES).scan(text.encode())[-2:] == (labels, score)
