from __future__ import annotations

from math import copysign, inf, nan

import pytest
from pyspark.sql.functions import col, explode, lit

from shelfshare.functions import numbers, text

CASES = [
    (numbers.finite, {1.5: 1.5, -2.0: -2.0, nan: None, inf: None, -inf: None}),
    (
        numbers.to_hundredths,
        {0.125: 0.12, 0.375: 0.38, 0.545: 0.55, 1.015: 1.01, -0.001: 0.0},
    ),
    (
        numbers.parse_decimal,
        {
            "-12.5": -12.5,
            "7": 7.0,
            "$1,204.50": None,
            "1e3": None,
            "1.": None,
            "1\n": None,
        },
    ),
    (
        numbers.parse_identifier,
        {"007": 7, "9" * 18: int("9" * 18), "9" * 19: None, "-1": None, "٣": None},
    ),
    (
        numbers.parse_width,
        {
            "W 2.75 in": 2.75,
            "105": 105.0,
            "3 in": None,
            "12": None,
            "3/4": None,
            "2x6 pack 4.5 in": None,
            "1e5": None,
        },
    ),
    (
        text.brand_key,
        {
            " old  Fennick": "OLDFENNICK",
            "p v l": "PRIVATELABEL",
            "PVL2": "PVL2",
            "déluvo": "DÉLUVO",
            " ": None,
        },
    ),
    (
        lambda name: text.brand_key(name, {"A": "B", "B": "C"}),
        {"a": "B", "b": "C", "ab": "AB", "pvl": "PVL"},
    ),
    (
        text.product_brand,
        {
            "Spreads - Yar-Belle": "Yar-Belle",
            "a - b - c": "b",
            "a - - b": "- b",
            "a - ": "",
            "a-b": None,
        },
    ),
    (
        text.label_brand,
        {
            "OLD FENNICK Creamy XL": "OLD FENNICK",
            "ZORVI Dip XL": "ZORVI XL",
            "A BC": "BC",
            "DÉLUVO Dip 2PK": None,
        },
    ),
    (
        text.planogram_key,
        {
            "C:\\a-1\\b-4ft-101.pdf": 101,
            "/v1.2/0102.PDF": 102,
            "3.pdf": 3,
            "/a-1/b2.pdf": None,
            "a-1.pdf.bak": None,
        },
    ),
    (
        lambda name: text.equals_ignore_case_and_accents(name, "deluvo"),
        {"Déluvo": True, "DE\u0301LUVO": True, "deluvo ": False, "de luvo": False},
    ),
]


@pytest.mark.parametrize("function, expected", CASES)
def test_function_returns_expected_values_and_propagates_null(
    spark, function, expected
):
    values = explode(lit([*expected, None]))
    actual = (
        spark.range(1)
        .select(values.alias("value"))
        .select(function(col("value")))
        .collect()
    )
    assert [row[0] for row in actual] == [*expected.values(), None]


def test_rounding_never_returns_negative_zero(spark):
    assert (
        copysign(
            1, spark.range(1).select(numbers.to_hundredths(lit(-0.001))).first()[0]
        )
        == 1
    )


def test_folder_names_are_sanitized_and_unique(spark):
    names = ["a/b", "a b", "A b", "", "..", "é" * 500]
    folder_names = (
        spark.range(1)
        .select(*(text.safe_folder_name(lit(name)) for name in names))
        .first()
    )
    assert len({name.lower() for name in folder_names}) == len(names)
    assert all(
        name.replace("-", "").isalnum() and name.isascii() and len(name) < 100
        for name in folder_names
    )
