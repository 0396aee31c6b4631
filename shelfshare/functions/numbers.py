"""Numeric parsing, cleaning and rounding. Non-numeric text parses to null instead of raising an error."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    cos,
    count,
    lit,
    regexp_extract,
    rint,
    sin,
    sqrt,
    when,
    zip_with,
)

from shelfshare.config import WIDTH_PATTERN


def is_finite(value: Column) -> Column:
    """Return false for NaN and both infinities. Spark orders NaN above infinity, so one comparison is enough."""
    return F.abs(value) < math.inf


def finite(value: Column) -> Column:
    """Replace NaN and infinity with null, since they would otherwise pass every threshold."""
    return when(is_finite(value), value)


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal such as ``-12.5`` as a double. ``$1,204.50`` and ``1e3`` return null."""
    return when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def parse_identifier(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint. The length limit prevents overflow."""
    return when(text.rlike(r"^[0-9]{1,18}\z"), text.try_cast("bigint"))


def parse_width(text: Column, pattern: str = WIDTH_PATTERN) -> Column:
    """Parse a width in inches from free text, using the first match of ``pattern`` if it is numeric.

    ``W 2.75 in`` returns 2.75 and ``105`` returns 105, while ``3 in`` and ``3/4`` return null.
    """
    return parse_decimal(regexp_extract(text, pattern, 0))


def deterministic_sum(value: Column) -> Column:
    """Return an aggregate sum that is bit-for-bit identical regardless of row order.

    Each value is split into an integer part and two 31-bit fractional parts, which are summed without
    rounding error as long as the magnitudes total less than 9e15. A single value is returned unchanged.
    """
    scale = 2.0**31
    fraction = (value - rint(value)) * scale
    high, low = (
        F.sum(rint(part).cast("bigint"))
        for part in (fraction, (fraction - rint(fraction)) * scale)
    )
    return when(count(value) == 1, F.sum(value)).otherwise(
        F.sum(rint(value)) + (high + low / scale) / scale
    )


def to_hundredths(value: Column) -> Column:
    """Round half to even at two decimal places by scaling. Adding zero normalizes negative zero."""
    return rint(value * 100) / 100 + 0.0


def polar_to_cartesian(radius: Column, theta: Column) -> tuple[Column, Column]:
    """Convert polar coordinates to x and y, rounded to two decimal places."""
    return to_hundredths(radius * cos(theta)), to_hundredths(radius * sin(theta))


def euclidean_distance(point: Column, other: Column) -> Column:
    """Return the Euclidean distance between two coordinate arrays."""
    squared_diffs = zip_with(point, other, lambda a, b: (a - b) * (a - b))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
