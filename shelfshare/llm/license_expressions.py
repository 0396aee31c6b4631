"""Licence families and evaluation of licence expressions with AND, OR, WITH and parentheses."""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """A group of similar licences: their restriction score, SPDX identifier prefixes and notice phrases."""

    restriction: float
    identifiers: tuple[str, ...]
    phrases: tuple[str, ...]


# Common licence families by label, with their SPDX identifier prefixes and notice phrases.
LICENSE_FAMILIES = {
    "public-domain": LicenseFamily(
        0.1, ("cc0", "unlicense", "pddl"), ("public domain", "cc0", "the unlicense")
    ),
    "mit": LicenseFamily(
        0.2,
        ("mit",),
        ("mit license", "mit licence", "permission is hereby granted free of charge"),
    ),
    "bsd": LicenseFamily(
        0.2,
        ("bsd", "0bsd"),
        ("bsd license", "redistribution and use in source and binary forms"),
    ),
    "isc": LicenseFamily(0.2, ("isc",), ("isc license",)),
    "apache": LicenseFamily(0.2, ("apache",), ("apache license", "apache licence")),
    "cc-by": LicenseFamily(0.3, ("cc-by",), ("cc by", "creative commons attribution")),
    "mpl": LicenseFamily(0.5, ("mpl",), ("mozilla public license",)),
    "epl": LicenseFamily(0.5, ("epl",), ("eclipse public license",)),
    "lgpl": LicenseFamily(
        0.5,
        ("lgpl",),
        ("lesser general public license", "library general public license"),
    ),
    "cc-by-sa": LicenseFamily(
        0.6, ("cc-by-sa",), ("cc by sa", "creative commons attribution sharealike")
    ),
    "gpl": LicenseFamily(
        0.7, ("gpl",), ("general public license", "general public licence", "gnu gpl")
    ),
    "agpl": LicenseFamily(0.8, ("agpl",), ("affero general public license",)),
    "cc-by-nd": LicenseFamily(
        0.9, ("cc-by-nd",), ("cc by nd", "creative commons attribution noderivatives")
    ),
    "cc-by-nc": LicenseFamily(
        0.9, ("cc-by-nc",), ("cc by nc", "creative commons attribution noncommercial")
    ),
    "reserved": LicenseFamily(1.0, (), ("all rights reserved",)),
    "unknown": LicenseFamily(1.0, (), ()),
}
# A WITH exception grants extra permissions, so strong copyleft with an exception is scored as weak copyleft.
COPYLEFT = frozenset({"gpl", "agpl"})
WITH_EXCEPTION_RESTRICTION = LICENSE_FAMILIES["lgpl"].restriction
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

_STEM_TO_LABEL = {
    stem: label
    for label, family in LICENSE_FAMILIES.items()
    for stem in family.identifiers
}
_STEM_PATTERN = re.compile(
    f"({'|'.join(sorted(_STEM_TO_LABEL, key=len, reverse=True))})(?![a-z0-9])"
)


class LicenseTerms(NamedTuple):
    """The licence families in an expression and the restriction score of its most permissive option."""

    labels: set[str]
    restriction: float


def get_family_label(identifier: str) -> str:
    """Return the family label for a lower-case SPDX identifier. A family label is returned unchanged."""
    if identifier in LICENSE_FAMILIES:
        return identifier
    stem_match = _STEM_PATTERN.match(identifier)
    return _STEM_TO_LABEL[stem_match[1]] if stem_match else "unknown"


def to_postfix(tokens: Iterable[str]) -> list[str] | None:
    """Convert to postfix with the shunting-yard algorithm; return None if an operand or ``)`` is missing.

    Parsing stops at the first token that cannot continue the expression, so trailing prose is allowed.
    """
    output = []
    operators = []
    paren_depth = 0
    expects_operand = True
    for token in tokens:
        if expects_operand and token == "(":
            operators.append(token)
            paren_depth += 1
        elif expects_operand and token != ")" and token not in PRECEDENCE:
            output.append(token)
            expects_operand = False
        elif not expects_operand and token in PRECEDENCE:
            while operators and PRECEDENCE.get(operators[-1], 0) >= PRECEDENCE[token]:
                output.append(operators.pop())
            operators.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and paren_depth:
            while (operator := operators.pop()) != "(":
                output.append(operator)
            paren_depth -= 1
        else:
            break
    return None if expects_operand or paren_depth else output + operators[::-1]


def evaluate(tokens: Iterable[str]) -> LicenseTerms:
    """Evaluate an expression: OR takes the lower restriction, AND the higher. Unparseable input is ``unknown``."""
    stack: list[LicenseTerms] = []
    for token in to_postfix(tokens) or ["unknown"]:
        if token not in PRECEDENCE:
            stack.append(
                LicenseTerms(
                    {label := get_family_label(token)},
                    LICENSE_FAMILIES[label].restriction,
                )
            )
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            stack.append(
                LicenseTerms(left.labels, WITH_EXCEPTION_RESTRICTION)
                if left.labels <= COPYLEFT
                else left
            )
        else:
            combine = min if token == "or" else max
            stack.append(
                LicenseTerms(
                    left.labels | right.labels,
                    combine(left.restriction, right.restriction),
                )
            )
    return stack[0]
