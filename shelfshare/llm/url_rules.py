"""URL filtering rules and an inverted index for looking up the candidate rules for a URL."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

_TOKEN_PATTERN = re.compile("[a-z0-9]+")
# A rule token is only guaranteed to be a complete URL token if it is not adjacent to a wildcard.
_WHOLE_TOKEN_PATTERN = re.compile("(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])")
_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class Rule(NamedTuple):
    """A regex matched from the start of a URL's host, with the tokens every matching URL must contain."""

    verdict: str
    name: str
    expression: str
    tokens: tuple[str, ...]


def site_rule(verdict: str, host: str, path: str = "/") -> Rule:
    """Build a rule that matches URLs on a host or its subdomains whose path starts with ``path``."""
    host = host.translate(_LOWERCASE_TABLE)
    expression = rf"(?:[^/?#]*\.)?{re.escape(host)}(?![^/?#])(?=[^?#]{{{len(path)}}}){re.escape(path)}"
    return _build_rule(verdict, host + path, expression, f"{host} {path}*")


def host_word_rule(verdict: str, word: str) -> Rule:
    """Build a rule that matches any host containing ``word`` as a whole token, e.g. between dots or hyphens."""
    word = word.translate(_LOWERCASE_TABLE)
    return _build_rule(
        verdict, word, rf"[^/?#]*(?<![a-z0-9]){re.escape(word)}(?![a-z0-9])", word
    )


def pattern_rule(verdict: str, pattern: str) -> Rule:
    """Build a case-insensitive rule that matches anywhere after the scheme.

    ``*`` matches any text, and ``^`` matches a non-alphanumeric character or the end of the URL.
    A leading ``^`` also matches the start of the host.
    """
    boundary = r"(?:\A|[^a-z0-9]|\Z)"
    segments = (
        boundary.join(map(re.escape, segment.split("^")))
        for segment in pattern.split("*")
    )
    # Matching the first occurrence of each segment is sufficient, so use atomic groups to avoid backtracking.
    return _build_rule(
        verdict,
        pattern,
        "(?ais)" + "".join(f"(?>.*?{segment})" for segment in segments),
        f"*{pattern}*",
    )


def _build_rule(verdict: str, name: str, expression: str, literals: str) -> Rule:
    if verdict not in ("allow", "block"):
        raise ValueError(f"a rule must allow or block, not {verdict!r}")
    return Rule(
        verdict,
        name,
        expression,
        tuple(_WHOLE_TOKEN_PATTERN.findall(literals.translate(_LOWERCASE_TABLE))),
    )


class RuleIndex:
    """Inverted index that keys each rule by its rarest token, ranked by URL count and then by rule count.

    A rule with no complete token is a candidate for every URL.
    """

    def __init__(self, rules: Sequence[Rule], url_counts: Mapping[str, int]) -> None:
        self._rules = sorted(
            set(rules),
            key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name),
        )
        self._by_token: dict[str, list[int]] = defaultdict(list)
        self._compiled: dict[str, re.Pattern] = {}
        rule_counts = Counter(token for rule in self._rules for token in rule.tokens)
        for rule_id, rule in enumerate(self._rules):
            rarest_token = min(
                rule.tokens,
                key=lambda t: (url_counts.get(t, 0), rule_counts[t]),
                default="",
            )
            self._by_token[rarest_token].append(rule_id)

    def candidates(self, url: str) -> list[Rule]:
        """Return the candidate rules for a schemeless URL, in order of precedence."""
        tokens = {"", *_TOKEN_PATTERN.findall(url.translate(_LOWERCASE_TABLE))}
        return [
            self._rules[rule_id]
            for rule_id in sorted(
                i for token in tokens for i in self._by_token.get(token, ())
            )
        ]

    def best(self, url: str) -> Rule | None:
        """Return the longest matching rule, if any. Ties prefer block rules, then the first by name."""
        for rule in self.candidates(url):
            if rule.expression not in self._compiled:
                self._compiled[rule.expression] = re.compile(rule.expression)
            if self._compiled[rule.expression].match(url):
                return rule
        return None
