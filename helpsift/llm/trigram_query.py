"""Derive the trigrams that a text must contain to match a regular expression.

Patterns are parsed with Python's regex parser. Subexpressions that match only a few exact strings are expanded;
anything else ends the current string and adds no constraint, so false positives can occur but false negatives cannot.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax
from typing import Any, NamedTuple

MAX_EXACT_STRINGS = 16

# Nested character classes, class intersections and Unicode case folding behave differently in Java and Python.
_INCOMPATIBLE_SYNTAX = re.compile(r"\[[^\]]*\[|&&|\(\?[a-z]*u")


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR of lowercase trigrams and subqueries. A query with no parts matches every text."""

    needs_all: bool
    parts: tuple[str | TrigramQuery, ...]

    def trigrams(self) -> set[str]:
        """Return every trigram that the query references."""
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )

    def evaluate[Truth](self, predicate: Callable[[str], Truth]) -> Truth | bool:
        """Evaluate the query using ``predicate``, which maps a trigram to a bool or a Boolean column."""
        values = (
            predicate(part) if isinstance(part, str) else part.evaluate(predicate)
            for part in self.parts
        )
        return (
            reduce(operator.and_ if self.needs_all else operator.or_, values)
            if self.parts
            else True
        )


MATCH_ALL = TrigramQuery(True, ())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every matching text satisfies once lowercased; ``MATCH_ALL`` if no trigram is required."""
    if _INCOMPATIBLE_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _analyze_sequence(syntax.parse(pattern)).query
    except re.error:
        return MATCH_ALL


class _RegexInfo(NamedTuple):
    """Analysis of a subexpression: the exact strings it matches (None if unknown or too many) and its query."""

    spellings: frozenset[str] | None
    query: TrigramQuery = MATCH_ALL


_EMPTY_STRING_SET = frozenset({""})


def _analyze_sequence(nodes: Iterable[tuple[Any, Any]]) -> _RegexInfo:
    clauses, exact_strings, is_exact = [], _EMPTY_STRING_SET, True
    for node_strings, query in (_analyze_node(*node) for node in nodes):
        if node_strings and len(exact_strings) * len(node_strings) <= MAX_EXACT_STRINGS:
            exact_strings = frozenset(
                left + right for left in exact_strings for right in node_strings
            )
        else:
            clauses += [_exact_strings_query(exact_strings), query]
            exact_strings, is_exact = node_strings or _EMPTY_STRING_SET, False
    return _RegexInfo(
        exact_strings if is_exact else None,
        _all_of([*clauses, _exact_strings_query(exact_strings)]),
    )


def _analyze_node(opcode: Any, arg: Any) -> _RegexInfo:
    match opcode:
        case syntax.LITERAL if 32 <= arg < 127:
            return _RegexInfo(frozenset(chr(arg).lower()))
        case syntax.RANGE if arg[1] - arg[0] < MAX_EXACT_STRINGS:
            return _analyze_alternation(
                [
                    _analyze_node(syntax.LITERAL, code)
                    for code in range(arg[0], arg[1] + 1)
                ]
            )
        case syntax.IN:
            return _analyze_alternation([_analyze_node(*member) for member in arg])
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in arg[1]]
            )
        case syntax.SUBPATTERN:
            return _analyze_sequence(arg[-1])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, body = arg
            if min_count:
                return _RegexInfo(
                    None, _analyze_sequence(list(body) * min(min_count, 3)).query
                )
            return (
                _analyze_alternation(
                    [_RegexInfo(_EMPTY_STRING_SET), _analyze_sequence(body)]
                )
                if max_count == 1
                else _RegexInfo(None)
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return _RegexInfo(_EMPTY_STRING_SET)
    return _RegexInfo(None)


def _analyze_alternation(branches: list[_RegexInfo]) -> _RegexInfo:
    exact_strings = frozenset().union(*(branch.spellings or () for branch in branches))
    is_exact = (
        all(branch.spellings for branch in branches)
        and len(exact_strings) <= MAX_EXACT_STRINGS
    )
    return _RegexInfo(
        exact_strings if is_exact else None,
        _any_of([branch.query for branch in branches]),
    )


def _exact_strings_query(exact_strings: frozenset[str]) -> TrigramQuery:
    return _any_of(
        [
            _all_of([text[i : i + 3] for i in range(len(text) - 2)])
            for text in sorted(exact_strings)
        ]
    )


def _all_of(parts: list[str] | list[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True, tuple(part for part in dict.fromkeys(parts) if part != MATCH_ALL)
    )


def _any_of(parts: list[TrigramQuery]) -> TrigramQuery:
    return (
        MATCH_ALL
        if MATCH_ALL in parts
        else TrigramQuery(False, tuple(dict.fromkeys(parts)))
    )
