"""Extraction of the trigrams that a text must contain to match a regular expression (Cox, 2012).

A query is in disjunctive normal form: a set of alternatives, each a set of lowercase trigrams. A text can match only
if it contains every trigram of some alternative. Unsupported syntax makes the query less selective but never causes
false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from re import _parser as regex_parser

TrigramQuery = frozenset[frozenset[str]]

MATCH_ALL: TrigramQuery = frozenset({frozenset()})

_MAX_ALTERNATIVES = 64
_MAX_CHAR_CLASS_SIZE = 8

# Spark and Python regexes interpret nested character classes, class intersections and \v differently.
_DIALECT_SPECIFIC_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*(?:\[|&&)|\\v")


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Return the trigram query for a regex pattern, or ``MATCH_ALL`` if it has no required trigrams."""
    if _DIALECT_SPECIFIC_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyze_sequence(regex_parser.parse(pattern)))
    except re.error:
        return MATCH_ALL


def _analyze_sequence(nodes: Iterable) -> list[str] | TrigramQuery:
    """Return the exact strings that the concatenated nodes match if there are few enough, otherwise a query."""
    query, strings, is_exact = MATCH_ALL, [""], True
    for opcode, operand in nodes:
        part = _analyze_node(opcode.name, operand)
        if isinstance(part, list) and len(strings) * len(part) <= _MAX_ALTERNATIVES:
            strings = sorted({prefix + suffix for prefix in strings for suffix in part})
            continue
        query = _and_queries(query, _as_query(strings))
        is_exact = False
        query, strings = (
            (query, part)
            if isinstance(part, list)
            else (_and_queries(query, part), [""])
        )
    return strings if is_exact else _and_queries(query, _as_query(strings))


def _analyze_node(opcode: str, operand) -> list[str] | TrigramQuery:
    match opcode:
        case "LITERAL" if operand < 128:
            return [chr(operand).lower()]
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return [""]
        case "SUBPATTERN":
            return _analyze_sequence(operand[-1])
        case "BRANCH":
            return _or_queries([_analyze_sequence(branch) for branch in operand[1]])
        case "IN" if len(operand) <= _MAX_CHAR_CLASS_SIZE:
            return _or_queries(
                [
                    _analyze_node(item_opcode.name, value)
                    for item_opcode, value in operand
                ]
            )
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_count, max_count, body = operand
            if max_count <= 3:
                return _or_queries(
                    [
                        _analyze_sequence(list(body) * count)
                        for count in range(min_count, max_count + 1)
                    ]
                )
            return _as_query(_analyze_sequence(list(body) * min(min_count, 3)))
    return MATCH_ALL


def _or_queries(parts: list[list[str] | TrigramQuery]) -> list[str] | TrigramQuery:
    if all(isinstance(part, list) for part in parts):
        return sorted({string for part in parts for string in part})
    return _simplify_query(
        alternative for part in parts for alternative in _as_query(part)
    )


def _and_queries(left: TrigramQuery, right: TrigramQuery) -> TrigramQuery:
    if len(left) * len(right) > max(_MAX_ALTERNATIVES, len(left), len(right)):
        return max(left, right, key=lambda query: min(map(len, query)))
    return _simplify_query(
        left_trigrams | right_trigrams
        for left_trigrams in left
        for right_trigrams in right
    )


def _as_query(part: list[str] | TrigramQuery) -> TrigramQuery:
    if not isinstance(part, list):
        return part
    return _simplify_query(
        frozenset(string[i : i + 3] for i in range(len(string) - 2)) for string in part
    )


def _simplify_query(alternatives: Iterable[frozenset[str]]) -> TrigramQuery:
    """Deduplicate the alternatives and drop any that is a strict superset of another."""
    distinct = set(alternatives)
    return frozenset(
        candidate
        for candidate in distinct
        if not any(other < candidate for other in distinct)
    )
