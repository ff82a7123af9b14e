"""Build trigram queries that prefilter texts for regular expression matching (based on Cox, 2012).

A trigram is three UTF-8 bytes with A-Z lowercased, so one index serves both case-sensitive and case-insensitive rules.
A query can return false positives, but never false negatives.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as syntax
from re import _parser

# Maximum number of literal strings that a subpattern may expand to.
MAX_EXPANSIONS = 16

# Largest character class to expand. Larger ones, such as digits, would produce long queries with poor selectivity.
MAX_CHAR_CLASS_SIZE = 6


@dataclass(frozen=True)
class AllOf:
    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset["Query"]


Query = bytes | AllOf | AnyOf

# Query for a pattern with no required trigrams: every text is a candidate.
MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a Boolean query satisfied by every text that contains a match for the pattern under ``re.ASCII``."""
    return _build_sequence_query(_parser.parse(pattern, re.ASCII))


def extract_trigrams(query: Query) -> set[bytes]:
    return (
        {query}
        if isinstance(query, bytes)
        else {trigram for part in query.parts for trigram in extract_trigrams(part)}
    )


def _build_sequence_query(items: Iterable[tuple]) -> Query:
    """Require every item to match. Small adjacent expansions are concatenated to capture trigrams that span them."""
    clauses, prefixes = [], {b""}
    for item in items:
        expansions = _expand_item(item)
        if concatenated := _concat_expansions(prefixes, expansions):
            prefixes = concatenated
        else:
            clauses += [
                _build_contains_query(prefixes),
                MATCH_ALL if expansions else _build_item_query(*item),
            ]
            prefixes = expansions or {b""}
    return _all_of([*clauses, _build_contains_query(prefixes)])


def _build_item_query(opcode: int, args) -> Query:
    """Build the query for a single item that has too many expansions to enumerate."""
    if opcode == syntax.BRANCH:
        return _any_of(map(_build_sequence_query, args[1]))
    if opcode == syntax.SUBPATTERN and not args[1] & re.UNICODE:
        return _build_sequence_query(args[3])
    if (
        opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
        and args[0]
    ):
        return _build_sequence_query(list(args[2]) * min(args[0], 3))
    return MATCH_ALL


def _expand_item(item: tuple) -> set[bytes] | None:
    """Return all lowercased strings that the item can match, or None if there are too many."""
    opcode, args = item
    if opcode == syntax.LITERAL:
        return {chr(args).encode().lower()}
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {b""}
    if opcode == syntax.RANGE and args[1] - args[0] < MAX_CHAR_CLASS_SIZE:
        return {
            chr(code_point).encode().lower()
            for code_point in range(args[0], args[1] + 1)
        }
    if opcode == syntax.IN:
        return _union_expansions(map(_expand_item, args), MAX_CHAR_CLASS_SIZE)
    if opcode == syntax.BRANCH:
        return _union_expansions(map(_expand_sequence, args[1]), MAX_EXPANSIONS)
    if opcode == syntax.SUBPATTERN and not args[1] & re.UNICODE:
        return _expand_sequence(args[3])
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT) and args[1] <= MAX_EXPANSIONS:
        min_count, max_count, body = args
        return _union_expansions(
            (_expand_sequence(list(body) * n) for n in range(min_count, max_count + 1)),
            MAX_EXPANSIONS,
        )
    return None


def _expand_sequence(items: Iterable[tuple]) -> set[bytes] | None:
    expansions = {b""}
    for item in items:
        expansions = _concat_expansions(expansions, _expand_item(item))
    return expansions


def _concat_expansions(
    prefixes: set[bytes] | None, suffixes: set[bytes] | None
) -> set[bytes] | None:
    if not prefixes or not suffixes or len(prefixes) * len(suffixes) > MAX_EXPANSIONS:
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _union_expansions(
    alternatives: Iterable[set[bytes] | None], max_size: int
) -> set[bytes] | None:
    alternatives = list(alternatives)
    expansions = None if None in alternatives else set().union(*alternatives)
    return expansions if expansions and len(expansions) <= max_size else None


def _build_contains_query(expansions: set[bytes]) -> Query:
    return _any_of(
        _all_of(text[start : start + 3] for start in range(len(text) - 2))
        for text in expansions
    )


def _all_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(
        part
        for query in queries
        for part in (query.parts if isinstance(query, AllOf) else [query])
    )
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)
