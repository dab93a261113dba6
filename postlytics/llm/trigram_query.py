"""Derive the trigrams that a text must contain to match a regular expression (based on Cox, "Regular Expression
Matching with a Trigram Index", 2012).

A query is in disjunctive normal form: a set of alternatives, each a set of lowercase trigrams that must all be present.
"""

import re
from collections.abc import Iterable
from re import _parser as syntax

Query = frozenset[frozenset[str]]

MATCH_ALL: Query = frozenset({frozenset()})

# Above these limits, fall back to a less selective query that returns more candidates.
_MAX_CLASS_MEMBERS = 8
_MAX_ALTERNATIVES = 64

_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


def trigram_query(pattern: str) -> Query:
    """Build a trigram query satisfied by every text that matches ``pattern``.

    Returns ``MATCH_ALL`` if no trigram is required or Python's ``re`` cannot parse the pattern.
    """
    try:
        return _sequence_query(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def _or_queries(alternatives: Iterable[frozenset[str]]) -> Query:
    """Combine alternatives with OR, dropping any that is a strict superset of another."""
    distinct = set(alternatives)
    return frozenset(
        trigrams
        for trigrams in distinct
        if not any(other < trigrams for other in distinct)
    )


def _and_queries(left: Query, right: Query) -> Query:
    if len(left) * len(right) > max(_MAX_ALTERNATIVES, len(left), len(right)):
        return min(left, right, key=len)
    return _or_queries(
        left_trigrams | right_trigrams
        for left_trigrams in left
        for right_trigrams in right
    )


def _literals_query(literals: set[str]) -> Query:
    return _or_queries(
        frozenset(literal[i : i + 3] for i in range(len(literal) - 2))
        for literal in literals
    )


def _sequence_query(items: Iterable[tuple]) -> Query:
    """Build the query for a sequence of regex items.

    Adjacent items that expand to a few literals are concatenated so that trigrams can span them.
    """
    query, prefixes = MATCH_ALL, {""}
    for item in items:
        literals = _expand_literals(item)
        if literals and len(prefixes) * len(literals) <= _MAX_ALTERNATIVES:
            prefixes = {prefix + suffix for prefix in prefixes for suffix in literals}
        else:
            query, prefixes = _and_queries(
                query, _literals_query(prefixes)
            ), literals or {""}
            if not literals:
                query = _and_queries(query, _item_query(item))
    return _and_queries(query, _literals_query(prefixes))


def _item_query(item: tuple) -> Query:
    opcode, argument = item
    if opcode is syntax.BRANCH:
        return _or_queries(
            alternative
            for branch in argument[-1]
            for alternative in _sequence_query(branch)
        )
    if (
        opcode in (syntax.SUBPATTERN, syntax.ASSERT)
        or opcode in _REPEAT_OPCODES
        and argument[0] > 0
    ):
        return _sequence_query(argument[-1])
    return MATCH_ALL


def _expand_literals(item: tuple) -> set[str] | None:
    """Return all strings that an item matches, lowercased, or None unless they form a small set of ASCII strings."""
    opcode, argument = item
    if opcode is syntax.LITERAL:
        return {chr(argument).lower()} if argument < 0x80 else None
    if opcode is syntax.AT:
        return {""}
    if opcode is syntax.IN and len(argument) <= _MAX_CLASS_MEMBERS:
        branches = [[member] for member in argument]
    elif opcode is syntax.BRANCH:
        branches = argument[-1]
    elif opcode is syntax.SUBPATTERN:
        branches = [argument[-1]]
    elif opcode in _REPEAT_OPCODES and argument[1] <= 3:
        branches = [
            list(argument[-1]) * n_repeats
            for n_repeats in range(argument[0], argument[1] + 1)
        ]
    else:
        return None
    expansions = set()
    for branch in branches:
        prefixes = {""}
        for literals in map(_expand_literals, branch):
            if not literals or len(prefixes) * len(literals) > _MAX_ALTERNATIVES:
                return None
            prefixes = {prefix + suffix for prefix in prefixes for suffix in literals}
        expansions |= prefixes
    return expansions
