"""Compile a regular expression into a Boolean trigram query that every match satisfies (after Cox, 2012).

Trigrams are three bytes of ASCII-lowercased UTF-8. Any subexpression may fall back to ``MATCH_ALL``,
which only makes the query less selective and never causes false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

# A subexpression is expanded into literals as long as it matches at most this many strings.
_MAX_STRINGS = 16


@dataclass(frozen=True)
class Query:
    """An AND (if ``needs_all``) or an OR of ``terms``, each of which is a trigram or a subquery."""

    needs_all: bool
    terms: frozenset[bytes | Query]

    def trigrams(self) -> set[bytes]:
        return {
            trigram
            for term in self.terms
            for trigram in ([term] if isinstance(term, bytes) else term.trigrams())
        }


MATCH_ALL = Query(True, frozenset())


def _all_of(queries: Iterable[Query]) -> Query:
    return Query(
        True,
        frozenset(
            term
            for query in queries
            for term in (query.terms if query.needs_all else [query])
        ),
    )


def _any_of(queries: Iterable[Query]) -> Query:
    branches = frozenset(queries)
    if MATCH_ALL in branches:
        return MATCH_ALL
    return next(iter(branches)) if len(branches) == 1 else Query(False, branches)


def _contains_one_of(literals: Iterable[bytes]) -> Query:
    return _any_of(
        Query(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in literals
    )


# The result of analysing a subexpression: either all the literals it can match, or a query.
_LiteralsOrQuery = frozenset[bytes] | Query


def _as_query(known: _LiteralsOrQuery) -> Query:
    return known if isinstance(known, Query) else _contains_one_of(known)


def _analyse_char_class(members: list[tuple], flags: int) -> _LiteralsOrQuery:
    code_points: list[int] = []
    for opcode, value in members:
        if opcode is syntax.LITERAL:
            code_points.append(value)
        elif opcode is syntax.RANGE and value[1] - value[0] < _MAX_STRINGS:
            code_points.extend(range(value[0], value[1] + 1))
        else:
            return MATCH_ALL
    characters = {chr(code_point) for code_point in code_points}
    # Under Unicode case folding, these match characters that ASCII lowercasing does not map to them.
    needs_unicode_folding = any(
        not char.isascii() or char in "iksIKS" for char in characters
    )
    if needs_unicode_folding and flags & re.IGNORECASE and not flags & re.ASCII:
        return MATCH_ALL
    literals = frozenset(
        char.encode(errors="surrogatepass").lower() for char in characters
    )
    return literals if len(literals) <= _MAX_STRINGS else MATCH_ALL


def _analyse_node(opcode: object, value: object, flags: int) -> _LiteralsOrQuery:
    if opcode is syntax.LITERAL:
        return _analyse_char_class([(opcode, value)], flags)
    if opcode is syntax.IN:
        return _analyse_char_class(value, flags)
    if opcode is syntax.AT:
        return frozenset([b""])
    if opcode is syntax.SUBPATTERN:
        _, add_flags, del_flags, subpattern = value
        return _analyse_sequence(
            subpattern,
            (flags & ~re.ASCII if add_flags & re.UNICODE else flags) & ~del_flags
            | add_flags,
        )
    if opcode is syntax.BRANCH:
        branches = [_analyse_sequence(branch, flags) for branch in value[1]]
        if (
            all(isinstance(branch, frozenset) for branch in branches)
            and sum(map(len, branches)) <= _MAX_STRINGS
        ):
            return frozenset().union(*branches)
        return _any_of(map(_as_query, branches))
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, subpattern = value
        result = _analyse_sequence(subpattern, flags)
        if (min_repeats, max_repeats) == (0, 1) and isinstance(result, frozenset):
            return result | {b""}
        return _as_query(result) if min_repeats else MATCH_ALL
    return MATCH_ALL


def _analyse_sequence(nodes: Iterable[tuple], flags: int) -> _LiteralsOrQuery:
    """Expand consecutive nodes into literals, up to ``_MAX_STRINGS``, to capture trigrams that span nodes."""
    conjuncts, literals = [], frozenset([b""])
    for opcode, value in nodes:
        result = _analyse_node(opcode, value, flags)
        if isinstance(result, Query):
            conjuncts += [_contains_one_of(literals), result]
            literals = frozenset([b""])
        elif len(literals) * len(result) > _MAX_STRINGS:
            conjuncts.append(_contains_one_of(literals))
            literals = result
        else:
            literals = frozenset(
                prefix + suffix for prefix in literals for suffix in result
            )
    return _all_of([*conjuncts, _contains_one_of(literals)]) if conjuncts else literals


def trigram_query(pattern: re.Pattern[str]) -> Query:
    """Build a query that every matching text satisfies, or ``MATCH_ALL`` if the pattern has no required trigram."""
    return _as_query(
        _analyse_sequence(syntax.parse(pattern.pattern, pattern.flags), pattern.flags)
    )
