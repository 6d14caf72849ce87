"""Derive the trigrams that a text must contain to match a regular expression.

See Cox, "Regular Expression Matching with a Trigram Index" (2012). Texts and queries are normalized the same
way: A-Z are lowercased, and every non-ASCII character becomes `NON_ASCII_PLACEHOLDER`.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from re import _parser as syntax

NON_ASCII_PLACEHOLDER = "?"
# Past these limits a query becomes less selective instead of larger, which only adds false-positive candidates.
_MAX_EXACT_STRINGS = 32
_MAX_CLASS_MEMBERS = 8
_MAX_REPEATS = 3


@dataclass(frozen=True)
class AllOf:
    """An AND query: matches if all subqueries match."""

    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    """An OR query: matches if any subquery matches."""

    parts: frozenset["Query"]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def trigram_query(pattern: str) -> Query:
    """Build a query that every text matching ``pattern`` satisfies, or `MATCH_ALL` if no trigram is required.

    Also returns `MATCH_ALL` for regex syntax that Java and Python interpret differently.
    """
    if re.search(r"&&|\[(?:\\.|[^\]\\])*\[|\\[v0]|\(\?[a-z]*[ux]", pattern):
        return MATCH_ALL
    try:
        return _to_query(_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def trigrams_in(query: Query) -> set[str]:
    """Return the trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


# The result of analyzing a subpattern: either the exact set of strings it matches, or a trigram query.
_MatchInfo = set[str] | Query


def _analyze_sequence(items: Iterable[tuple]) -> _MatchInfo:
    clauses, exact_strings = [], {""}
    for match_info in (part for item in items for part in _analyze_item(*item)):
        if not isinstance(match_info, set):
            clauses += [_to_query(exact_strings), match_info]
            exact_strings = {""}
            continue
        if len(exact_strings) * len(match_info) > _MAX_EXACT_STRINGS:
            clauses.append(_to_query(exact_strings))
            suffixes = {string[-2:] for string in exact_strings}
            exact_strings = (
                suffixes
                if len(suffixes) * len(match_info) <= _MAX_EXACT_STRINGS
                else {""}
            )
        exact_strings = {head + tail for head in exact_strings for tail in match_info}
    return _all_of([*clauses, _to_query(exact_strings)]) if clauses else exact_strings


def _analyze_item(opcode, value) -> Iterator[_MatchInfo]:
    """Yield match info for each consecutive part of one parsed regex item."""
    match opcode:
        case syntax.LITERAL:
            yield {_normalize_code_point(value)}
        case syntax.IN:
            yield _analyze_character_class(value)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            yield {""}
        case syntax.SUBPATTERN:
            yield _analyze_sequence(value[-1])
        case syntax.BRANCH:
            branches = [_analyze_sequence(branch) for branch in value[1]]
            all_exact = all(isinstance(branch, set) for branch in branches)
            yield (
                set().union(*branches)
                if all_exact
                else _any_of(map(_to_query, branches))
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count = value[0]
            max_count = value[1]
            body = _analyze_sequence(value[2])
            if (min_count, max_count) == (0, 1) and isinstance(body, set):
                yield body | {""}
                return
            yield from [body] * min(min_count, _MAX_REPEATS)
            if max_count > min(min_count, _MAX_REPEATS):
                yield MATCH_ALL
        case _:
            yield MATCH_ALL


def _analyze_character_class(entries: list[tuple]) -> _MatchInfo:
    members = set()
    for opcode, value in entries:
        if opcode is syntax.LITERAL:
            members.add(_normalize_code_point(value))
        elif opcode is syntax.RANGE and value[1] - value[0] < _MAX_CLASS_MEMBERS:
            members.update(map(_normalize_code_point, range(value[0], value[1] + 1)))
        else:
            return MATCH_ALL
    return members if len(members) <= _MAX_CLASS_MEMBERS else MATCH_ALL


def _normalize_code_point(point: int) -> str:
    return chr(point).lower() if point < 128 else NON_ASCII_PLACEHOLDER


def _to_query(known: _MatchInfo) -> Query:
    if not isinstance(known, set):
        return known
    minimal_strings = (
        string
        for string in known
        if not any(other in string for other in known - {string})
    )
    return _any_of(
        _all_of(string[i : i + 3] for i in range(len(string) - 2))
        for string in minimal_strings
    )


def _all_of(queries: Iterable[Query]) -> Query:
    parts = frozenset().union(
        *(query.parts if isinstance(query, AllOf) else {query} for query in queries)
    )
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)
