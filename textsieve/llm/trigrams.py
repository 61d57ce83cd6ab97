"""Prefilter texts for regular expression matching with a trigram index (based on Cox, 2012).

A pattern compiles to a Boolean trigram query that every matching text satisfies. Trigrams are
three bytes of UTF-8 with ASCII letters lowercased, so one index supports both case-sensitive and
case-insensitive patterns.
"""

import re
from collections.abc import Iterable
from functools import reduce
from re import _constants as op
from re import _parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from textsieve.llm.batches import to_raw_bytes

# Maximum number of exact strings to enumerate for a subpattern.
MAX_EXACT_STRINGS = 32
MAX_CHAR_CLASS_SIZE = 8


class Query(NamedTuple):
    """An OR (if ``any`` is true) or AND of ``terms``, each a trigram or a nested query."""

    any: bool
    terms: frozenset["bytes | Query"]

    def trigrams(self) -> set[bytes]:
        trigram_sets = (
            term.trigrams() if isinstance(term, Query) else {term}
            for term in self.terms
        )
        return set().union(*trigram_sets)


MATCH_ALL = Query(False, frozenset())


def _and_queries(queries: Iterable[Query]) -> Query:
    return Query(
        False, frozenset(t for q in queries for t in ([q] if q.any else q.terms))
    )


def _or_queries(queries: Iterable[Query]) -> Query:
    terms = frozenset(queries)
    if MATCH_ALL in terms:
        return MATCH_ALL
    return Query(True, terms) if len(terms) > 1 else next(iter(terms))


# Analysis result for a subpattern: either the exact set of strings it matches, or a trigram query.
PatternInfo = set[bytes] | Query


def _as_query(known: PatternInfo) -> Query:
    if isinstance(known, Query):
        return known
    return _or_queries(
        Query(False, frozenset(s[i : i + 3] for i in range(len(s) - 2))) for s in known
    )


def build_trigram_query(pattern: str) -> Query:
    """Build a pattern's query under ``re.ASCII``, or :data:`MATCH_ALL` if no trigram is required."""
    return _as_query(_analyze_sequence(_parser.parse(pattern, re.ASCII)))


def _analyze_sequence(items: Iterable[tuple]) -> PatternInfo:
    clauses, strings = [], {b""}
    for info in map(_analyze_item, items):
        if isinstance(info, Query):
            clauses, strings = [*clauses, _as_query(strings), info], {b""}
        elif len(strings) * len(info) > MAX_EXACT_STRINGS:
            clauses, strings = [*clauses, _as_query(strings)], info
        else:
            strings = {prefix + suffix for prefix in strings for suffix in info}
    return _and_queries([*clauses, _as_query(strings)]) if clauses else strings


def _analyze_alternation(alternatives: list[PatternInfo]) -> PatternInfo:
    if all(isinstance(info, set) for info in alternatives):
        if len(strings := set().union(*alternatives)) <= MAX_EXACT_STRINGS:
            return strings
    return _or_queries(map(_as_query, alternatives))


def _analyze_item(item: tuple) -> PatternInfo:
    match item:
        case op.LITERAL, code:
            return {chr(code).encode(errors="surrogatepass").lower()}
        case op.RANGE, (low, high) if high - low < MAX_CHAR_CLASS_SIZE:
            return _analyze_alternation(
                [_analyze_item((op.LITERAL, code)) for code in range(low, high + 1)]
            )
        case op.IN, members if len(members) <= MAX_CHAR_CLASS_SIZE:
            return _analyze_alternation(list(map(_analyze_item, members)))
        case op.BRANCH, (_, branches):
            return _analyze_alternation(list(map(_analyze_sequence, branches)))
        case op.SUBPATTERN, (_, flags, _, body) if not flags & re.UNICODE:
            return _analyze_sequence(body)
        case op.ATOMIC_GROUP, body:
            return _analyze_sequence(body)
        case (
            (op.MAX_REPEAT | op.MIN_REPEAT | op.POSSESSIVE_REPEAT),
            (min_count, max_count, body),
        ):
            if (min_count, max_count) == (0, 1):
                return _analyze_alternation([{b""}, _analyze_sequence(body)])
            info = _analyze_sequence(list(body) * min(min_count, 3))
            return info if min_count == max_count <= 3 else _as_query(info)
        case ((op.AT | op.ASSERT | op.ASSERT_NOT), _):
            return {b""}
    return MATCH_ALL


class TrigramIndex:
    """An inverted index from each given trigram to the sorted indices of the texts containing it."""

    def __init__(self, texts: pa.Array, trigrams: Iterable[bytes]):
        self._everything = np.arange(len(texts))
        codes = {trigram: int.from_bytes(trigram, "big") for trigram in trigrams}
        is_indexed = np.zeros(1 << 24, bool)
        is_indexed[list(codes.values())] = True
        raw, offsets = to_raw_bytes(texts)
        data = np.frombuffer(raw.tobytes().lower(), np.uint8).astype(np.int32)
        window_codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        positions = np.flatnonzero(is_indexed.take(window_codes))
        rows = offsets.searchsorted(positions, "right") - 1
        in_bounds = positions + 3 <= offsets[rows + 1]
        entries = np.unique(
            (window_codes[positions].astype(np.int64) << 32 | rows)[in_bounds]
        )
        self._postings = {}
        for trigram, code in codes.items():
            start, end = entries.searchsorted([code << 32, (code + 1) << 32])
            self._postings[trigram] = entries[start:end] & 0xFFFFFFFF

    def candidates(self, query: Query | bytes) -> np.ndarray:
        if not isinstance(query, Query):
            return self._postings[query]
        postings = sorted(map(self.candidates, query.terms), key=len) or [
            self._everything
        ]
        return reduce(np.union1d if query.any else np.intersect1d, postings)
