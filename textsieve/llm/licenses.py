"""Detect short licence notices, tolerating typos and OCR errors.

A notice that allows k edits is split into k + 1 seeds, so at least one must match exactly. An
Aho-Corasick automaton finds all seeds in a single pass, and only the text around each hit is
verified by fuzzy matching. Texts and notices are normalised to single-spaced lower-case words.

Licence names can differ by only a letter or two, so the names in a notice have their own edit
distance limits, strict enough that one name cannot match another.
"""

import itertools
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from textsieve.llm.batches import lengths_to_offsets, with_computed_columns
from textsieve.llm.rows import text_or_empty

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NAME = re.compile(r"\[([^]]+)\]")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in bytes(range(256)).lower()
)

SCHEMA = (
    "n_words long, notices array<struct<label: string, base: boolean, word: long, start: int,"
    " end: int, edits: int, score: double>>"
)

# Names of at least this length allow one edit; shorter names allow none.
LONG_NAME_LENGTH = 6
# Digits that OCR confuses with letters. These substitutions never produce another name.
OCR_SUBSTITUTIONS = {"i": "1", "l": "1", "o": "0", "s": "5"}


class Notice(NamedTuple):
    """A phrase mapped to a licence ``label``. Every occurrence of a ``base`` notice is reported.

    Square brackets in the phrase mark names, which must match as whole words.
    """

    label: str
    phrase: str
    max_edits: int = 0
    base: bool = False


# Maps the first word of an SPDX identifier to its licence family label.
SPDX_FAMILIES = {
    **{name: name for name in "mit apache gpl lgpl agpl mpl epl bsd isc".split()},
    **dict.fromkeys(["cc0", "unlicense"], "public-domain"),
}

# Terms that a Creative Commons licence may add to attribution, with their long forms.
CREATIVE_COMMONS_TERMS = {
    "nc": ["noncommercial"],
    "nd": ["noderivatives", "noderivs", "no derivative works"],
    "sa": ["sharealike"],
}
CREATIVE_COMMONS_LICENCES = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")


def _generate_creative_commons_notices() -> Iterator[Notice]:
    """Yield every notice prefix with every set of terms, so the longest match never omits a term."""
    for licence in CREATIVE_COMMONS_LICENCES:
        label, terms = f"cc-{licence}", licence.split("-")[1:]
        for spellings in itertools.product(
            *([term, *CREATIVE_COMMONS_TERMS[term]] for term in terms)
        ):
            names = "".join(f" [{name}]" for name in spellings)
            extra_edits = sum(len(name) >= LONG_NAME_LENGTH for name in spellings)
            yield Notice(label, f"licensed under [cc by]{names}", 1 + extra_edits)
            yield Notice(label, f"spdx license identifier [cc by]{names}", extra_edits)
            yield Notice(label, f"creative commons attribution{names}", 3 + extra_edits)
            if terms:
                yield Notice(label, f"[cc by]{names}", extra_edits)
                yield Notice(label, f"creative commons [by]{names}", 1 + extra_edits)


# Common licence names and their standard notice wording.
NOTICES = (
    Notice("mit", "mit license", base=True),
    Notice("apache", "apache license", base=True),
    Notice("gpl", "general public license", base=True),
    *(
        Notice(label, template.format(name), edits)
        for name, label in SPDX_FAMILIES.items()
        for template, edits in [
            ("under the [{}] license", 2),
            ("spdx license identifier [{}]", 1),
        ]
    ),
    *_generate_creative_commons_notices(),
    Notice("cc-by", "cc by 4 0"),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("apache", "[apache] license", 1),
    Notice("apache", "[apache] license version 2 0", 3),
    Notice("gpl", "[general] public license", 2),
    Notice("gpl", "[gnu] general public license", 3),
    Notice("lgpl", "[lesser] general public license", 3),
    Notice("lgpl", "[library] general public license", 3),
    Notice("agpl", "[affero] general public license", 3),
    Notice("mpl", "[mozilla] public license", 2),
    Notice("epl", "[eclipse] public license", 2),
    Notice("bsd", "bsd license"),
    Notice("bsd", "redistribution and use in source and binary forms", 5),
    Notice("public-domain", "[cc0] 1 0 universal", 1),
    Notice("public-domain", "released into the public domain", 3),
    Notice("proprietary", "all rights reserved", 2),
    Notice("proprietary", "alle rechte vorbehalten", 2),
    Notice("proprietary", "tous droits réservés", 2),
    Notice("proprietary", "todos los derechos reservados", 3),
)


class Match(NamedTuple):
    start: int
    end: int
    edits: int
    notice: Notice


class _CompiledNotice(NamedTuple):
    """A notice with a normalised phrase and compiled patterns for its names."""

    notice: Notice
    names: tuple[regex.Pattern, ...]


def _normalize_text(text: str) -> str:
    data = np.frombuffer(b" " + text.encode().translate(_NORMALIZATION_TABLE), np.uint8)
    in_word = data != ord(" ")
    return data[1:][in_word[1:] | in_word[:-1]].tobytes().rstrip(b" ").decode()


def _compile_name_pattern(name: str) -> regex.Pattern:
    char_classes = "".join(
        f"[{letter}{OCR_SUBSTITUTIONS.get(letter, '')}]"
        for letter in _normalize_text(name)
    )
    edit_constraint = "{e<=1}" if len(name) >= LONG_NAME_LENGTH else ""
    return regex.compile(f"(?<![^ ])(?:{char_classes}){edit_constraint}(?![^ ])")


class NoticeSearch:
    def __init__(self, notices: Sequence[Notice]):
        seeds: dict[str, list[tuple[_CompiledNotice, int]]] = {}
        for raw_notice in notices:
            notice = raw_notice._replace(phrase=_normalize_text(raw_notice.phrase))
            compiled = _CompiledNotice(
                notice,
                tuple(map(_compile_name_pattern, _NAME.findall(raw_notice.phrase))),
            )
            n_seeds = notice.max_edits + 1
            if len(notice.phrase) < n_seeds:
                raise ValueError(
                    f"{raw_notice.phrase!r} is too short for {raw_notice.max_edits} edits"
                )
            boundaries = [len(notice.phrase) * i // n_seeds for i in range(n_seeds + 1)]
            for start, end in itertools.pairwise(boundaries):
                seeds.setdefault(notice.phrase[start:end], []).append((compiled, end))
        self._seeds = ahocorasick.Automaton()
        for seed, postings in seeds.items():
            self._seeds.add_word(seed, postings)
        self._seeds.make_automaton()

    def scan(self, text: str) -> tuple[int, list[dict]]:
        """Return the word count and the notices found in ``text``, ordered by position."""
        normalized = _normalize_text(text)
        n_words = normalized.count(" ") + bool(normalized)
        matches = _resolve_overlaps(self.matches(normalized))
        if not matches:
            return n_words, []
        word_spans = np.fromiter(
            map(re.Match.span, _WORD.finditer(text)), (np.int32, 2), n_words
        )
        word_offsets = lengths_to_offsets(word_spans[:, 1] - word_spans[:, 0] + 1)
        results = []
        for start, end, edits, notice in matches:
            first, last = (
                word_offsets.searchsorted([start, end - 1], "right") - 1
            ).tolist()
            position = {
                "word": first,
                "start": int(word_spans[first, 0]),
                "end": int(word_spans[last, 1]),
            }
            similarity = {"edits": edits, "score": 1 - edits / len(notice.phrase)}
            results.append(
                {"label": notice.label, "base": notice.base, **position, **similarity}
            )
        return n_words, results

    def matches(self, normalized: str) -> set[Match]:
        """Return the closest whole-word match, if any, at each position implied by a seed hit."""
        hits = self._seeds.iter(normalized) if len(self._seeds) else ()
        candidates = {
            (compiled, last + 1 - end)
            for last, postings in hits
            for compiled, end in postings
        }
        return {
            match
            for candidate in candidates
            for match in _verify_candidate(normalized, *candidate)
        }


@lru_cache(maxsize=None)
def _compile_fuzzy_pattern(phrase: str, edits: int) -> regex.Pattern:
    return regex.compile(f"(?:{regex.escape(phrase)}){{e<={edits}}}")


def _verify_candidate(
    normalized: str, compiled: _CompiledNotice, expected_start: int
) -> Iterator[Match]:
    """Yield the best match near ``expected_start``, if any. Edits may shift either end of it."""
    notice, name_patterns = compiled
    phrase = notice.phrase
    max_edits = notice.max_edits

    def find_word_boundaries(position: int, separator_offset: int) -> list[int]:
        search_range = range(
            max(position - max_edits, 0), min(position + max_edits, len(normalized)) + 1
        )
        return [
            i
            for i in search_range
            if normalized[i + separator_offset : i + separator_offset + 1] in ("", " ")
        ]

    spans = itertools.product(
        find_word_boundaries(expected_start, -1),
        find_word_boundaries(expected_start + len(phrase), 0),
    )
    fuzzy_spans = [
        (a, b)
        for a, b in spans
        if a < b
        and _compile_fuzzy_pattern(phrase, max_edits).fullmatch(normalized[a:b])
    ]
    valid_spans = [
        (a, b)
        for a, b in fuzzy_spans
        if all(pattern.search(normalized[a:b]) for pattern in name_patterns)
    ]
    for edits, (a, b) in itertools.product(range(max_edits + 1), valid_spans):
        if _compile_fuzzy_pattern(phrase, edits).fullmatch(normalized[a:b]):
            yield Match(a, b, edits, notice)
            return


def _resolve_overlaps(matches: set[Match]) -> list[Match]:
    """Keep all base matches and resolve other overlaps by phrase length, penalised for edits."""
    selected, covered_positions = [], set()
    for match in sorted(matches, key=_match_sort_key):
        positions = range(match.start, match.end)
        if match.notice.base or covered_positions.isdisjoint(positions):
            selected.append(match)
            covered_positions.update(positions)
    return sorted(selected)


def _match_sort_key(match: Match) -> tuple:
    return 2 * match.edits - len(match.notice.phrase), not match.notice.base, match


@lru_cache(maxsize=1)
def _get_notice_search(notices: tuple[Notice, ...]) -> NoticeSearch:
    return NoticeSearch(notices)


def with_notices(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES, text_column: str = "text"
) -> DataFrame:
    """Scan each text to add or replace the ``n_words`` and ``notices`` columns, without a shuffle.

    Each notice has a ``label``, the index of its first ``word``, ``start`` and exclusive ``end``
    code point offsets in the original text, its number of ``edits``, and a ``score`` that is 1 for
    an exact match. Null and empty texts have no words or notices. All rows are preserved, and empty
    ``docs`` return no rows. Long texts are searched whole, using tens of times their size in memory.
    """
    notices = tuple(notices)

    def scan_texts(texts: pa.Array) -> Iterator[tuple]:
        return zip(*map(_get_notice_search(notices).scan, texts.to_pylist()))

    return with_computed_columns(docs, text_or_empty(text_column), scan_texts, SCHEMA)
