"""Encode texts as sequences of word hashes, both literally and as templates with typed slots.

A word's type is independent of its position, so a passage has the same template in any context.
Case, punctuation and whitespace are ignored, except that an initial capital marks a name.
Consecutive numbers or names, such as "twenty five" or "Mary Ann", fill a single slot.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from textsieve.llm.batches import to_list_array, split_words

NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
    " sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety"
    " hundred thousand million billion dozen"
)

# Units grouped by dimension. Only units of the same dimension are interchangeable.
UNITS = {
    "length": (
        "mm cm m km ft inch inches foot feet yard yards mile miles meter meters metre metres"
        " centimeter centimeters centimetre centimetres kilometer kilometers kilometre kilometres"
    ),
    "mass": "mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons",
    "time": (
        "ms sec min hr hrs second seconds minute minutes hour hours day days week weeks month"
        " months year years"
    ),
    "volume": "ml liter liters litre litres gallon gallons cup cups pint pints quart quarts",
    "money": "dollar dollars cent cents euro euros yen rupee rupees peso pesos usd eur gbp",
    "speed": "mph kph kmh knots",
    "temperature": "celsius fahrenheit kelvin",
}

# Common sentence-initial words that are not names, in English, German, French and Spanish.
NON_NAME_WORDS = (
    "a after all an and are as at be before but by can did do does each find for from he her his"
    " how i if in is it of on she that the then there they this to was we what when where which"
    " who why with you das der die ein eine es ist mit und wenn wie ce combien dans elle et il la"
    " le les quel quelle si un une con el en las los que qué una y"
)

LITERAL, NUMBER, NAME = 0, 1, 2
_WORD_TYPES = {
    **dict.fromkeys(NON_NAME_WORDS.split(), LITERAL),
    **dict.fromkeys(NUMBER_WORDS.split(), NUMBER),
    **{
        unit: NAME + 1 + i
        for i, units in enumerate(UNITS.values())
        for unit in units.split()
    },
}
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Sentinel for literal windows, which have no position in the template.
NO_POSITION = -1
OCCURRENCES_TYPE = (
    "struct<windows: array<long>, copies: array<int>, positions: array<int>, firsts: array<int>,"
    " ends: array<int>, slot_types: array<tinyint>, slot_values: array<long>,"
    " slot_positions: array<int>, slot_firsts: array<int>, slot_ends: array<int>>"
)


class Tokens(NamedTuple):
    """Flattened token hashes and slot types for a batch of texts, with per-text offsets."""

    literal: np.ndarray
    slot_type: np.ndarray
    offsets: np.ndarray

    def template(self) -> np.ndarray:
        placeholders = self.slot_type.astype(np.uint64) * _HASH_MULTIPLIER
        return np.where(self.slot_type == LITERAL, self.literal, placeholders)

    def merged(self) -> tuple["Tokens", np.ndarray]:
        """Merge each run of numbers or names into one token; return the tokens and word offsets."""
        types = self.slot_type
        is_boundary = np.ones(len(types) + 1, bool)
        is_boundary[1:-1] = (types[1:] != types[:-1]) | (types[1:] != NUMBER) & (
            types[1:] != NAME
        )
        is_boundary[self.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        hash_sums = np.diff(np.append(np.uint64(0), np.cumsum(self.literal))[bounds])
        return (
            Tokens(hash_sums, types[bounds[:-1]], bounds.searchsorted(self.offsets)),
            bounds,
        )


class Sightings(NamedTuple):
    """Window occurrences in one text, sorted by hash, and their slots, sorted by position.

    Each window and slot has a template position and start and exclusive end word offsets.
    """

    windows: np.ndarray
    copies: np.ndarray
    positions: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray
    slot_types: np.ndarray
    slot_values: np.ndarray
    slot_positions: np.ndarray
    slot_firsts: np.ndarray
    slot_ends: np.ndarray

    @classmethod
    def of(cls, record: dict[str, list[int]]) -> "Sightings":
        return cls(*(np.array(record[name], np.int64) for name in cls._fields))


def tokenise(texts: pa.Array) -> Tokens:
    normalised = pc.replace_substring_regex(texts, r"(\d)[.,]\b", r"\1")
    words = split_words(pc.replace_substring_regex(normalised, r"(\d)(\pL)", r"\1 \2"))
    lowercased = pc.utf8_lower(words.distinct)
    word_bytes = lowercased.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh64_intdigest, word_bytes), np.uint64)
    lexicon_types = pa.array(_WORD_TYPES.values()).take(
        pc.index_in(lowercased, value_set=pa.array(list(_WORD_TYPES)))
    )
    is_capitalised = pc.utf8_is_upper(pc.utf8_slice_codeunits(words.distinct, 0, 1))
    case_types = pc.if_else(is_capitalised, NAME, LITERAL)
    inferred_types = pc.if_else(pc.utf8_is_numeric(lowercased), NUMBER, case_types)
    types = pc.coalesce(lexicon_types, inferred_types).to_numpy().astype(np.int8)
    return Tokens(hashes[words.codes], types[words.codes], words.offsets)


def window_hashes(
    words: np.ndarray, widths: frozenset[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width and its sliding-window hashes, including windows that cross text boundaries."""
    hashes = np.zeros(len(words) + 1, np.uint64)
    for width in range(1, max(widths, default=0) + 1):
        hashes = (hashes[:-1] + words[width - 1 :]) * _HASH_MULTIPLIER
        if width in widths:
            yield width, hashes


def covered_word_mask(starts: np.ndarray, ends: np.ndarray, n_words: int) -> np.ndarray:
    """Return a Boolean mask of the words covered by any ``[start, end)`` range."""
    deltas = np.bincount(starts, minlength=n_words + 1) - np.bincount(
        ends, minlength=n_words + 1
    )
    return np.cumsum(deltas)[:n_words] > 0


class WindowExtractor(NamedTuple):
    """Extracts literal and template windows from texts.

    Without a ``passing`` filter, emits every window of ``window_words``, or a single window for a
    shorter text. With a filter, emits only matching windows of the given widths and deduplicates
    literal windows within each text.
    """

    window_words: int
    min_literal_words: int
    passing: Callable[[np.ndarray], np.ndarray] | None = None
    literal_widths: frozenset[int] = frozenset()
    template_widths: frozenset[int] = frozenset()

    def cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.StructArray]:
        """Return each text's word count, token count and :class:`Sightings`."""
        words = tokenise(texts)
        tokens, bounds = words.merged()
        row, hashes, start, end = self._windows(
            words.literal, words.offsets, self.literal_widths
        )
        indices = np.arange(len(row))
        if self.passing:
            indices = indices[
                (np.diff(row, prepend=-1) != 0) | (np.diff(hashes, prepend=0) != 0)
            ]
        counts = np.diff(indices, append=len(row))
        positions = np.full(len(indices), NO_POSITION)
        spans = np.stack([start[indices], end[indices]]) - words.offsets[row[indices]]
        literal_windows = np.stack(
            [row[indices], hashes[indices], counts, positions, *spans]
        )

        def to_text_offsets(
            row: np.ndarray, start: np.ndarray, end: np.ndarray
        ) -> tuple[np.ndarray, ...]:
            first_word = words.offsets[row]
            return (
                start - tokens.offsets[row],
                bounds[start] - first_word,
                bounds[end] - first_word,
            )

        template_windows = self._windows(
            tokens.template(), tokens.offsets, self.template_widths
        )
        slots = np.flatnonzero(tokens.slot_type != LITERAL)
        first_slot, end_slot = slots.searchsorted(template_windows[2:])
        n_slots = end_slot - first_slot
        is_valid = (n_slots > 0) & (
            template_windows[3] - template_windows[2] - n_slots
            >= self.min_literal_words
        )
        row, hashes, start, end = template_windows[:, is_valid]
        windows = np.hstack(
            [
                literal_windows,
                [row, hashes, np.ones_like(row), *to_text_offsets(row, start, end)],
            ]
        )
        windows = windows[:, np.lexsort((windows[1], windows[0]))]

        slots = slots[
            covered_word_mask(first_slot[is_valid], end_slot[is_valid], len(slots))
        ]
        row = tokens.offsets.searchsorted(slots, "right") - 1
        slot_columns = tokens.slot_type[slots], tokens.literal[slots].view(np.int64)
        list_arrays = [
            to_list_array(column, rows.searchsorted(np.arange(len(texts) + 1)))
            for rows, *columns in (
                windows,
                (row, *slot_columns, *to_text_offsets(row, slots, slots + 1)),
            )
            for column in columns
        ]
        occurrences = pa.StructArray.from_arrays(list_arrays, Sightings._fields)
        return np.diff(words.offsets), np.diff(tokens.offsets), occurrences

    def _windows(
        self, symbols: np.ndarray, offsets: np.ndarray, widths: frozenset
    ) -> np.ndarray:
        """Return a 4 x N array of text index, hash, start and end, sorted by text index and hash."""
        chunks = [np.empty((4, 0), np.int64)]
        widths = widths if self.passing else frozenset(range(1, self.window_words + 1))
        for width, hashes in window_hashes(symbols, widths):
            start = self.passing(hashes) if self.passing else np.arange(len(hashes))
            row = offsets.searchsorted(start, "right") - 1
            is_valid = start + width <= offsets[row + 1]
            if not self.passing and width < self.window_words:
                is_valid &= offsets[row + 1] - offsets[row] == width
            start = start[is_valid]
            chunks.append(
                np.stack(
                    [row[is_valid], hashes[start].view(np.int64), start, start + width]
                )
            )
        windows = np.hstack(chunks)
        return windows[:, np.lexsort((windows[1], windows[0]))]
