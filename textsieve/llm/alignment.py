"""Measure the overlap between a document and a benchmark item or one of its passages.

Each item window counts at most as many times as it occurs in the document. A template window must
also belong to an alignment with consistent slot values: values repeated in the item must repeat in
the document, and distinct names must remain distinct.
"""

from functools import cached_property
from typing import NamedTuple

import numpy as np
from xxhash import xxh128_digest

from textsieve.llm.batches import lengths_to_offsets
from textsieve.llm.templates import NAME, NO_POSITION, Sightings, covered_word_mask


class Overlap(NamedTuple):
    literal_words: int
    matched_words: int
    start_word: int | None


class Item:
    """A benchmark item's windows, each with the number of items that contain it.

    The passage at a given ``level`` consists of the windows found in at least that many items.
    """

    def __init__(self, n_words: int, occurrences: Sightings, shared: dict[int, int]):
        self.n_words, self.own = n_words, occurrences
        self.holders = np.array(
            [shared.get(window, 1) for window in occurrences.windows.tolist()]
        )

    def words_in(self, windows: np.ndarray) -> np.ndarray:
        return covered_word_mask(
            self.own.firsts[windows], self.own.ends[windows], self.n_words
        )

    def slots_in(self, windows: np.ndarray) -> np.ndarray:
        return np.flatnonzero(self.words_in(windows)[self.own.slot_firsts])

    def passage_digest(self, level: int) -> bytes:
        """Return an offset-independent digest, equal for passages that match any document alike."""
        occurrences = self.own
        selected = self.holders >= level
        compact_offsets = lengths_to_offsets(self.words_in(selected))
        values = occurrences.slot_values[
            self.slots_in(selected & (occurrences.positions != NO_POSITION))
        ]
        _, first_indices, inverse = np.unique(
            values, return_index=True, return_inverse=True
        )
        spans = (
            compact_offsets[occurrences.firsts[selected]],
            compact_offsets[occurrences.ends[selected]],
        )
        parts = (
            occurrences.windows[selected],
            *spans,
            self.stretches(selected)[selected],
            first_indices[inverse],
        )
        return xxh128_digest(np.concatenate(parts).tobytes())

    def stretches(self, windows: np.ndarray) -> np.ndarray:
        """Return each window's span ID among the contiguous word spans covered by ``windows``."""
        is_span_start = np.diff(self.words_in(windows).astype(np.int8), prepend=0) > 0
        return np.cumsum(is_span_start)[self.own.firsts]


class Document:
    """A document's candidate windows for matching against the benchmark."""

    def __init__(self, occurrences: Sightings):
        self.own = occurrences
        self._copies_before = lengths_to_offsets(occurrences.copies)

    def overlap(self, item: Item, level: int) -> Overlap:
        windows = item.own.windows
        selected = item.holders >= level
        left, right = (
            self.own.windows.searchsorted(windows, side) for side in ("left", "right")
        )
        doc_counts = (self._copies_before[right] - self._copies_before[left]) * selected
        is_literal = (doc_counts > 0) & (item.own.positions == NO_POSITION)
        is_template = (doc_counts > 0) & ~is_literal
        is_matched = is_literal.copy()
        span_ids = item.stretches(selected)
        visited = set()
        for i in np.flatnonzero(is_template):
            for shift in self.own.positions[left[i] : right[i]] - item.own.positions[i]:
                if is_matched[i]:
                    break
                if (span_ids[i], shift) not in visited:
                    visited.add((span_ids[i], shift))
                    aligned = self._aligned(
                        item, is_template & (span_ids == span_ids[i]), shift
                    )
                    is_matched[aligned] |= self._fills_agree(item, aligned, shift)

        def count_words(window_mask: np.ndarray) -> int:
            indices = np.flatnonzero(window_mask)
            duplicate_rank = np.arange(len(indices)) - windows[indices].searchsorted(
                windows[indices]
            )
            return int(
                item.words_in(indices[duplicate_rank < doc_counts[indices]]).sum()
            )

        start_word = (
            int(self.own.firsts[left[is_matched]].min()) if is_matched.any() else None
        )
        return Overlap(count_words(is_literal), count_words(is_matched), start_word)

    @cached_property
    def _placed_windows(self) -> np.ndarray:
        return np.sort(self.own.windows + self.own.positions)

    def _aligned(self, item: Item, windows: np.ndarray, shift: int) -> np.ndarray:
        """Return indices of the item's template ``windows`` found in the document at ``shift``."""
        lookup_keys = item.own.windows[windows] + item.own.positions[windows] + shift
        nearest_keys = self._placed_windows.take(
            self._placed_windows.searchsorted(lookup_keys), mode="clip"
        )
        return np.flatnonzero(windows)[nearest_keys == lookup_keys]

    def _fills_agree(self, item: Item, aligned: np.ndarray, shift: int) -> bool:
        """Check that slot values map consistently from the item to the document.

        Multi-word slots at either boundary are ignored because they may include adjacent words.
        """
        item_occurrences = item.own
        item_slots = item.slots_in(aligned)
        doc_slots = self.own.slot_positions.searchsorted(
            item_occurrences.slot_positions[item_slots] + shift
        )
        is_interior = (
            item_occurrences.slot_firsts[item_slots]
            > item_occurrences.firsts[aligned].min()
        )
        is_interior &= (
            item_occurrences.slot_ends[item_slots]
            < item_occurrences.ends[aligned].max()
        )
        is_reliable = is_interior | (
            self.own.slot_ends[doc_slots] - self.own.slot_firsts[doc_slots] == 1
        )
        item_slots = item_slots[is_reliable]
        doc_slots = doc_slots[is_reliable]
        columns = (
            item_occurrences.slot_types[item_slots],
            item_occurrences.slot_values[item_slots],
            self.own.slot_values[doc_slots],
        )
        bindings = set(zip(*(column.tolist() for column in columns)))
        names = [doc_value for slot_type, _, doc_value in bindings if slot_type == NAME]
        return len({binding[1] for binding in bindings}) == len(bindings) and len(
            set(names)
        ) == len(names)
