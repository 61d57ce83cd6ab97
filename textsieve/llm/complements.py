"""Plan sequence packing from a histogram of piece lengths.

Pieces of equal length are interchangeable, so a plan is a list of patterns with repeat counts.
Plan size and planning time depend only on the sequence length, not on the number of pieces.

Each sequence starts with the longest remaining piece, and a subset-sum index checks whether up to
three others fill the remaining capacity exactly. Pieces with no exact fill are packed last, using
best-fit decreasing.
"""

import bisect
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np

MAX_PARTS = 3


class PackingPattern(NamedTuple):
    """A combination of piece ``lengths`` shared by ``repeats`` packed sequences."""

    lengths: tuple[int, ...]
    repeats: int


class SumIndex:
    """Subset-sum index counting the ways up to three available pieces add up to each total.

    Sums are small integers, so they index the tables directly. A combination uses at most three
    pieces of one length, so the tables only change when fewer than three of that length remain.
    """

    def __init__(self, counts: np.ndarray):
        self.counts = np.zeros(len(counts), np.int64)
        self._ways = np.zeros((MAX_PARTS + 1, len(counts)), np.int64)
        self._ways[0, 0] = 1
        for length in np.flatnonzero(counts).tolist():
            self.add(length, counts[length])

    def add(self, length: int, delta: int) -> None:
        """Add ``delta`` pieces of the given length. A negative ``delta`` removes pieces."""
        old_count = min(self.counts[length], MAX_PARTS)
        self.counts[length] += delta
        new_count = min(self.counts[length], MAX_PARTS)
        for _ in range(old_count, new_count):
            for n_parts in range(MAX_PARTS, 0, -1):
                self._ways[n_parts, length:] += self._ways[n_parts - 1, :-length]
        for _ in range(new_count, old_count):
            for n_parts in range(1, MAX_PARTS + 1):
                self._ways[n_parts, length:] -= self._ways[n_parts - 1, :-length]

    def complement(
        self, gap: int, max_parts: int = MAX_PARTS
    ) -> tuple[int, ...] | None:
        """Return the fewest available lengths (up to ``max_parts``) that sum to ``gap``, or None."""
        candidates = (
            self._combination(gap, n_parts) for n_parts in range(max_parts + 1)
        )
        return next((lengths for lengths in candidates if lengths is not None), None)

    def _combination(self, gap: int, n_parts: int) -> tuple[int, ...] | None:
        """Return ``n_parts`` available lengths that sum to ``gap``, or None.

        Maximises the shortest length, which saves short pieces for small gaps.
        """
        if not self._ways[n_parts, gap]:
            return None
        if n_parts <= 1:
            return (gap,) * n_parts
        min_lengths = np.arange(gap // n_parts, 0, -1)
        is_candidate = (self.counts[min_lengths] > 0) & (
            self._ways[n_parts - 1, gap - min_lengths] > 0
        )
        for length in min_lengths[is_candidate].tolist():
            self.add(length, -1)
            other_lengths = self._combination(gap - length, n_parts - 1)
            self.add(length, 1)
            if other_lengths is not None:
                return *other_lengths, length
        return None


def plan_sequences(counts: np.ndarray) -> list[PackingPattern]:
    """Return patterns that pack ``counts[n]`` pieces of each length ``n``, from 1 to the capacity.

    When short pieces are scarce, using several to fill one gap leaves larger gaps elsewhere, so
    this builds a plan for each limit on complement size and picks the one with fewest sequences.
    """
    plans = (
        _plan_with_max_parts(counts, max_parts) for max_parts in range(MAX_PARTS, 0, -1)
    )
    return min(plans, key=lambda plan: sum(pattern.repeats for pattern in plan))


def _plan_with_max_parts(counts: np.ndarray, max_parts: int) -> list[PackingPattern]:
    capacity = len(counts) - 1
    index = SumIndex(counts)
    residuals = {}
    patterns = []
    for longest in range(capacity, 0, -1):
        while lengths := _find_exact_fill(index, longest, capacity, max_parts):
            length_counts = Counter(lengths)
            repeats = min(
                int(index.counts[length]) // n for length, n in length_counts.items()
            )
            for length, n in length_counts.items():
                index.add(length, -n * repeats)
            patterns.append(PackingPattern(lengths, repeats))
        if remaining := int(index.counts[longest]):
            residuals[longest] = remaining
            index.add(longest, -remaining)
    return patterns + best_fit_decreasing(residuals, capacity)


def _find_exact_fill(
    index: SumIndex, longest: int, capacity: int, max_parts: int
) -> tuple[int, ...]:
    """Return an exact fill starting with as few ``longest`` pieces as possible, or ``()``."""
    min_leading = max(-(-capacity // longest) - max_parts, 1)
    for n_leading in range(
        min_leading, min(capacity // longest, index.counts[longest]) + 1
    ):
        index.add(longest, -n_leading)
        other_lengths = index.complement(capacity - n_leading * longest, max_parts)
        index.add(longest, n_leading)
        if other_lengths is not None:
            return (longest,) * n_leading + other_lengths
    return ()


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[PackingPattern]:
    """Pack pieces longest first into the smallest gap that fits, placing equal lengths in bulk."""
    patterns_by_gap: dict[int, list[PackingPattern]] = defaultdict(list)
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            gaps = [*sorted(patterns_by_gap), capacity]
            gap = gaps[bisect.bisect_left(gaps, length)]
            candidates = patterns_by_gap.pop(gap, [PackingPattern((), remaining)])
            lengths, repeats = candidates.pop()
            per_sequence = min(gap // length, remaining)
            n_sequences = min(repeats, remaining // per_sequence)
            if lengths and n_sequences < repeats:
                candidates.append(PackingPattern(lengths, repeats - n_sequences))
            if candidates:
                patterns_by_gap[gap] = candidates
            patterns_by_gap[gap - per_sequence * length].append(
                PackingPattern(lengths + (length,) * per_sequence, n_sequences)
            )
            remaining -= per_sequence * n_sequences
    return [
        pattern for gap in sorted(patterns_by_gap) for pattern in patterns_by_gap[gap]
    ]
