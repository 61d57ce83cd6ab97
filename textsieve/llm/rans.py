"""Range asymmetric numeral system (rANS) coding of integer ids with a static frequency table.

A block's ids are distributed round-robin across lanes. Each lane has a 64-bit state, and all lanes
share one interleaved stream of 32-bit words, so a few vectorised numpy operations advance them all.
"""

from functools import cached_property

import numpy as np

SCALE_BITS = 20
STATE_LOWER_BOUND = 1 << 31
WORD_BITS = 32

# Each lane stores eight bytes of state; with this many ids, that is about 1% of the block size.
IDS_PER_LANE = 512
MAX_LANES = 4096


class FrequencyTable:
    """Frequencies by id, quantised to ``2 ** SCALE_BITS`` slots. Ids without slots never occur."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self.first_slots = np.cumsum(self.frequencies) - self.frequencies

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        seen = counts > 0
        free_slots = (1 << SCALE_BITS) - int(seen.sum())
        if free_slots < 0 or not seen.any():
            raise ValueError(
                f"A table needs between 1 and {1 << SCALE_BITS} distinct ids"
            )
        frequencies = seen + counts.astype(np.int64) * free_slots // counts.sum()
        frequencies[counts.argmax()] += (1 << SCALE_BITS) - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def id_of_slot(self) -> np.ndarray:
        ids = np.arange(len(self.frequencies), dtype=np.int32)
        return np.repeat(ids, self.frequencies.astype(np.int64))


def encode(ids: np.ndarray, table: FrequencyTable) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``ids``, returning the decoder's initial lane states and the word stream it reads."""
    n_lanes = min(max(len(ids) // IDS_PER_LANE, 1), MAX_LANES)
    states = np.full(n_lanes, STATE_LOWER_BOUND, np.uint64)
    words = [np.empty(0, np.uint32)]
    for start in reversed(range(0, len(ids), n_lanes)):
        step_ids = ids[start : start + n_lanes]
        state = states[: len(step_ids)]
        frequency = table.frequencies.take(step_ids)
        overflow_lanes = np.flatnonzero(state >= frequency << (63 - SCALE_BITS))
        words.append(state[overflow_lanes].astype(np.uint32))
        state[overflow_lanes] >>= WORD_BITS
        quotient, remainder = np.divmod(state, frequency)
        state[:] = (
            (quotient << SCALE_BITS) + remainder + table.first_slots.take(step_ids)
        )
    return states, np.concatenate(words[::-1])


def decode(
    states: np.ndarray, words: np.ndarray, count: int, table: FrequencyTable
) -> np.ndarray:
    """Decode ``count`` ids from the ``states`` and ``words`` produced by :func:`encode`."""
    states = states.copy()
    ids = np.empty(count, np.int32)
    words_read = 0
    for start in range(0, count, len(states)):
        state = states[: count - start]
        slot = state & (1 << SCALE_BITS) - 1
        step_ids = ids[start : start + len(state)] = table.id_of_slot.take(
            slot.view(np.int64)
        )
        state >>= SCALE_BITS
        state *= table.frequencies.take(step_ids)
        state += slot - table.first_slots.take(step_ids)
        underflow_lanes = np.flatnonzero(state < STATE_LOWER_BOUND)
        state[underflow_lanes] = (
            state[underflow_lanes] << WORD_BITS
            | words[words_read : words_read + len(underflow_lanes)]
        )
        words_read += len(underflow_lanes)
    if words_read != len(words) or (states != STATE_LOWER_BOUND).any():
        raise ValueError("The block does not decode under this frequency table")
    return ids
