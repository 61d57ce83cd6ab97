"""Chunk-level token caching for tokenizers that use GPT-2 pre-tokenisation.

The GPT-2 pattern never joins an ASCII letter to a following ASCII non-letter, and always starts a
new piece at the last space before a word. Splitting text into chunks at those boundaries leaves
the tokens unchanged, and most chunks are cache hits.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from textsieve.llm.batches import to_list_array, from_raw_bytes, to_raw_bytes

# Pre-tokenisation pattern used by GPT-2-style byte-level tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Cache size limit per worker. When exceeded, all but the current batch's chunks are evicted.
MEMORY_BYTES = 48 << 20

# Possible leading bytes of a UTF-8 whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))


def split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of chunks and the offsets delimiting each text's chunks."""
    data, bounds = to_raw_bytes(texts)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_MAY_BE_SPACE.take(data[1:])
    is_boundary[bounds - 1] = False
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[bounds] = True
    offsets = np.flatnonzero(is_boundary)
    return from_raw_bytes(data, offsets), np.searchsorted(offsets, bounds)


def concatenate_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``offsets``."""
    value_offsets = lists.offsets.to_numpy()
    return to_list_array(lists.flatten(), value_offsets[offsets] - value_offsets[0])


class ChunkEncoder:
    """Caching text encoder that calls ``encode_chunks`` only for cache misses."""

    def __init__(
        self,
        encode_chunks: Callable[[list[str]], pa.ListArray],
        memory_bytes: int = MEMORY_BYTES,
    ):
        self._encode_chunks = encode_chunks
        self._memory_bytes = memory_bytes
        self._chunks = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        chunks, offsets = split_into_chunks(texts)
        dict_array = chunks.dictionary_encode()
        return concatenate_lists(
            self._look_up(dict_array.dictionary).take(dict_array.indices), offsets
        )

    def _look_up(self, distinct_chunks: pa.Array) -> pa.ListArray:
        # Build the hash table on the smaller side to avoid rebuilding one for the whole cache.
        input_indices = (
            pc.index_in(self._chunks, value_set=distinct_chunks)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[input_indices[hits]] = hits
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
            new_chunks = distinct_chunks.take(misses)
            new_ids = self._encode_chunks(
                new_chunks.cast(pa.large_string()).to_pylist()
            )
            self._chunks = pa.concat_arrays([self._chunks, new_chunks])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        token_ids = self._ids.take(cache_indices)
        if self._chunks.nbytes + self._ids.nbytes > self._memory_bytes:
            self._chunks, self._ids = distinct_chunks, token_ids
        return token_ids
