"""Rank-based byte-level BPE that produces the same tokens as tiktoken.

Each pre-tokenised piece has a segment tree over its byte positions. A leaf holds the rank of the
pair starting at that position, so the root is the leftmost lowest-ranked pair. A merge updates
three leaves, each in logarithmic time, so a piece of n bytes takes O(n log n) in the worst case.
Pieces of similar length are batched into one numpy array to vectorise the tree updates.
"""

import base64
import itertools
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.llm.batches import (
    to_list_array,
    from_raw_bytes,
    lengths_to_offsets,
    to_raw_bytes,
    with_computed_columns,
)
from textsieve.llm.chunks import SPLIT_PATTERN, ChunkEncoder, concatenate_lists
from textsieve.llm.rows import text_or_empty
from textsieve.llm.unicode_classes import expand_unicode_classes

# Sentinel for both a missing token and the rank of a pair that cannot be merged.
NO_RANK = (1 << 31) - 1
POSITION_BITS = 32
LEAVES_PER_BATCH = 1 << 18


class BytePairCodec:
    """BPE encoder and decoder. ``ranks`` also serve as token ids and must cover all 256 bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.large_binary()
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        pairs = sorted(
            (ranks[token[:split]] << POSITION_BITS | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        sentinel = (NO_RANK << POSITION_BITS | NO_RANK, NO_RANK)
        self._pairs, self._merged = np.array([*pairs, sentinel]).T.copy()
        self._split = re.compile(expand_unicode_classes(SPLIT_PATTERN)).findall
        self.encode = ChunkEncoder(self._encode_chunks)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. Null or out-of-vocabulary ids raise an error."""
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count:
            raise ValueError(
                "Cannot decode an id that is null or not in the vocabulary"
            )
        data, offsets = to_raw_bytes(tokens)
        bounds = ids.offsets.to_numpy()
        return from_raw_bytes(data, offsets[bounds - bounds[0]])

    def _encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        chunk_pieces = list(map(self._split, chunks))
        pieces = pa.array(
            list(itertools.chain.from_iterable(chunk_pieces)), pa.large_string()
        )
        return concatenate_lists(
            self._encode_pieces(pieces),
            lengths_to_offsets(list(map(len, chunk_pieces))),
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        data, offsets = to_raw_bytes(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        # Id of the token starting at each byte position. Pieces in the vocabulary skip merging.
        ids = np.full(len(data), NO_RANK, np.int32)
        piece_ids = pc.index_in(pieces.cast(pa.large_binary()), value_set=self._tokens)
        ids[starts] = piece_ids.fill_null(NO_RANK).to_numpy()
        depths = np.where(ids[starts] == NO_RANK, np.frexp(lengths + 1)[1], 0)
        for depth in np.unique(depths[depths > 0]).tolist():
            piece_indices = np.flatnonzero(depths == depth)
            # Pad each piece with empty leaves on both sides so every byte has two neighbours.
            position = np.arange(1 << depth) - 1
            batch_size = max(LEAVES_PER_BATCH >> depth, 1)
            for batch in np.split(
                piece_indices, range(batch_size, len(piece_indices), batch_size)
            ):
                in_piece = (position >= 0) & (position < lengths[batch, None])
                byte_indices = (starts[batch, None] + position)[in_piece]
                tokens = np.full(in_piece.shape, NO_RANK)
                tokens[in_piece] = self._byte_ids[data[byte_indices]]
                ids[byte_indices] = self._merge(tokens, depth)[in_piece]
        is_token_start = ids != NO_RANK
        return to_list_array(
            ids[is_token_start], lengths_to_offsets(is_token_start)[offsets]
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << POSITION_BITS | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], NO_RANK)

    def _merge(self, rows: np.ndarray, depth: int) -> np.ndarray:
        """Apply BPE merges to each row until none remain. Vacated positions become ``NO_RANK``."""
        tokens = rows.ravel()
        position = np.arange(len(tokens))
        prev_index = position - 1
        next_index = position + 1
        forest = MinSegmentForest(self._rank(tokens, np.roll(tokens, -1)), depth)
        active_trees = np.arange(len(rows))
        while True:
            rank, left = forest.minimum(active_trees)
            can_merge = rank != NO_RANK
            if not can_merge.any():
                return tokens.reshape(rows.shape)
            active_trees = active_trees[can_merge]
            rank = rank[can_merge]
            left = left[can_merge]
            previous = prev_index[left]
            right = next_index[left]
            following = next_index[right]
            tokens[left], tokens[right] = rank, NO_RANK
            next_index[left], prev_index[following] = following, left
            forest.update(right, NO_RANK)
            forest.update(left, self._rank(rank, tokens[following]))
            forest.update(previous, self._rank(tokens[previous], rank))


class MinSegmentForest:
    """Segment trees over consecutive blocks of ``2 ** depth`` values, stored level by level.

    Each node packs its minimum value into the high bits and that value's position into the low
    bits, so ties resolve to the leftmost position.
    """

    def __init__(self, values: np.ndarray, depth: int):
        levels = [values << POSITION_BITS | np.arange(len(values))]
        for _ in range(depth):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        self._nodes = np.concatenate(levels)
        self._level_starts = lengths_to_offsets(list(map(len, levels)))[:-1, None]
        self._heights = np.arange(depth + 1)[:, None]

    def minimum(self, tree_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        roots = self._nodes[self._level_starts[-1] + tree_indices]
        return roots >> POSITION_BITS, roots & (1 << POSITION_BITS) - 1

    def update(self, positions: np.ndarray, values: np.ndarray | int) -> None:
        """Set at most one leaf per tree and recompute its ancestors from the siblings on its path."""
        path = self._level_starts + (positions >> self._heights)
        candidates = np.empty_like(path)
        candidates[0] = values << POSITION_BITS | positions
        candidates[1:] = self._nodes[path[:-1] ^ 1]
        self._nodes[path] = np.minimum.accumulate(candidates)


@lru_cache(maxsize=1)
def load_codec(rank_file: bytes) -> BytePairCodec:
    """Build a codec from the contents of a ``.tiktoken`` file, cached per Python worker."""
    lines = map(bytes.split, filter(bytes.strip, rank_file.splitlines()))
    return BytePairCodec({base64.b64decode(token): int(rank) for token, rank in lines})


def encode_texts(
    docs_df: DataFrame,
    ranks_path: str,
    text_col: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Tokenise each full text into an ``ids`` column, without special tokens or a shuffle.

    With ``round_trip``, also add ``decoded``, the bytes those ids decode to. Null or empty texts
    produce no ids, and empty input produces no rows. All rows and other columns are preserved,
    but existing columns with an output name are replaced. A long text needs tens of times its
    size in memory. ``ranks_path`` only has to be readable on the driver.
    """
    rank_file = Path(ranks_path).read_bytes()

    def encode(texts: pa.Array) -> list[pa.Array]:
        codec = load_codec(rank_file)
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)] if round_trip else [ids]

    schema = "ids array<int>, decoded binary" if round_trip else "ids array<int>"
    return with_computed_columns(docs_df, text_or_empty(text_col), encode, schema)


def decode_ids(
    encoded_df: DataFrame, ranks_path: str, ids_col: str = "ids"
) -> DataFrame:
    """Add or replace ``decoded`` with each row's decoded ids. Null lists decode to empty bytes."""
    rank_file = Path(ranks_path).read_bytes()
    id_lists = F.coalesce(F.col(ids_col), F.array()).cast("array<int>")
    return with_computed_columns(
        encoded_df,
        id_lists,
        lambda batch: [load_codec(rank_file).decode(batch)],
        "decoded binary",
    )
