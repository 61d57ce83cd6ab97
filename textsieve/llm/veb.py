"""A bounded-height Merkle tree stored as a single array in van Emde Boas layout.

The tree is split at half its height. The top subtree is stored first, followed by each bottom
subtree, all laid out recursively. A root-to-leaf path therefore touches few cache lines, pages or
disk blocks regardless of their size, and node addresses are computed without pointers.
"""

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa

from textsieve.llm.batches import from_raw_bytes, lengths_to_offsets

DIGEST_BYTES = 32


def tree_size(levels: int, arity: int) -> int:
    return (arity**levels - 1) // (arity - 1)


def node_address(depth: int, index: np.ndarray, levels: int, arity: int) -> np.ndarray:
    """Return the array positions of nodes ``index`` at ``depth`` in a tree of ``levels`` levels."""
    if levels == 1:
        return np.zeros_like(index)
    top_levels = levels // 2
    bottom_levels = levels - levels // 2
    if depth < top_levels:
        return node_address(depth, index, top_levels, arity)
    subtree, local_index = np.divmod(index, arity ** (depth - top_levels))
    start = tree_size(top_levels, arity) + subtree * tree_size(bottom_levels, arity)
    return start + node_address(depth - top_levels, local_index, bottom_levels, arity)


@lru_cache(maxsize=256)
def _level_addresses(depth: int, levels: int, arity: int) -> np.ndarray:
    return node_address(depth, np.arange(arity**depth), levels, arity)


def tree_height(n_leaves: int, arity: int) -> int:
    """Return the minimum height of a tree with the given ``arity`` and ``n_leaves`` leaves."""
    height = 0
    while arity**height < n_leaves:
        height += 1
    return height


def _as_hex(digests: np.ndarray) -> bytes:
    return digests.tobytes().hex().encode()


class HashTree:
    """Each parent is the SHA-256 of its children in hex. Nodes past the last leaf stay zero."""

    def __init__(
        self, nodes: bytes | bytearray, n_leaves: int, height: int, arity: int
    ):
        self.nodes = np.frombuffer(nodes, np.uint8).reshape(-1, DIGEST_BYTES)
        self.n_leaves = n_leaves
        self.height = height
        self.arity = arity

    @classmethod
    def build(cls, leaves: np.ndarray, height: int, arity: int) -> "HashTree":
        """Build the tree bottom-up and in place from leaf digests, one per row."""
        nodes = bytearray(tree_size(height + 1, arity) * DIGEST_BYTES)
        tree = cls(nodes, len(leaves), height, arity)
        step = 2 * DIGEST_BYTES * arity
        tree.nodes[tree.level(0)] = leaves
        for level in range(1, height + 1):
            children = _as_hex(tree.nodes[tree.level(level - 1)])
            hashes = (
                hashlib.sha256(children[i : i + step])
                for i in range(0, len(children), step)
            )
            parents = np.frombuffer(b"".join(h.digest() for h in hashes), np.uint8)
            tree.nodes[tree.level(level)] = parents.reshape(-1, DIGEST_BYTES)
        return tree

    @property
    def root(self) -> bytes:
        return self.nodes[0].tobytes()

    def level(self, above_leaves: int) -> np.ndarray:
        """Return the addresses of the populated nodes on one level, from left to right."""
        width = -(-self.n_leaves // self.arity**above_leaves)
        return _level_addresses(
            self.height - above_leaves, self.height + 1, self.arity
        )[:width]

    def siblings(self, leaves: np.ndarray, above_leaves: int) -> pa.StructArray:
        """Return sibling hex digests ``before`` and ``after`` each leaf's ancestor on one level."""
        addresses = self.level(above_leaves)
        ancestor = leaves[:, None] // self.arity**above_leaves
        group = ancestor - ancestor % self.arity + np.arange(self.arity)

        def join_hex(mask: np.ndarray) -> pa.Array:
            hex_bytes = np.frombuffer(
                _as_hex(self.nodes[addresses[group[mask]]]), np.uint8
            )
            offsets = lengths_to_offsets(mask.sum(axis=1) * 2 * DIGEST_BYTES)
            return from_raw_bytes(hex_bytes, offsets).cast(pa.string())

        sides = join_hex(group < ancestor), join_hex(
            (ancestor < group) & (group < len(addresses))
        )
        return pa.StructArray.from_arrays(sides, ["before", "after"])
