"""Find 64-bit values within a small Hamming distance using a binary trie self-join."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from textsieve.llm.components import find_component_roots

PAIRS_AT_ONCE = 1 << 18


class Tries(NamedTuple):
    """Path-compressed tries over ``n`` sorted values. Node ``i < n`` is the leaf for value ``i``.

    All values under a node match its ``value`` except in the low bits masked by ``open_bits``.
    """

    value: np.ndarray
    open_bits: np.ndarray
    left: np.ndarray
    right: np.ndarray


def _smear_bits_right(bits: np.ndarray) -> np.ndarray:
    """Return a mask covering the highest set bit and all lower bits."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits | bits >> shift
    return bits


def build_tries(values: np.ndarray, run_starts: np.ndarray) -> Tries:
    """Build one trie per run of distinct, ascending ``values``, delimited by ``run_starts``."""
    n = len(values)
    # Split each node between the adjacent values with the most significant differing bit.
    split_bits = np.bitwise_count(
        _smear_bits_right(values ^ np.roll(values, -1))
    ).astype(np.int64)
    split_keys = split_bits << 32 | np.arange(1, n + 1)
    tries = Tries(
        np.tile(values, 2), np.zeros(2 * n, np.uint64), *np.zeros((2, 2 * n), np.int64)
    )
    low = run_starts
    high = np.append(run_starts[1:], n)
    low, high = low[high - low > 1], high[high - low > 1]
    nodes = n + np.arange(len(low))
    while len(nodes):
        split = np.maximum.reduceat(
            split_keys, np.column_stack([low, high - 1]).ravel()
        )[::2]
        split &= 0xFFFFFFFF
        tries.value[nodes] = values[low]
        tries.open_bits[nodes] = _smear_bits_right(values[low] ^ values[high - 1])
        low = np.column_stack([low, split]).ravel()
        high = np.column_stack([split, high]).ravel()
        is_internal = high - low > 1
        children = np.where(is_internal, nodes[-1] + np.cumsum(is_internal), low)
        tries.left[nodes], tries.right[nodes] = children[::2], children[1::2]
        nodes = children[is_internal]
        low = low[is_internal]
        high = high[is_internal]
    return tries


def find_close_pairs(
    tries: Tries, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of leaf pairs from the same trie that differ in at most ``max_distance`` bits.

    Two leaves have exactly one lowest common ancestor, so the search starts from each node's pair
    of children. A pair's distance is measured over the bits fixed in both nodes and never decreases
    with depth. Pairs over ``max_distance`` are pruned; otherwise the node with more open bits is
    expanded.
    """
    is_internal = tries.open_bits > 0
    stack = [(tries.left[is_internal], tries.right[is_internal])]
    while stack:
        a, b = stack.pop()
        if len(a) > PAIRS_AT_ONCE:
            stack.extend(zip(np.array_split(a, 2), np.array_split(b, 2)))
            continue
        open_a = tries.open_bits[a]
        open_b = tries.open_bits[b]
        open_mask = open_a | open_b
        is_close = (
            np.bitwise_count((tries.value[a] ^ tries.value[b]) & ~open_mask)
            <= max_distance
        )
        is_leaf_pair = open_mask == 0
        yield a[is_close & is_leaf_pair], b[is_close & is_leaf_pair]
        if len(to_expand := np.flatnonzero(is_close & ~is_leaf_pair)):
            a = a[to_expand]
            b = b[to_expand]
            a_is_larger = open_a[to_expand] >= open_b[to_expand]
            larger = np.where(a_is_larger, a, b)
            smaller = np.where(a_is_larger, b, a)
            stack.append(
                (
                    np.append(tries.left[larger], tries.right[larger]),
                    np.tile(smaller, 2),
                )
            )


def find_spanning_edges(
    values: np.ndarray, run_starts: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most one edge per value, preserving the connected components of the close pairs."""
    unique_values, node_ids = np.unique(values, return_inverse=True)
    pairs = find_close_pairs(build_tries(values, run_starts), max_distance)
    roots = find_component_roots(
        len(unique_values), ((node_ids[a], node_ids[b]) for a, b in pairs)
    )
    is_non_root = roots != np.arange(len(unique_values))
    return unique_values[is_non_root], unique_values[roots[is_non_root]]
