"""Test SimHash fingerprints and near-duplicate groups against brute-force pairwise comparison."""

import itertools
import random
import re
from functools import partial

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    load_sample_documents,
    write_data,
)
from tests.support import assert_rows_equal, rows
from textsieve.llm import components, hamming, queries, simhash
from textsieve.runtime import dataframe_from_rows, materialize


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def partition(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def brute_force_close_pairs(fingerprints, max_distance):
    pairs = itertools.combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def generate_clustered_fingerprints(seed):
    """Generate a dense cluster, chains of fingerprints and a few outliers.

    Neighbours in a chain differ by 4 or 5 bits: at or just above the Hamming distance threshold.
    """
    rng = random.Random(seed)
    centre = rng.getrandbits(64)
    noisy_bits = rng.sample(range(64), 22)
    fingerprints = {
        centre ^ sum(1 << b for b in noisy_bits if rng.random() < 0.4)
        for _ in range(300)
    }
    for _ in range(10):
        fingerprint = rng.getrandbits(64)
        for _ in range(15):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([4, 4, 5]))
            )
            fingerprints.add(fingerprint)
    return sorted({*fingerprints, 0, 15, 2**63, 2**64 - 1})


@pytest.mark.parametrize("budget", [0, 1, 4, 9])
def test_trie_join_finds_each_close_pair_once(budget, monkeypatch):
    monkeypatch.setattr(hamming, "PAIRS_AT_ONCE", 500)
    runs = [generate_clustered_fingerprints(1), [5], generate_clustered_fingerprints(2)]
    fingerprints = np.array([value for run in runs for value in run], np.uint64)
    tries = hamming.build_tries(fingerprints, np.cumsum([0, *map(len, runs[:-1])]))
    join_sides = zip(*hamming.find_close_pairs(tries, budget))
    left, right = (fingerprints[np.concatenate(side)].tolist() for side in join_sides)
    actual = [tuple(sorted(pair)) for pair in zip(left, right)]
    assert sorted(actual) == sorted(
        pair for run in runs for pair in brute_force_close_pairs(run, budget)
    )


@pytest.mark.parametrize("cell_rows", [20, 4096])
def test_splitting_skewed_cells_preserves_components(spark, cell_rows):
    fingerprints = (
        np.array(generate_clustered_fingerprints(3), np.uint64).view(np.int64).tolist()
    )
    fingerprints_df = materialize(
        dataframe_from_rows(
            spark, [(value,) for value in fingerprints], "fingerprint long"
        )
    )
    edges = rows(simhash.find_near_duplicate_edges(fingerprints_df, 4, cell_rows))
    assert partition(fingerprints, edges) == partition(
        fingerprints, brute_force_close_pairs(fingerprints, 4)
    )


@pytest.mark.parametrize(
    "small_graph, broadcast_limit", [(0, 1_000), (1_000, 1_000), (100, 0)]
)
def test_connected_components_on_chain_star_and_pairs(
    spark, monkeypatch, small_graph, broadcast_limit
):
    patched_join = partial(components.lookup_join, broadcast_limit=broadcast_limit)
    monkeypatch.setattr(components, "lookup_join", patched_join)
    edges = [(n, n + 1) for n in range(200)] + [
        (1_000, 1_000 + n) for n in range(1, 300)
    ]
    edges += [(-1, -2), (-2, -1), (-3, -4), (-9, -9)]
    edges_df = dataframe_from_rows(spark, edges, "a long, b long")
    labels = dict(rows(components.connected_components(edges_df, small_graph)))
    expected = partition({node for edge in edges for node in edge} - {-9}, edges[:-1])
    assert {
        n: frozenset(m for m in labels if labels[m] == labels[n]) for n in labels
    } == expected


def test_near_duplicate_groups_match_brute_force(spark, sample_dir, tmp_path):
    base_text = generate_text(1, 600)
    variants = [(2_000 + n, f"{base_text} v{n % 40}") for n in range(300)]
    docs = [*EDGE_CASE_DOCUMENTS, *variants, *load_sample_documents(spark, sample_dir)]
    fingerprints = [reference_fingerprint(text) for _, text in docs]
    groups = partition(fingerprints, brute_force_close_pairs(set(fingerprints), 4))

    def get_min_doc_id(fingerprint):
        member_ids = (
            i
            for (i, _), other in zip(docs, fingerprints)
            if other in groups[fingerprint]
        )
        return min((i for i in member_ids if i is not None), default=None)

    expected = [
        (i, f"{value:016x}", get_min_doc_id(value))
        for (i, _), value in zip(docs, fingerprints)
    ]
    assert_rows_equal(
        queries.group_near_duplicates(spark, write_data(spark, tmp_path, docs)),
        expected,
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, (None, "ONE"), (8, " one\n")], clashing=True
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = {row for row in EDGE_CASE_DOCUMENTS if row[0] not in (2, 3)}
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
