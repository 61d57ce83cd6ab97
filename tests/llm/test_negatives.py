"""Test Hilbert curve ordering, zone map block pruning, and mined triplets against brute force."""

import itertools
import math
import shutil
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from textsieve.llm import negatives, vector_blocks
from textsieve.llm.hilbert import hilbert_keys
from textsieve.runtime import dataframe_from_rows

SMALL_TILE_SETTINGS = negatives.Settings(tile_anchors=7, tile_blocks=5)
INVALID_EMBEDDINGS = [
    (None, [0.5, 0.5], 1),
    (900, None, 1),
    (910, [0.5, None], 1),
    (920, [math.nan, 0.5], 1),
    (930, [0.5, -math.inf], 1),
    (940, [0.5, 0.5], None),
]


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 5), (3, 3), (5, 2), (11, 1)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = list(map(bytes, hilbert_keys(cells, bits)))
    assert len(set(keys)) == len(cells)
    steps = np.diff(cells[sorted(range(len(cells)), key=keys.__getitem__)], axis=0)
    assert (np.abs(steps).sum(axis=1) == 1).all()


def make_quantised_df(spark, embeddings):
    df = dataframe_from_rows(
        spark, embeddings, "vec_id long, embedding array<double>, label int"
    )
    conflicting_cols = dict.fromkeys(
        ["vector", "key", "copy", "anchor", "group", "score"], F.lit("mine")
    )
    return vector_blocks.quantise(df.withColumns(conflicting_cols).repartition(3))


def run_negative_mining(spark, index_dir, embeddings, settings=SMALL_TILE_SETTINGS):
    vectors_df = make_quantised_df(spark, embeddings)
    index = vector_blocks.write_blocks(vectors_df, str(index_dir), block_rows=16)
    return negatives.mine_hard_negatives(
        vectors_df.filter("vec_id % 10 = 0"), index, settings
    )


def reference_triplets(embeddings, settings=SMALL_TILE_SETTINGS):
    vectors = [
        (i, [math.floor(256 * x) for x in xs], label) for i, xs, label in embeddings
    ]
    for anchor_id, anchor_vector, anchor_label in (
        row for row in vectors if row[0] % 10 == 0
    ):
        scored = [
            (sum(a * b for a, b in zip(anchor_vector, xs)), i, label)
            for i, xs, label in vectors
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        positives = [
            (s, i) for s, i, label in scored if label == anchor_label and i != anchor_id
        ]
        for score, positive_id in positives[: settings.positives]:
            low, high = settings.lowest_share * score, settings.highest_share * score
            hard_negatives = [
                (s, i)
                for s, i, label in scored
                if label != anchor_label and low <= s <= high
            ]
            for rank, (s, i) in enumerate(hard_negatives[: settings.negatives], 1):
                yield anchor_id, positive_id, rank, i, score, s


def generate_embeddings(count, dimensions, scale=1.0):
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(0, scale, (count, dimensions)).tolist()
    return list(zip(range(-20, count), vectors, rng.integers(0, 4, count).tolist()))


@pytest.mark.parametrize("dimensions, scale", [(2, 1), (3, 0.004), (40, 1), (4, 5e5)])
def test_triplets_match_brute_force_reference(spark, tmp_path, dimensions, scale):
    embeddings = generate_embeddings(300, dimensions, scale)
    expected = list(reference_triplets(embeddings))
    assert len(expected) > 100
    assert_rows_equal(run_negative_mining(spark, tmp_path, embeddings), expected)


def test_handles_edge_case_rows_and_heavily_duplicated_vector(spark, tmp_path):
    base_rows = generate_embeddings(200, 3)
    duplicate_vectors = [(300 + n, [1.0, -0.5, 0.25], n % 4) for n in range(100)]
    mixed_dimensions = [
        (500, [], 1),
        (510, [2.0], 2),
        (520, [1.0] * 5, 3),
        (530, [0.0] * 3, 0),
    ]
    duplicate_id_rows = [*base_rows[:12], (0, [0.1, 0.2, 0.3], 2)]
    embeddings = [
        *base_rows,
        *duplicate_vectors,
        *mixed_dimensions,
        *duplicate_id_rows,
        (540, [1.0, 1.0, 1.0], 99),
    ]
    settings = negatives.Settings(2, 4, Fraction(1, 3), Fraction(1), 9, 4)
    result_df = run_negative_mining(
        spark, tmp_path, embeddings + INVALID_EMBEDDINGS, settings
    )
    assert_rows_equal(result_df, reference_triplets(embeddings, settings))


@pytest.mark.parametrize(
    "embeddings", [[], INVALID_EMBEDDINGS, [(1, [0.5], 0), (2, [0.4], 1)]]
)
def test_returns_no_triplets_without_valid_rows_or_anchors(spark, tmp_path, embeddings):
    assert run_negative_mining(spark, tmp_path, embeddings).isEmpty()


def test_raises_when_scores_would_overflow(spark, tmp_path):
    with pytest.raises(Exception, match="smaller scale"):
        run_negative_mining(spark, tmp_path, generate_embeddings(30, 2, 1e9))


def test_zone_maps_prune_most_blocks_and_tied_duplicates(spark, tmp_path):
    embeddings = [
        *generate_embeddings(4_000, 2),
        *((5_000 + n, [9.0, 9.0], 1) for n in range(2_000)),
    ]
    index = vector_blocks.write_blocks(
        make_quantised_df(spark, embeddings), str(tmp_path), block_rows=20
    )
    zones = index.zones.toArrow()
    reader = vector_blocks.BlockReader(index.folder, 2)
    block_reads = []

    def search(min_score, max_score):
        anchor = {"anchor": 0, "vec_id": 0, "label": 0, "vector": [256, 256]}
        anchors = pa.Table.from_pylist(
            [anchor | {"floors": [min_score], "ceilings": [max_score]}]
        )
        block_reads.clear()
        matches = negatives.search_tile(
            anchors,
            zones,
            lambda *block: block_reads.append(block) or reader(*block),
            False,
            3,
        )
        return matches["found_id"].to_pylist()

    assert len(search(50_000, 100_000)) == 3 and len(block_reads) < len(zones) / 8
    assert search(0, 10**9) == [5_000, 5_001, 5_002] and len(block_reads) <= 2


@pytest.mark.parametrize("count", [0, 120])
def test_mines_copied_index_without_rebuilding(spark, tmp_path, count):
    embeddings = generate_embeddings(count, 3)
    vectors_df = make_quantised_df(spark, embeddings)
    original_index = vector_blocks.write_blocks(
        vectors_df, str(tmp_path / "built"), block_rows=16
    )
    copied_dir = shutil.copytree(tmp_path / "built", tmp_path / "shipped")
    index = vector_blocks.read_blocks(spark, str(copied_dir))
    assert index.folder.endswith("shipped") and np.array_equal(
        index.curve, original_index.curve
    )
    triplets_df = negatives.mine_hard_negatives(
        vectors_df.filter("vec_id % 10 = 0"), index, SMALL_TILE_SETTINGS
    )
    assert_rows_equal(triplets_df, reference_triplets(embeddings))
    with pytest.raises(FileNotFoundError, match="no finished index"):
        vector_blocks.read_blocks(spark, str(tmp_path))
