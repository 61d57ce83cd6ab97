"""Test packing plans against brute force and best fit, and sequences against `tokenizers`."""

import itertools
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    load_reference_encoder,
    load_sample_documents,
    tokenizer_file,
    write_data,
)
from tests.support import assert_rows_equal, rows
from textsieve.llm import complements, packing, queries
from textsieve.runtime import materialize

TOKENIZER = tokenizer_file("word_bpe_49k.json")
CAPACITY = 30
LENGTHS = st.lists(st.integers(1, CAPACITY), max_size=40)


def length_histogram(lengths, capacity=CAPACITY):
    return np.bincount(np.array(lengths, int), minlength=capacity + 1)


def expand_patterns(patterns):
    return [pattern.lengths for pattern in patterns for _ in range(pattern.repeats)]


def reference_best_fit(lengths):
    bin_sizes = []
    for length in sorted(lengths, reverse=True):
        best_size = max(
            (size for size in bin_sizes if size + length <= CAPACITY), default=0
        )
        if best_size:
            bin_sizes.remove(best_size)
        bin_sizes.append(best_size + length)
    return sorted(bin_sizes)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, CAPACITY), max_size=9), LENGTHS)
def test_sum_index_finds_smallest_complement_if_one_exists(available, consumed):
    index = complements.SumIndex(length_histogram(available + consumed))
    for length, count in Counter(consumed).items():
        index.add(length, -count)
    subsets = [
        subset for n in range(4) for subset in itertools.combinations(available, n)
    ]
    for gap in range(CAPACITY + 1):
        found = index.complement(gap)
        min_size = min(
            (len(subset) for subset in subsets if sum(subset) == gap), default=None
        )
        assert (found is None) == (min_size is None)
        if found is not None:
            assert (sum(found), len(found)) == (gap, min_size) and Counter(
                found
            ) <= Counter(available)


@settings(max_examples=200, deadline=None)
@given(LENGTHS)
def test_batched_best_fit_matches_reference(lengths):
    sequences = expand_patterns(
        complements.best_fit_decreasing(Counter(lengths), CAPACITY)
    )
    assert sorted(map(sum, sequences)) == reference_best_fit(lengths)


@settings(max_examples=200, deadline=None)
@given(LENGTHS)
def test_plan_assigns_each_piece_once_within_capacity(lengths):
    sequences = expand_patterns(complements.plan_sequences(length_histogram(lengths)))
    assert sorted(itertools.chain(*sequences)) == sorted(lengths)
    assert all(0 < sum(sequence) <= CAPACITY for sequence in sequences)


@pytest.mark.parametrize("full", [(12, 9, 9), (9, 8, 7, 6)])
def test_pair_and_triple_complements_outperform_best_fit(full):
    lengths = list(full) * 60
    sequences = expand_patterns(complements.plan_sequences(length_histogram(lengths)))
    assert len(sequences) == 60 < len(reference_best_fit(lengths))


def test_plan_for_trillion_pieces_is_compact_with_minimal_padding():
    lengths = (
        np.random.default_rng(1).lognormal(6.3, 0.9, 100_000).astype(int) % 2048 + 1
    )
    plan = complements.plan_sequences(length_histogram(lengths, 2048) * 10**7)
    assert len(plan) < 10_000
    assert (
        sum(pattern.repeats for pattern in plan) * 2048 < 1.0001 * lengths.sum() * 10**7
    )


@pytest.mark.parametrize("with_rows", [True, False])
def test_packs_each_piece_once_without_gaps(spark, sample_dir, tmp_path, with_rows):
    boundary_docs = [(50 + n, "a " * n) for n in (2046, 2047, 2048, 4095)]
    docs = [
        *EDGE_CASE_DOCUMENTS,
        *boundary_docs,
        *load_sample_documents(spark, sample_dir),
    ] * with_rows
    encode = load_reference_encoder(TOKENIZER)
    expected = []
    for doc_id, text in docs:
        ids = np.array([*encode(text), 0], "<u4")
        for piece, piece_tokens in enumerate(
            np.split(ids, range(2048, len(ids), 2048))
        ):
            expected.append(
                (
                    doc_id,
                    piece,
                    2048 * piece,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    table = queries.pack_sequences(spark, write_data(spark, tmp_path, docs)).toArrow()
    assert_rows_equal(table.select(range(5)), expected)

    token_counts = Counter()
    for sequence_id, offset, length in rows(
        table.select(["sequence_id", "offset", "length"])
    ):
        assert offset == token_counts[sequence_id] and offset + length <= 2048
        token_counts[sequence_id] += length
    assert sorted(token_counts) == list(range(-(-token_counts.total() // 2048)))


def test_packs_equal_length_pieces_across_partitions(spark, tmp_path):
    docs = [(n, "a b" if n % 3 else "c " * (n % 7)) for n in range(900)]
    docs_df = make_documents_df(spark, docs).repartition(9)
    sequences_df = packing.pack_documents(
        docs_df, str(tmp_path), TOKENIZER, 5, sequence_tokens=12
    )
    encode = load_reference_encoder(TOKENIZER)
    seen_doc_ids = []
    for _, pieces, ids in sequences_df.collect():
        expected = [i for piece in pieces for i in [*encode(docs[piece.doc_id][1]), 5]]
        assert np.frombuffer(ids, "<u4").tolist() == expected and len(expected) <= 12
        seen_doc_ids += [piece.doc_id for piece in pieces]
    assert sorted(seen_doc_ids) == list(range(900))
    assert sequences_df.count() == -(
        -sum(len(encode(text)) + 1 for _, text in docs) // 12
    )


def test_pad_sequences_preserves_piece_boundaries(spark, tmp_path):
    docs = [(None, None), (0, ""), *((n, "a b c " * n) for n in (1, 1, 2, 2, 2, 9))]
    packed_df = packing.pack_documents(
        make_documents_df(spark, docs), str(tmp_path), TOKENIZER, 5, 12
    )
    sequences_df = materialize(packed_df)
    expected = []
    for sequence_id, pieces, ids in sequences_df.collect():
        positions = [
            (n, i) for n, piece in enumerate(pieces, 1) for i in range(piece.length)
        ]
        tokens = [
            (i, *pos) for i, pos in zip(np.frombuffer(ids, "<u4").tolist(), positions)
        ]
        tokens += [(-1, 0, 0)] * (12 - len(tokens))
        expected.append((sequence_id, *map(list, zip(*tokens))))
    assert any(-1 in row[1] for row in expected) and any(
        2 in row[2] for row in expected
    )
    assert_rows_equal(packing.pad_sequences(sequences_df, -1, 12), expected)
    assert packing.pad_sequences(
        sequences_df.filter("sequence_id < 0"), -1, 12
    ).isEmpty()
    with pytest.raises(PythonException, match="more than 11"):
        packing.pad_sequences(sequences_df, -1, 11).collect()
