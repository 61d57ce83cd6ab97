"""Test BPE against tiktoken, and token files against the tokenizers library and by round trip."""

import base64
import hashlib
import itertools
import json
import shutil
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    load_reference_encoder,
    load_sample_documents,
    tokenizer_file,
    write_data,
)
from tests.support import assert_rows_equal, rows
from textsieve.llm import bpe, encoders, queries, rans, token_files
from textsieve.llm.chunks import SPLIT_PATTERN, ChunkEncoder

RANKS = tokenizer_file("byte_bpe_50k.tiktoken")
TOKENIZER = tokenizer_file("byte_bpe_50k.json")
WORD_TOKENIZER = tokenizer_file("word_bpe_49k.json")
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85  　aAzé日😀1٣'st.,_@[`{",
    "  ",
    "'ll",
    "<|endoftext|>",
]
EDGE_CASE_FRAGMENTS += [*"\u0301\u0338=İΣJ\u030c\u088f"]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join), max_size=8
)


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def read_ranks(path):
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@pytest.fixture(scope="module")
def encode_ordinary():
    return make_tiktoken_encoding(read_ranks(RANKS)).encode_ordinary


@pytest.fixture(scope="module")
def tokenise():
    return load_reference_encoder(TOKENIZER)


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_chunked_encoding_matches_reference(encode_ordinary, tokenise, texts):
    array = pa.array(["not this one", *texts], pa.string())[1:]
    codec = bpe.load_codec(Path(RANKS).read_bytes())
    assert codec.encode(array).to_pylist() == list(map(encode_ordinary, texts))
    encoder = encoders.load_encoder(Path(TOKENIZER).read_text(encoding="utf-8"))
    assert encoder(array).to_pylist() == list(map(tokenise, texts))


@pytest.fixture(scope="module")
def tokenise_words():
    return load_reference_encoder(WORD_TOKENIZER)


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_batched_word_encoding_matches_reference(tokenise_words, texts):
    encoder = encoders.load_encoder(Path(WORD_TOKENIZER).read_text(encoding="utf-8"))
    array = pa.array(["not this one", *texts], pa.string())[1:]
    assert encoder(array).to_pylist() == list(map(tokenise_words, texts))


def test_unknown_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(Path(TOKENIZER).read_text(encoding="utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "other.json").write_text(json.dumps(config))
    texts = ["", "one,two.three", "".join(EDGE_CASE_FRAGMENTS)]
    encoded = encoders.load_encoder(path.read_text())(pa.array(texts))
    assert encoded.to_pylist() == list(map(load_reference_encoder(str(path)), texts))


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=20),
    st.lists(st.text("ab", max_size=70), max_size=5),
)
def test_merge_ties_and_unreachable_tokens_match_tiktoken(tokens, texts):
    vocabulary = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    encoded = bpe.BytePairCodec(ranks).encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == list(
        map(make_tiktoken_encoding(ranks).encode_ordinary, texts)
    )


def test_pretokenization_matches_tiktoken_for_every_code_point():
    """Each adjacent character merges with any byte, so token IDs expose every split boundary."""
    single_bytes = [bytes([byte]) for byte in range(256)]
    byte_pairs = [
        pair
        for byte in single_bytes
        for pair in (b"a" + byte, b"1" + byte, byte + b"'")
    ]
    ranks = {
        token: rank
        for rank, token in enumerate(dict.fromkeys([*single_bytes, *byte_pairs]))
    }
    codec = bpe.BytePairCodec(ranks)
    reference_encode = make_tiktoken_encoding(ranks).encode_ordinary
    for start in [*range(0, 0xD800, 2048), *range(0xE000, 0x110000, 2048)]:
        text = "".join(f"a{c}1{c}'s" for c in map(chr, range(start, start + 2048)))
        assert codec._encode_chunks([text]).to_pylist() == [
            reference_encode(text)
        ], hex(start)


def test_chunk_cache_eviction_does_not_change_results():
    def encode_as_lengths(chunks):
        return pa.array([[len(chunk)] for chunk in chunks], pa.list_(pa.int32()))

    encoder = ChunkEncoder(encode_as_lengths, memory_bytes=1)
    for text, expected in [("ab cde", [2, 4]), ("x cde", [1, 4]), ("ab", [2])]:
        assert encoder(pa.array([text])).to_pylist() == [expected]


def test_encode_documents_matches_tiktoken(
    spark, sample_dir, tmp_path, encode_ordinary
):
    def build_expected_row(doc_id, text):
        ids = encode_ordinary(text or "")
        hash_inputs = " ".join(map(str, ids)), text or ""
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(s.encode()).hexdigest() for s in hash_inputs),
        )

    docs = [
        *EDGE_CASE_DOCUMENTS,
        (8, "ab" * 3_000),
        *load_sample_documents(spark, sample_dir),
    ]
    result_df = queries.encode_documents(spark, write_data(spark, tmp_path, docs))
    assert_rows_equal(result_df, itertools.starmap(build_expected_row, docs))


def test_decode_restores_original_bytes_and_rejects_unknown_ids(spark):
    ranks_path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded_df = bpe.encode_texts(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS, clashing=True), ranks_path
    )
    decoded_df = bpe.decode_ids(encoded_df, ranks_path).select(
        "doc_id", "decoded", "_computed"
    )
    assert_rows_equal(
        decoded_df,
        [(i, (text or "").encode(), "mine") for i, text in EDGE_CASE_DOCUMENTS],
    )
    assert_rows_equal(
        bpe.decode_ids(spark.sql("SELECT NULL AS ids"), ranks_path), [(None, b"")]
    )
    with pytest.raises(Exception, match="out of bounds"):
        bpe.decode_ids(spark.sql("SELECT array(99999999) AS ids"), ranks_path).collect()


@pytest.mark.parametrize("count", [1, 511, 512, 1_025, 300_001])
@pytest.mark.parametrize("alphabet", [1, 2, 70_000])
def test_rans_round_trips_and_compresses_near_entropy_bound(count, alphabet):
    ids = (np.random.default_rng(count).zipf(1.3, count) % alphabet).astype(np.int32)
    counts = np.bincount(ids)
    table = rans.FrequencyTable.from_counts(counts)
    states, words = rans.encode(ids, table)
    assert np.array_equal(rans.decode(states, words, count, table), ids)
    assert words.nbytes <= 1.01 * -np.log2(counts[ids] / count).sum() / 8 + 4


# Different texts with the same doc_id may appear in either order, so include only one of them.
@pytest.mark.parametrize(
    "pairs", [EDGE_CASE_DOCUMENTS[:7] + EDGE_CASE_DOCUMENTS[8:], []]
)
def test_token_files_contain_all_documents_in_order(spark, tmp_path, tokenise, pairs):
    expected, offset = [], 0
    for doc_id, text in sorted(pairs, key=lambda pair: (pair[0] is not None, pair[0])):
        ids = np.array([*tokenise(text), 0], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_rows_equal(
        queries.pack_token_ids(spark, write_data(spark, tmp_path, pairs)), expected
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_blocks_decode_independently_and_corruption_is_detected(
    spark, sample_dir, tmp_path, name
):
    docs = load_sample_documents(spark, sample_dir)[:200]
    output_dir = str(tmp_path / "tokens")
    docs_df = make_documents_df(spark, docs[::-1])
    encode = load_reference_encoder(tokenizer_file(name))
    blocks_df = token_files.write_token_files(
        docs_df, output_dir, tokenizer_file(name), 7, 20_000, 2_000
    )
    assert blocks_df.count() > 20
    encoded_docs = [[*encode(text), 7] for _, text in docs]
    offsets = itertools.accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (i, offset, len(ids), ids)
        for (i, _), offset, ids in zip(docs, offsets, encoded_docs)
    ]
    assert rows(token_files.read_token_files(spark, output_dir)) == expected

    # Flip one bit to trigger a checksum failure.
    path = next(Path(output_dir).glob("*.rans"))
    content = bytearray(path.read_bytes())
    content[-9] ^= 1
    path.write_bytes(content)
    with pytest.raises(Exception, match="checksum"):
        token_files.read_token_files(spark, output_dir).collect()


def test_token_files_order_duplicate_ids_deterministically_and_are_relocatable(
    spark, tmp_path, tokenise
):
    def write_and_read(docs, dir_name):
        token_files.write_token_files(
            make_documents_df(spark, docs), str(tmp_path / dir_name), TOKENIZER, 0
        )
        return rows(token_files.read_token_files(spark, str(tmp_path / dir_name)))

    docs = [(6, f"text {n} under one id") for n in range(9)]
    stored_rows = write_and_read(docs, "first")
    assert write_and_read(docs[::-1], "second") == stored_rows
    assert sorted(row[3] for row in stored_rows) == sorted(
        [*tokenise(text), 0] for _, text in docs
    )

    shutil.copytree(tmp_path / "first", tmp_path / "copy")
    for original_path in (tmp_path / "first").glob("*.rans"):
        original_path.write_bytes(b"")
    assert (
        rows(token_files.read_token_files(spark, str(tmp_path / "copy"))) == stored_rows
    )
