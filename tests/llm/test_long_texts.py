"""Test that a 2 MB text is processed without truncation. The credentials are fake."""

import pytest

from tests.llm.support import (
    load_reference_encoder,
    generate_text,
    tokenizer_file,
    write_data,
)
from tests.llm.test_merkle import plain_leaf
from tests.support import assert_rows_equal
from textsieve.llm import merkle, queries

BENCHMARK_ITEM = generate_text(2, 30)
LONG_TEXT = f"{generate_text(1, 300_000)} MIT license jane@example.com password=made-up-1 {BENCHMARK_ITEM}"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_data(
        spark,
        tmp_path_factory.mktemp("long"),
        [(1, LONG_TEXT)],
        benchmark=[(5, BENCHMARK_ITEM)],
    )


@pytest.mark.parametrize(
    "query, column, expected",
    [
        (queries.find_personal_data, "n_email", 1),
        (queries.flag_benchmark_leaks, "item_id", 5),
        (queries.apply_quality_rules, "n_words", 300_034),
        (queries.scan_licenses, "first_word", 300_000),
        (queries.scan_secrets, "n_assign", 1),
    ],
)
def test_scans_to_end_of_text(spark, data_dir, query, column, expected):
    assert_rows_equal(query(spark, data_dir).select(column), [(expected,)])


@pytest.mark.parametrize(
    "query, tokens, tokenizer",
    [
        (queries.encode_documents, "n_tokens", queries.TOKENIZER_FILE),
        (queries.pack_token_ids, "n_tokens - 1", queries.TOKENIZER_FILE),
        (queries.pack_sequences, "sum(length) - 1", queries.WORD_TOKENIZER_FILE),
    ],
)
def test_tokenises_entire_text(spark, data_dir, query, tokens, tokenizer):
    expected = len(load_reference_encoder(tokenizer_file(tokenizer))(LONG_TEXT))
    assert_rows_equal(query(spark, data_dir).selectExpr(tokens), [(expected,)])


def test_hashes_entire_text(spark, data_dir):
    leaves_df = queries.read(spark, data_dir, "documents").select(merkle.leaf_digest())
    assert_rows_equal(
        leaves_df, [(plain_leaf([1, None, None, len(LONG_TEXT), LONG_TEXT]),)]
    )
