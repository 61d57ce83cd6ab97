"""Tests for text normalisation, tokenisation, labels and hashing."""

import hashlib
import itertools

import pytest
from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F

from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import at, plain_normalize
from textsieve.functions.hashing import is_training
from textsieve.functions.labels import binarize_label, is_recognised
from textsieve.functions.periods import utc_day, utc_week
from textsieve.functions.text import (
    is_long_enough,
    normalize_text,
    normalized_tokens,
    raw_tokens,
)
from textsieve.operators.features import Featurizer, vector_entries
from textsieve.runtime import dataframe_from_rows
from textsieve.sources.datasets import messages_from_values


def apply(spark, expression, texts):
    return (
        messages_from_values(spark, texts)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def all_strings(alphabet, max_length):
    lengths = range(max_length + 1)
    return [
        "".join(chars)
        for n in lengths
        for chars in itertools.product(alphabet, repeat=n)
    ]


def test_normalisation_examples(spark):
    examples = {
        "WIN $1000 now!!!": "win 1000 now",
        "\tHello there, Bob\n": " hello there bob ",
        "Café déjà vu über alles": "caf d j vu ber alles",
        "You've won, don't wait": "you ve won don t wait",
        "5\u212a İs no\u00a0match": "5 s no match",
        "$$$ !!!": "",
        None: None,
    }
    assert apply(spark, normalize_text("text"), examples) == list(examples.values())


def test_normalisation_matches_reference_on_all_short_strings(spark):
    texts = all_strings("aZ \n!é", 6) + all_strings("7_\t\x0b\x0c\r\x1c\x85\u2028🎉", 3)
    assert apply(spark, normalize_text("text"), texts) == list(
        map(plain_normalize, texts)
    )


@pytest.mark.parametrize("piece", ["word ", "a,", "!", " ", "\n", "é ", "x"])
def test_normalisation_handles_long_texts(spark, piece):
    texts = [piece * 300_000, f"first {piece * 300_000} last", f"\t{piece * 300_000}\t"]
    assert apply(spark, normalize_text("text"), texts) == list(
        map(plain_normalize, texts)
    )


def test_length_filter_requires_more_than_ten_characters(spark):
    texts = ["abcde fghi", "abcde fghij", " abcde fghi", "", None]
    assert apply(spark, is_long_enough("text"), texts) == [
        False,
        True,
        True,
        False,
        False,
    ]


def test_raw_tokens_match_mllib_tokenizer(spark):
    texts = all_strings("A \t\u00a0", 4) + [
        text for text in EDGE_CASE_TEXTS if text is not None
    ]
    mllib_df = Tokenizer(inputCol="text", outputCol="tokens").transform(
        messages_from_values(spark, texts)
    )
    assert (
        apply(spark, raw_tokens("text"), texts)
        == mllib_df.toArrow()["tokens"].to_pylist()
    )


def test_normalized_tokens_match_raw_tokens(spark):
    texts = [*{plain_normalize(text) for text in all_strings("a \n", 5)}, None]
    assert apply(spark, normalized_tokens("text"), texts) == apply(
        spark, raw_tokens("text"), texts
    )


def test_stop_word_removal_preserves_order_duplicates_and_empty_tokens(spark):
    messages_df = messages_from_values(
        spark, ["you ve won don t wait", " win the win ", "it is", ""]
    )
    tokens = [row.tokens for row in Featurizer().tokens(messages_df).collect()]
    assert tokens == [["ve", "won", "wait"], ["", "win", "win"], [], [""]]


def test_tokens_hash_to_expected_buckets(spark):
    counts_df = Featurizer().counts(
        messages_from_values(spark, [" win free prize prize"])
    )
    entries = dict(vector_entries(counts_df, "tf", []).collect())
    assert entries == {3372: 1, 2398: 1, 1073: 1, 2213: 2}


def test_binarize_label_maps_raw_labels_to_classes(spark):
    spam = ["spam", "1", "1.0", "10", "-1", "not spam", " spam\n"]
    ham = ["ham", "0", "Spam", "SPAM", "deceptive", "", None]
    assert apply(spark, binarize_label(F.col("text")), spam + ham) == [1] * 7 + [0] * 7
    assert apply(spark, binarize_label(F.col("text"), "deceptive"), ham) == [
        0,
        0,
        0,
        0,
        1,
        0,
        0,
    ]


def test_only_standard_labels_are_recognised(spark):
    labels = ["spam", "ham", "1", "0", " ham", "Spam", "1.0", None]
    assert (
        apply(spark, is_recognised(F.col("text")), labels) == [True] * 4 + [False] * 4
    )


def test_train_test_split_matches_seeded_md5(spark):
    texts = [f"text number {n}" for n in range(2_000)]
    expected = [
        hashlib.md5(f"42:{text}".encode()).hexdigest() < "cccccccd" for text in texts
    ]
    assert apply(spark, is_training(), texts) == expected


def test_periods_are_in_utc(spark):
    timestamps = [at(0), at(microseconds=-1), at(6, hours=23.5), at(-20_100, hours=1)]
    df = dataframe_from_rows(
        spark, [(timestamp,) for timestamp in timestamps], "instant timestamp"
    )
    days, weeks = zip(*df.select(utc_day("instant"), utc_week("instant")).collect())
    assert list(days) == [timestamp.date() for timestamp in timestamps]
    assert list(weeks) == [at(day).date() for day in (0, -7, 0, -20_104)]
