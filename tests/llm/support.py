"""Helpers for building small document tables, and edge cases that every operator must handle."""

import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import rows
from textsieve.runtime import dataframe_from_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Null, empty, whitespace-only, duplicate and very long texts, plus null and duplicate ids.
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "One"),
    (5, "naïve café İstanbul 😀 日本語 x\x00y\x1cz\u0085 it's  2  \n\n  spaced "),
    (6, "the same row twice over"),
    (6, "the same row twice over"),
    (6, "another text under that id"),
    (None, "a text without any id"),
    (-7, " ".join(f"word{n % 5_000}" for n in range(60_000))),
]

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = [
    *(
        "ids",
        "decoded",
        "fingerprint",
        "score",
        "spans",
        "notices",
        "n_words",
        "label",
        "key",
    ),
    *(
        "id",
        "text_hash",
        "stratum",
        "rejected",
        "start",
        "c",
        "x",
        "payload",
        "archive",
    ),
    *("_computed", "_key", "_row", "_spans", "_candidates", "_salt", "a.b"),
    *(
        "piece",
        "length",
        "offset",
        "sequence_id",
        "tree",
        "digest",
        "position",
        "leaf",
        "copy",
    ),
]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_reference_encoder(path):
    """Return a function that encodes text to token ids using the tokenizers library directly."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def n_chars(text):
    return None if text is None else len(text)


def make_documents_df(spark, doc_rows, clashing=False):
    """Build a full ``documents`` DataFrame from (doc_id, text) or (doc_id, text, lang) tuples."""
    full_rows = [
        (i, text, *(lang or [None]), None, n_chars(text)) for i, text, *lang in doc_rows
    ]
    df = dataframe_from_rows(spark, full_rows, DOCUMENTS_SCHEMA).repartition(3)
    extra_cols = (
        F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES if clashing
    )
    return df.select("*", *extra_cols)


def write_data(spark, data_dir, doc_rows, labels=(), benchmark=(), pages=()):
    """Write the test tables, each with conflicting extra columns, and return their directory."""
    extra_cols = [F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    tables = {
        "labels": dataframe_from_rows(
            spark, labels, "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": dataframe_from_rows(
            spark, benchmark, "item_id bigint, text string"
        ),
        "pages": dataframe_from_rows(
            spark, pages, "page_id bigint, url string, html string"
        ),
        "documents": make_documents_df(spark, doc_rows),
    }
    for name, df in tables.items():
        df.select("*", *extra_cols).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def load_sample_documents(spark, sample_dir):
    return rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet").select("doc_id", "text")
    )


def generate_text(seed, n_words):
    """Generate synthetic text. Different seeds are very unlikely to share a word sequence."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "su", "ti", "ro", "va", "pe", "du", "zo", "fi"]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))
