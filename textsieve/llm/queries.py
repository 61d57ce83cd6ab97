"""Queries that run each operator on its full table in ``data_dir`` with production settings.

The results are compact reports: counts and digests summarise the texts, spans and files that the
operators produce. Every input row is reported, including duplicates and rows with nulls.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.llm import (
    bpe,
    decontamination,
    licenses,
    packing,
    pii,
    quality,
    secret_scan,
    simhash,
    spans,
    storage,
    token_files,
    toxicity,
    warc,
)
from textsieve.llm.pii_examples import generate_synthetic_examples
from textsieve.sources.tables import table_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 0


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path to ``filename`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def is_held_out() -> Column:
    """Flag the third of the documents whose labels are held out from training."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(checksum % 3 == 1, F.lit(False))


def archive_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, index and deduplicate the archives, and read them back."""
    folder = folder or storage.new_scratch_dir(spark, "archives")
    catalog = warc.write_archives(read(spark, data_dir, "pages"), f"{folder}/streams")
    archives = warc.normalise_archives(
        catalog, f"{folder}/indexed", warc.find_revisits(catalog)
    )
    return warc.read_records(warc.read_index(archives)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def encode_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again."""
    docs = read(spark, data_dir, "documents")
    ranks_path = resolve_tokenizer_path(RANKS_FILE, tokenizer_dir)
    return bpe.encode_texts(docs, ranks_path, round_trip=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document a SimHash fingerprint and a near-duplicate group."""
    groups = simhash.near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, training on two thirds of the labels."""
    labels = read(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.assess_toxicity(read(spark, data_dir, "documents"), labels).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "calibrated",
        "rejected",
    )


def _span_report(spans_df: DataFrame, base_kinds: list[str]) -> DataFrame:
    base_spans = "filter(spans, span -> span.base)"
    counts = (
        F.expr(
            f"bigint(size(filter({base_spans}, span -> span.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in base_kinds
    )
    return spans_df.select(
        "doc_id",
        *counts,
        F.sha2(spans.format_spans(F.expr(base_spans)), 256).alias("base_sha256"),
        spans.format_spans(F.col("spans")).alias("spans"),
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect email addresses, IP addresses, card numbers and phone numbers in every document."""
    model = pii.fit_span_model(generate_synthetic_examples(spark))
    spans_df = pii.with_pii_spans(read(spark, data_dir, "documents"), model)
    return _span_report(spans_df, list(pii.PII_KINDS))


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or re-parameterised."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    return decontamination.assess_contamination(docs, benchmark)


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag documents to keep, with thresholds calibrated per language."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels")
    quality_df = quality.assess_quality(docs, labels)
    return quality_df.drop("n_lines", "n_upper_words", "n_letterless_words")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licence notices in every document, by exact or fuzzy match."""
    base_notices = "filter(notices, notice -> notice.base)"
    return licenses.with_notices(read(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        f"bigint(size({base_notices})) AS n_base",
        f"array_min({base_notices}.word) AS first_word",
        f"array_max({base_notices}.word) AS last_word",
        f"array_join(array_sort(array_distinct({base_notices}.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(notices.label)), ',') AS labels",
        "coalesce(array_max(notices.score), 0) AS score",
        "concat_ws(',', transform(notices, n -> concat_ws(':', n.label, n.start, n.end))) AS spans",
    )


def pack_token_ids(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents' token ids as entropy-coded files, and read them back."""
    folder = folder or storage.new_scratch_dir(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    docs = read(spark, data_dir, "documents")
    token_files.write_token_files(docs, folder, tokenizer_path, END_OF_DOCUMENT)
    return token_files.read_token_files(spark, folder, packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the passwords, keys and tokens in every document."""
    spans_df = secret_scan.with_secrets(read(spark, data_dir, "documents"))
    return _span_report(
        spans_df, [rule.kind for rule in secret_scan.RULES if rule.base]
    )


def pack_sequences(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack all documents into training sequences, and list the document pieces in each sequence."""
    folder = folder or storage.new_scratch_dir(spark, "pieces")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    docs = read(spark, data_dir, "documents")
    sequences = packing.pack_documents(docs, folder, tokenizer_path, END_OF_DOCUMENT)
    return packing.unpack_sequences(sequences).selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )
