"""Pipeline that converts raw documents to token ids for language model training.

Each stage consumes the full output of the previous one. Its result is checkpointed as Parquet in
shared storage, so losing an executor never recomputes an earlier stage. All stages except the last
preserve their input columns. Null and empty texts pass through, although they count as duplicates
of each other, and an empty table produces an empty result. Very long texts are not split, and each
needs tens of times its size in task memory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.llm import bpe, decontamination, secret_scan, simhash, storage, toxicity
from textsieve.llm.queries import RANKS_FILE, is_held_out, read, resolve_tokenizer_path
from textsieve.sources.folders import list_committed_numbers, next_numbered_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold, including duplicates."""
    return toxicity.drop_toxic(
        docs, read(spark, sf_dir, "labels").filter(~is_held_out())
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per cluster of exact or SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, including duplicates."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets, email addresses and card numbers with placeholders, keeping every row.

    Recomputes ``n_chars`` if the column is present.
    """
    redacted_df = secret_scan.redact_secrets(
        docs, secret_scan.RULES + secret_scan.ACCOUNT_RULES
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``ids`` and ``n_tokens``, overwriting any columns with those names."""
    encoded_df = bpe.encode_texts(docs, resolve_tokenizer_path(RANKS_FILE)).drop("text")
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", encode_tokens),
]


def run(
    spark: SparkSession, sf_dir: str, checkpoint_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Pass the ``checkpoint_dir`` of an interrupted run over the same tables to skip completed stages.
    """
    checkpoint_dir = checkpoint_dir or storage.new_scratch_dir(spark, "pipeline")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = f"{checkpoint_dir}/{name}"
        if committed_attempts := list_committed_numbers(spark, stage_dir, "attempt-"):
            docs = spark.read.parquet(f"{stage_dir}/attempt-{committed_attempts[-1]}")
        else:
            path = next_numbered_folder(spark, stage_dir, "attempt-")
            docs = storage.commit_files(stage(spark, docs, sf_dir), path)
    return docs
