"""Jobs for individual cleaning steps, the full cleaning pipeline and corpus publishing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.functions.hashing import is_training
from textsieve.functions.labels import HAM, binarize_label
from textsieve.operators import cleaning, profiling
from textsieve.operators.feedback import deduplicate_messages
from textsieve.plans import inputs
from textsieve.runtime import repartition_small_scan
from textsieve.sources.catalog import CorpusTable
from textsieve.sources.datasets import load_all_sources
from textsieve.sources.tables import read_table
from textsieve.sources.workspace import Workspace


def normalize_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inbox message's normalised text (the classifier input) and its length."""
    messages = deduplicate_messages(read_table(spark, data_dir, "inbox_messages"))
    normalized = cleaning.normalize(messages)
    return normalized.select("message_id", "text", F.length("text").alias("n_chars"))


def filter_short_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalised contributions that meet the minimum text length, with their raw labels."""
    normalized = cleaning.normalize(
        inputs.read_text_table(spark, data_dir, "contributions")
    )
    return cleaning.filter_min_length(normalized).select(
        "contribution_id", "text", "label"
    )


def binarize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contribution's raw label and binary label."""
    raw_label = F.col("label")
    return read_table(spark, data_dir, "contributions").select(
        "contribution_id",
        raw_label.alias("raw_label"),
        binarize_label(raw_label).alias("label"),
    )


def filter_valid_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged calls whose audited label is ham or spam."""
    valid_calls = cleaning.keep_valid_labels(
        read_table(spark, data_dir, "prediction_log")
    )
    return valid_calls.select("call_id", "called_at", "prediction", "label")


def dedup_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate contributions of any length by normalised text, keeping the lowest id."""
    contributions = inputs.read_text_table(spark, data_dir, "contributions").filter(
        "text IS NOT NULL"
    )
    deduplicated = cleaning.dedup_text(
        cleaning.binarize(cleaning.normalize(contributions)),
        F.min("contribution_id").alias("contribution_id"),
        F.count("*").alias("copies"),
    )
    return deduplicated.select("text", "contribution_id", "label", "copies")


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that cleaning removes from the merged sources, by reason."""
    return profiling.summarize_cleaning(inputs.source_rows(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ham and spam texts in the cleaned corpus."""
    return profiling.count_classes(
        profiling.corpus_labels(inputs.source_rows(spark, data_dir))
    )


def conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find texts labelled both ham and spam, which deduplication would silently resolve."""
    sources = inputs.load_sources_and_contributions(spark, data_dir)
    return profiling.label_conflicts(
        repartition_small_scan(sources.rows), sources.names
    )


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus with each text's 80/20 train/test split assignment."""
    split = F.when(is_training(), "train").otherwise("test")
    return inputs.build_source_corpus(spark, data_dir).withColumn("side", split)


def include_unlabelled_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corpus with the mail archive as ham. Other sources' spam labels take precedence."""
    archive_spec = inputs.build_landed_spec(
        data_dir, "mail_archive", constant_label=str(HAM)
    )
    labelled_specs = [
        inputs.build_landed_spec(data_dir, name) for name in inputs.LABELLED_SOURCES
    ]
    is_archive = F.col("source") == archive_spec.name
    return cleaning.clean_corpus(
        repartition_small_scan(
            load_all_sources(spark, [archive_spec, *labelled_specs]).rows
        ),
        F.count_if(is_archive).alias("archive_copies"),
        F.count_if(~is_archive).alias("other_copies"),
    )


def publish_cleaned_corpus(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Publish the source corpus as a catalog table and return that table."""
    table = CorpusTable(workspace or Workspace(spark))
    table.publish(inputs.build_source_corpus(spark, data_dir))
    return table.read()


def merge_contributions_into_corpus(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Upsert contributions into the published corpus and return each text's change type.

    Publishes the source corpus first if the workspace has none. Withdrawn datasets are excluded.
    """
    ledger = inputs.get_or_create_ledger(data_dir, workspace or Workspace(spark))
    contributions = inputs.read_text_table(spark, data_dir, "contributions")
    merged = ledger.admit(
        "contributions", inputs.ledger_rows_from_contributions(contributions)
    )
    return merged.select("text", "label", cleaning.merge_outcome().alias("change"))
