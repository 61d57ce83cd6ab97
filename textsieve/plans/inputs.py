"""Input loaders shared across jobs."""

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.functions.hashing import is_training
from textsieve.operators.classifier import (
    SpamModel,
    train_classifier,
    train_classifiers,
)
from textsieve.operators.cleaning import clean_corpus, clean_rows, merge_corpora
from textsieve.operators.feedback import confirmed_messages
from textsieve.operators.provenance import (
    CONTRIBUTED_LABEL,
    CONTRIBUTIONS_ORIGIN,
    FEEDBACK_ORIGIN,
)
from textsieve.runtime import repartition_small_scan
from textsieve.sources.datasets import (
    LoadedSources,
    SourceSpec,
    load_all_sources,
    load_sources,
)
from textsieve.sources.ledger import CorpusLedger
from textsieve.sources.models import ModelRegistry, has_model, load_model, save_model
from textsieve.sources.tables import read_table, table_path
from textsieve.sources.workspace import Workspace

# Mapping from each landed table's columns to the standard text and label columns.
LANDED_COLUMNS = {
    "mail_archive": {"message": "text"},
    "opinion_reviews": {"text": "text", "deceptive": "label"},
    "sms_messages": {"v2": "text", "v1": "label"},
    "tagged_mails": {"text": "text", "label_num": "label"},
    "mail_bodies": {"body": "text", "label": "label"},
}
LABELLED_SOURCES = tuple(
    name for name, columns in LANDED_COLUMNS.items() if len(columns) == 2
)

# Default cutoff for reports that compare a previous period with the current one.
CURRENT_PERIOD_START = datetime(2025, 2, 3, tzinfo=timezone.utc)

MODEL_FOLDER = "model"

# Label column for each corpus contained in a merged corpus.
OLD_AND_NEW_LABEL_COLUMNS = {"sources": "previous_label", "merged": "label"}
CORPUS_LABEL_COLUMNS = {**OLD_AND_NEW_LABEL_COLUMNS, "contributions": CONTRIBUTED_LABEL}


def build_landed_spec(data_dir: str, name: str, **overrides) -> SourceSpec:
    spec = SourceSpec(
        name, table_path(data_dir, name), LANDED_COLUMNS[name], format="parquet"
    )
    return replace(spec, **overrides)


def load_landed_sources(spark: SparkSession, data_dir: str) -> LoadedSources:
    """Load all landed tables. The unlabelled mail archive is reported as skipped."""
    return load_sources(
        spark, [build_landed_spec(data_dir, name) for name in LANDED_COLUMNS]
    )


def load_labelled_sources(spark: SparkSession, data_dir: str) -> LoadedSources:
    """Load the labelled tables. Raises if any is missing, as the corpus would be incomplete."""
    return load_all_sources(
        spark, [build_landed_spec(data_dir, name) for name in LABELLED_SOURCES]
    )


def source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load labelled ``source``, ``text``, ``label`` rows, repartitioned for text processing."""
    return repartition_small_scan(load_labelled_sources(spark, data_dir).rows)


def build_source_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_corpus(source_rows(spark, data_dir))


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning small scans for text processing."""
    return repartition_small_scan(read_table(spark, data_dir, name))


def load_sources_and_contributions(spark: SparkSession, data_dir: str) -> LoadedSources:
    """Load the labelled sources, with contributions as an additional source."""
    specs = [build_landed_spec(data_dir, name) for name in LABELLED_SOURCES]
    path = table_path(data_dir, "contributions")
    columns = {"text": "text", "label": "label"}
    return load_all_sources(
        spark, [*specs, SourceSpec("contributions", path, columns, "parquet")]
    )


def unwithdrawn(contributions: DataFrame, workspace: Workspace | None) -> DataFrame:
    """Filter out contributions from datasets that were withdrawn in the workspace."""
    if workspace is None:
        return contributions
    return CorpusLedger(workspace).unwithdrawn(contributions, "contribution_id")


def build_merged_corpus(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Merge the sources and :func:`unwithdrawn` contributions; see ``CORPUS_LABEL_COLUMNS``."""
    cleaned = clean_rows(
        unwithdrawn(read_text_table(spark, data_dir, "contributions"), workspace)
    )
    contributions = cleaned.withColumn(CONTRIBUTED_LABEL, F.col("label"))
    sources = clean_rows(source_rows(spark, data_dir))
    return merge_corpora(sources, contributions, [CONTRIBUTED_LABEL])


def load_labelled_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load inbox messages whose latest report specifies a class, using that class as ``label``."""
    messages = read_table(spark, data_dir, "inbox_messages")
    return confirmed_messages(messages, read_table(spark, data_dir, "label_feedback"))


def ledger_rows_from_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source rows in the corpus ledger's input schema."""
    return _to_ledger_rows(source_rows(spark, data_dir), F.col("source"), F.lit(None))


def ledger_rows_from_contributions(contributions: DataFrame) -> DataFrame:
    return _to_ledger_rows(
        contributions, F.lit(CONTRIBUTIONS_ORIGIN), F.col("dataset_id")
    )


def ledger_rows_from_sources_and_contributions(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    contributions = ledger_rows_from_contributions(
        read_text_table(spark, data_dir, "contributions")
    )
    return ledger_rows_from_sources(spark, data_dir).unionByName(contributions)


def ledger_rows_from_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return _to_ledger_rows(
        load_labelled_inbox(spark, data_dir), F.lit(FEEDBACK_ORIGIN), F.lit(None)
    )


def _to_ledger_rows(df: DataFrame, origin: Column, dataset_id: Column) -> DataFrame:
    provenance_cols = origin.alias("origin"), dataset_id.cast("long").alias(
        "dataset_id"
    )
    return df.select(*provenance_cols, "text", F.col("label").cast("string"))


def get_or_create_ledger(data_dir: str, workspace: Workspace) -> CorpusLedger:
    """Return the workspace's ledger, initialising it from the sources if no corpus is published."""
    ledger = CorpusLedger(workspace)
    if ledger.folder is None:
        ledger.admit("sources", ledger_rows_from_sources(workspace.spark, data_dir))
    return ledger


def train_source_model(spark: SparkSession, data_dir: str) -> SpamModel:
    """Train a model on the training split of the source corpus."""
    return train_classifier(build_source_corpus(spark, data_dir).filter(is_training()))


def train_old_and_new_models(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> list[SpamModel]:
    """Train one model on the sources only and another on the sources plus contributions."""
    train_corpus = build_merged_corpus(spark, data_dir, workspace).filter(is_training())
    return train_classifiers(train_corpus, list(OLD_AND_NEW_LABEL_COLUMNS.values()))


def load_stored_model(workspace: Workspace) -> SpamModel:
    """Load the live model version, or the training job's saved model if none has been promoted."""
    registry = ModelRegistry(workspace)
    if (live_version := registry.live_version()) is not None:
        return registry.load(live_version)
    return load_model(workspace.spark, workspace.path(MODEL_FOLDER))


def get_or_create_serving_model(data_dir: str, workspace: Workspace) -> SpamModel:
    """Call :func:`load_stored_model`, first training and saving a source model if none exists."""
    spark = workspace.spark
    path = workspace.path(MODEL_FOLDER)
    if not has_model(spark, path) and ModelRegistry(workspace).live_version() is None:
        save_model(spark, train_source_model(spark, data_dir), path)
    return load_stored_model(workspace)


def is_on_or_after(column: str, start: datetime) -> Column:
    return F.col(column) >= F.lit(start)
