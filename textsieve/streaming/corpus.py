"""Streaming jobs that incrementally update raw records, the cleaned corpus and the model."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.functions.hashing import is_training
from textsieve.functions.labels import SPAM
from textsieve.functions.text import text_digest
from textsieve.operators.classifier import SpamModel, fit_naive_bayes
from textsieve.operators.cleaning import clean_rows, dedup_with_history
from textsieve.operators.features import Featurizer, bucket_totals, collect_tallies
from textsieve.sources import deliveries
from textsieve.sources.ledger import CorpusLedger
from textsieve.sources.models import ModelRegistry
from textsieve.sources.tables import read_table, stream_table
from textsieve.sources.upserts import AppendTable, UpsertTable
from textsieve.sources.workspace import Workspace
from textsieve.streaming.runner import (
    StopCondition,
    deduplicate_stream,
    run_foreach_batch,
)


def stream_ingest_source_files(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest CSV files as they arrive and return file and record counts per source.

    Records are appended to ``ingested_rows`` and each file's load status to ``ingested_files``.
    """
    workspace = workspace or Workspace(spark)
    rows_table = AppendTable(
        workspace,
        "ingested_rows",
        "file_id bigint, source string, text string, label string",
    )
    files_table = AppendTable(
        workspace,
        "ingested_files",
        "file_id bigint, source string, status string, missing string",
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        manifest = read_table(spark, data_dir, "source_manifest")
        inspected = deliveries.inspect_deliveries(batch_df, manifest)
        rows_table.append(deliveries.extract_labelled_records(inspected), batch_id)
        files_table.append(deliveries.file_statuses(inspected), batch_id)

    source_files = stream_table(spark, data_dir, "source_files")
    run_foreach_batch(source_files, ingest_batch, workspace, "ingested_rows", interval)

    records = rows_table.read().selectExpr("source", "text IS NULL AS null_text")
    return (
        files_table.read()
        .unionByName(records, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.expr("count_if(status = 'loaded') AS files_loaded"),
            F.expr("count_if(status <> 'loaded') AS files_skipped"),
            F.count("null_text").alias("records"),
            F.count_if("null_text").alias("null_texts"),
        )
    )


def _run_with_restart_on_withdrawal(
    data_dir: str,
    workspace: Workspace,
    run: Callable[[DataFrame, str, StopCondition], DataFrame],
) -> DataFrame:
    """Stream the cleaned rows of non-withdrawn datasets, restarting after each withdrawal.

    A single dataset cannot be removed from merged labels or streaming state. ``run`` therefore also
    receives a table and checkpoint suffix identifying the latest withdrawal, and a stop condition.
    """
    ledger = CorpusLedger(workspace)
    while True:
        withdrawal_id = ledger.last_withdrawal()
        contributions = stream_table(workspace.spark, data_dir, "contributions")
        cleaned = clean_rows(ledger.unwithdrawn(contributions, "contribution_id"))
        suffix = f"_after_change_{withdrawal_id}" if withdrawal_id else ""
        result = run(cleaned, suffix, lambda: ledger.last_withdrawal() != withdrawal_id)
        if ledger.last_withdrawal() == withdrawal_id:
            return result


def stream_clean_contributions(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert incoming contributions into ``live_corpus``, keyed by text, and return the table.

    Each batch writes only its own texts, with no lookup of existing rows, at any corpus size.
    A withdrawal reprocesses the remaining datasets into ``live_corpus_after_change_<number>``.
    """
    workspace = workspace or Workspace(spark)

    def run(
        contributions: DataFrame, suffix: str, should_stop: StopCondition
    ) -> DataFrame:
        corpus_table = UpsertTable(
            workspace,
            f"live_corpus{suffix}",
            "text string, label int, copies bigint, first_seen timestamp, last_seen timestamp",
            keys=["text"],
            combine={
                "label": "max",
                "copies": "sum",
                "first_seen": "min",
                "last_seen": "max",
            },
        )

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            corpus_table.upsert(dedup_with_history(batch_df, "submitted_at"), batch_id)

        run_foreach_batch(
            contributions,
            upsert_batch,
            workspace,
            f"live_corpus{suffix}",
            interval,
            should_stop,
        )
        return corpus_table.read()

    return _run_with_restart_on_withdrawal(data_dir, workspace, run)


def stream_model_update(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Register a model version per batch of contributions and return the latest model's parameters.

    A text is added to the overall totals when first seen and to the spam totals when first labelled
    spam; ham is the difference. Totals therefore only increase, no batch scans the corpus, and each
    version is identical to a full retrain. After a withdrawal, totals are recomputed from the
    remaining datasets so that later versions are not trained on withdrawn data.
    """
    workspace = workspace or Workspace(spark)
    featurizer = Featurizer()
    registry = ModelRegistry(workspace, "live_models")

    def run(
        contributions: DataFrame, suffix: str, should_stop: StopCondition
    ) -> DataFrame:
        totals_table = UpsertTable(
            workspace,
            f"live_models/totals{suffix}",
            "as_spam boolean, bucket int, tokens bigint, texts bigint",
            keys=["as_spam", "bucket"],
            combine={"tokens": "sum", "texts": "sum"},
        )

        def fit_from_totals() -> SpamModel:
            counts = collect_tallies(
                totals_table.read(), ["as_spam"], featurizer.num_features
            )
            total_counts = counts[(False,)]
            spam_counts = counts[(True,)]
            return fit_naive_bayes(total_counts - spam_counts, spam_counts, featurizer)

        def train_on_batch(batch_df: DataFrame, batch_id: int) -> None:
            totals_table.upsert(
                bucket_totals(featurizer.counts(batch_df), ["as_spam"]), batch_id
            )
            registry.register(fit_from_totals(), f"batch-{batch_id}{suffix}")

        new_texts = _deduplicate_text_stream(contributions.filter(is_training()))
        run_foreach_batch(
            new_texts,
            train_on_batch,
            workspace,
            f"live_models{suffix}",
            interval,
            should_stop,
        )
        latest_model = registry.load() if registry.versions() else fit_from_totals()
        return latest_model.parameters(spark).drop("idf")

    return _run_with_restart_on_withdrawal(data_dir, workspace, run)


def _deduplicate_text_stream(cleaned: DataFrame) -> DataFrame:
    """Emit each text when first seen, and again with ``as_spam`` set when first labelled spam."""
    occurrences = cleaned.selectExpr(
        "text",
        f"explode(IF(label = {SPAM}, array(false, true), array(false))) AS as_spam",
    ).withColumn("sighting", text_digest(F.expr("string(as_spam) || text")))
    return deduplicate_stream(occurrences, "sighting")
