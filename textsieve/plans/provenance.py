"""Jobs that withdraw datasets and user reports, and track the provenance of each corpus text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from textsieve.operators.contributions import dataset_report, failed_datasets
from textsieve.operators.feedback import latest_reports, reported_messages
from textsieve.plans import inputs
from textsieve.plans.versions import train_version
from textsieve.runtime import dataframe_from_rows
from textsieve.sources.ledger import CHANGE_TYPE_CONDITIONS, PART_SCHEMAS, CorpusLedger
from textsieve.sources.models import ModelRegistry
from textsieve.sources.tables import read_table
from textsieve.sources.workspace import Workspace


def _get_or_create_merged_ledger(data_dir: str, workspace: Workspace) -> CorpusLedger:
    """Return the ledger, initialising it from all sources and contributions if no corpus exists."""
    ledger = CorpusLedger(workspace)
    if ledger.folder is None:
        ledger_rows = inputs.ledger_rows_from_sources_and_contributions(
            workspace.spark, data_dir
        )
        ledger.admit("sources and contributions", ledger_rows)
    return ledger


def withdrawal_impact(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Report the texts that withdrawing each dataset would delete or relabel.

    If the workspace has no corpus, one is first published from all sources and contributions.
    """
    return _get_or_create_merged_ledger(
        data_dir, workspace or Workspace(spark)
    ).withdrawal_impact()


def withdraw_contributed_datasets(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    dataset_ids: Sequence[int] = (),
) -> DataFrame:
    """Withdraw datasets that fail review from the corpus, retrain, and return the changed texts.

    If ``dataset_ids`` are given, those are withdrawn instead, regardless of review results. If the
    workspace has no corpus, one is first published from all sources and contributions; otherwise
    no text is added. A text or spam label is retained if a source, another dataset or a user report
    also provides it. The result covers all changes actually made by withdrawals in this workspace,
    so a rerun returns the same rows.
    """
    workspace = workspace or Workspace(spark)
    ledger = _get_or_create_merged_ledger(data_dir, workspace)
    if dataset_ids:
        withdrawals = [
            (dataset_id, "named by a moderator") for dataset_id in dataset_ids
        ]
        ledger.withdraw(
            "moderation",
            dataframe_from_rows(spark, withdrawals, PART_SCHEMAS["withdrawn"]),
        )
    else:
        _withdraw_failed_datasets(ledger, data_dir)
    train_version(
        ModelRegistry(workspace), "withdraw_contributed_datasets", ledger.table.read()
    )
    return _with_change_type(ledger.undone_texts(), "withdrawn_copies")


def reconcile_user_feedback(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Reconcile the corpus with the latest user reports, retrain, and return the changed texts.

    Unlike ``CorpusLedger.admit``, this also reverts feedback that was later corrected or withdrawn.
    A text or spam label is retained if a source, a dataset or another report provides it. Texts
    with no remaining report in the input tables are also retained. If the workspace has no corpus,
    the source corpus is published first. The result covers all changes actually made by
    reconciliation in this workspace, so a rerun returns the same rows.
    """
    workspace = workspace or Workspace(spark)
    ledger = inputs.get_or_create_ledger(data_dir, workspace)
    latest = latest_reports(read_table(spark, data_dir, "label_feedback"))
    reported = reported_messages(read_table(spark, data_dir, "inbox_messages"), latest)
    ledger.revise_feedback("latest reports", reported)
    train_version(
        ModelRegistry(workspace), "reconcile_user_feedback", ledger.table.read()
    )
    return _with_change_type(ledger.corrected_texts())


def _with_change_type(changes: DataFrame, *extra_cols: str) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{change_type}'"
        for change_type, condition in CHANGE_TYPE_CONDITIONS.items()
    )
    label_exprs = "previous_label AS old_label", "label AS new_label"
    return changes.selectExpr(
        "text", f"CASE {when_clauses} END AS change", *label_exprs, *extra_cols
    )


def _withdraw_failed_datasets(ledger: CorpusLedger, data_dir: str) -> None:
    report = dataset_report(
        inputs.read_text_table(ledger.spark, data_dir, "contributions")
    )
    ledger.withdraw("failed review", failed_datasets(report))


def _ingest_contributions(ledger: CorpusLedger, data_dir: str) -> None:
    contributions = inputs.read_text_table(ledger.spark, data_dir, "contributions")
    ledger.admit("contributions", inputs.ledger_rows_from_contributions(contributions))


def _sync_ledger(ledger: CorpusLedger, data_dir: str) -> None:
    ledger.admit("sources", inputs.ledger_rows_from_sources(ledger.spark, data_dir))
    _ingest_contributions(ledger, data_dir)
    ledger.admit("feedback", inputs.ledger_rows_from_feedback(ledger.spark, data_dir))
    _withdraw_failed_datasets(ledger, data_dir)
    _ingest_contributions(ledger, data_dir)


def keep_corpus_provenance(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Sync the corpus with all inputs and reviews, retrain, and return each text's origins.

    Sources, contributions and user-labelled messages are ingested in order, and datasets that
    fail review are withdrawn. Contributions are then ingested again to pick up any that arrived
    in the meantime, without restoring withdrawn datasets.
    """
    workspace = workspace or Workspace(spark)
    ledger = CorpusLedger(workspace)
    _sync_ledger(ledger, data_dir)
    train_version(
        ModelRegistry(workspace), "keep_corpus_provenance", ledger.table.read()
    )
    return ledger.origins()


def corpus_change_log(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Return every corpus change, with the texts it inserted, relabelled and deleted.

    If the workspace has no corpus, the ledger is first synced as in :func:`keep_corpus_provenance`.
    """
    ledger = CorpusLedger(workspace or Workspace(spark))
    if ledger.folder is None:
        _sync_ledger(ledger, data_dir)
    return ledger.log()
