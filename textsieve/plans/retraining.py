"""Model updates: contribution validation, retraining, versioning and promotion."""

import hashlib
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.functions.metrics import CONFUSION_CELLS
from textsieve.functions.periods import utc_week
from textsieve.operators import contributions as vetting
from textsieve.operators import provenance
from textsieve.operators.classifier import prepare_messages
from textsieve.operators.cleaning import dedup_text
from textsieve.operators.evaluation import paired_comparison
from textsieve.operators.experiments import WeeklyReplay
from textsieve.operators.profiling import content_digest, corpus_labels
from textsieve.plans import inputs
from textsieve.plans.versions import (
    OUTCOME_COLUMNS,
    PUBLISHED_LABEL_COLUMNS,
    evaluate_and_promote,
    count_correct,
    register_versions,
    train_and_test,
    train_version,
)
from textsieve.runtime import dataframe_from_rows, materialize, repartition_small_scan
from textsieve.sources.ledger import CorpusLedger
from textsieve.sources.models import ModelRegistry
from textsieve.sources.tables import read_checked_table, read_table
from textsieve.sources.workspace import Workspace

WEEKLY_METRICS_SCHEMA = (
    f"week_start date, built_from string, train_rows bigint, {OUTCOME_COLUMNS}"
)

# Number of weekly models evaluated per replay pass. Results are saved before the next pass starts.
WEEKS_PER_PASS = 26


def validate_contributions(
    spark: SparkSession, data_dir: str, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Validate contributions and write ``dataset_report``; return the report and accepted rows.

    The rows go to ``contributions/outcome=accepted`` and ``contributions/outcome=quarantined``
    in a single write, so each row is always in exactly one partition.
    """
    required_columns = ["contribution_id", "dataset_id", "text", "label"]
    submitted = repartition_small_scan(
        read_checked_table(spark, data_dir, "contributions", required_columns)
    )
    report = workspace.write("dataset_report", vetting.dataset_report(submitted))
    outcome = F.expr("IF(size(reasons) = 0, 'accepted', 'quarantined')")
    validated = vetting.with_quarantine_reasons(submitted, report).withColumn(
        "outcome", outcome
    )
    stored = workspace.write("contributions", validated, partition_by=["outcome"])
    return report, stored.filter("outcome = 'accepted'")


def validate_contributed_datasets(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Validate contributed datasets; accept valid rows of passing ones and quarantine the rest."""
    return validate_contributions(spark, data_dir, workspace or Workspace(spark))[0]


def contribution_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each contributed dataset's new texts and label conflicts relative to the corpus."""
    corpus = corpus_labels(inputs.source_rows(spark, data_dir))
    return vetting.dataset_overlap(
        inputs.read_text_table(spark, data_dir, "contributions"), corpus
    )


def review_datasets_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each contributed dataset against the model, to find missed spam or suspect labels."""
    model = inputs.train_source_model(spark, data_dir)
    return vetting.model_agreement(
        model, inputs.read_text_table(spark, data_dir, "contributions")
    )


def contributor_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each contributor's reliability: valid rows and label agreement with the sources."""
    corpus = corpus_labels(inputs.source_rows(spark, data_dir))
    return vetting.contributor_stats(
        inputs.read_text_table(spark, data_dir, "contributions"), corpus
    )


def register_old_and_new_models(
    job: str, data_dir: str, workspace: Workspace
) -> list[int]:
    """Train and register models without and with contributions, and return their versions."""
    corpus = materialize(
        inputs.build_merged_corpus(workspace.spark, data_dir, workspace)
    )
    training_results = train_and_test(corpus, inputs.OLD_AND_NEW_LABEL_COLUMNS)
    return register_versions(ModelRegistry(workspace), job, training_results.values())


def _retrain(
    job: str, corpus: DataFrame, origin_label: str, workspace: Workspace
) -> DataFrame:
    """Train, register and compare models on a ledger's corpus without and with one origin type."""
    labelled = corpus.withColumn(
        "earlier_label", provenance.label_without(origin_label)
    )
    label_columns = {
        f"published before {job}": "earlier_label",
        **PUBLISHED_LABEL_COLUMNS,
    }
    old, new = train_and_test(labelled, label_columns, common_test="published").values()
    versions = register_versions(ModelRegistry(workspace), job, [old, new])
    comparison_rows = [
        (
            version,
            result.corpus_rows,
            result.model.training_rows,
            *result.figures[new.corpus].cells,
        )
        for version, result in dict(zip(versions, [old, new])).items()
    ]
    schema = (
        f"model_version int, corpus_rows bigint, train_rows bigint, {OUTCOME_COLUMNS}"
    )
    return dataframe_from_rows(workspace.spark, comparison_rows, schema)


def retrain_with_contributions(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Add all contributions to the corpus, retrain, and compare the new version with the old.

    Existing texts in the published corpus are retained, and withdrawn datasets are excluded. The
    old version is trained without contributions. Both are evaluated on the full corpus's held-out
    split, which neither was trained on. If the two models are identical, they share one version.
    """
    workspace = workspace or Workspace(spark)
    rows = inputs.ledger_rows_from_sources_and_contributions(spark, data_dir)
    corpus = CorpusLedger(workspace).admit("sources and contributions", rows)
    return _retrain(
        "retrain_with_contributions", corpus, provenance.CONTRIBUTED_LABEL, workspace
    )


def retrain_with_user_feedback(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Add user-labelled messages to the corpus, retrain, and compare the two versions.

    Feedback covers spam campaigns that are not yet in any dataset. Existing texts in the published
    corpus are retained; if no corpus exists, the source corpus is published first. As in every
    merge, label conflicts resolve to spam. If the feedback adds nothing new, only one version is
    returned.
    """
    workspace = workspace or Workspace(spark)
    ledger = inputs.get_or_create_ledger(data_dir, workspace)
    corpus = ledger.admit("feedback", inputs.ledger_rows_from_feedback(spark, data_dir))
    return _retrain(
        "retrain_with_user_feedback", corpus, provenance.REPORTED_LABEL, workspace
    )


def review_and_retrain(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Validate contributions, add the accepted ones to the corpus and register a new version.

    Existing texts in the published corpus are retained, and withdrawn datasets are excluded.
    Versions are identified by model parameters, so a rerun on the same data creates no duplicate.
    """
    workspace = workspace or Workspace(spark)
    report, accepted = validate_contributions(spark, data_dir, workspace)
    rows = inputs.ledger_rows_from_sources(spark, data_dir).unionByName(
        inputs.ledger_rows_from_contributions(accepted)
    )
    corpus = CorpusLedger(workspace).admit("sources and accepted contributions", rows)
    _, training_result = train_version(
        ModelRegistry(workspace), "review_and_retrain", corpus
    )
    row = (
        report.filter("passed").count(),
        training_result.corpus_rows,
        *training_result.own.cells,
    )
    schema = f"accepted_datasets bigint, corpus_rows bigint, {OUTCOME_COLUMNS}"
    return dataframe_from_rows(spark, [row], schema)


def weekly_model_update(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Backtest weekly retraining: train on all data before each week, then test on its new texts.

    Version n corresponds to the n-th week with contributions. Its metrics include a digest of its
    inputs, so a rerun recomputes only the weeks that are incomplete or affected by new,
    late-arriving or withdrawn rows.
    """
    registry = ModelRegistry(workspace or Workspace(spark), "weekly_models")
    metrics_table = registry.metrics("next_week", WEEKLY_METRICS_SCHEMA)
    submitted = inputs.unwithdrawn(
        read_table(spark, data_dir, "contributions"), workspace
    )
    contributions = submitted.select(
        "text", "label", utc_week("submitted_at").alias("week")
    )
    sources = inputs.load_labelled_sources(spark, data_dir).rows
    rows = repartition_small_scan(
        sources.unionByName(contributions, allowMissingColumns=True)
    )
    weeks = _scheduled_weeks(rows)
    stored_digests = dict(
        metrics_table.read().select("model_version", "built_from").collect()
    )
    pending_weeks = [
        week for week in weeks if stored_digests.get(week.version) != week.built_from
    ]
    replay = WeeklyReplay(rows) if pending_weeks else None
    for start in range(0, len(pending_weeks), WEEKS_PER_PASS):
        batch = pending_weeks[start : start + WEEKS_PER_PASS]
        models = replay.models([week.start for week in batch])
        for week in batch:
            registry.register(models[week.start], f"week-{week.version}", revise=True)
        week_rows = [(*week, models[week.start].training_rows) for week in batch]
        schema = "week date, model_version int, built_from string, train_rows bigint"
        results = dataframe_from_rows(spark, week_rows, schema).join(
            replay.outcomes(models), "week", "left"
        )
        metrics_table.upsert(results.fillna(0).withColumnRenamed("week", "week_start"))
    current_metrics = metrics_table.read().filter(F.col("model_version") <= len(weeks))
    return current_metrics.select(
        "week_start", "model_version", "train_rows", *CONFUSION_CELLS
    )


class _Week(NamedTuple):
    start: date
    version: int
    built_from: str


def _scheduled_weeks(rows: DataFrame) -> list[_Week]:
    """Return the weeks in order, each with a cumulative digest of its own and all earlier rows."""
    digests = rows.groupBy("week").agg(content_digest("text", "label")).collect()
    weeks, running_hash = [], hashlib.sha256()
    for week, digest in sorted(digests, key=lambda row: row.week or date.min):
        running_hash.update(f"{week}:{digest}".encode())
        if week:
            weeks.append(_Week(week, len(weeks) + 1, running_hash.hexdigest()))
    return weeks


def promote_candidate_model(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Promote the retrained model if it outperforms the live model on user-confirmed messages.

    If no version is live yet, the source-only model is promoted first. Ties keep the live model.
    If the retrained model is already live, it stays live and is reported alongside the source-only
    model.
    """
    workspace = workspace or Workspace(spark)
    registry = ModelRegistry(workspace)
    baseline, candidate = register_old_and_new_models(
        "promote_candidate_model", data_dir, workspace
    )
    if registry.live_version() is None:
        registry.promote(baseline)
    confirmed = prepare_messages(inputs.load_labelled_inbox(spark, data_dir))
    counts = evaluate_and_promote(registry, candidate, confirmed)
    if counts is None:
        counts = count_correct(registry, [baseline, candidate], confirmed)
    return counts.withColumn("live", F.col("model_version") == registry.live_version())


def weekly_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether retraining gives a significant gain on each UTC week's user-confirmed texts.

    Texts are deduplicated within each week so that one mass mailing cannot skew the comparison.
    """
    confirmed = prepare_messages(inputs.load_labelled_inbox(spark, data_dir))
    with_week = confirmed.withColumn("week_start", utc_week("received_at"))
    texts = dedup_text(with_week, within=["week_start"])
    return paired_comparison(
        *inputs.train_old_and_new_models(spark, data_dir), texts, ["week_start"]
    )
