"""Model version lifecycle: tuning, tracking, comparison, release, import and retirement."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.functions.metrics import CONFUSION_CELLS
from textsieve.operators.classifier import prepare_messages
from textsieve.operators.cleaning import clean_corpus
from textsieve.operators.experiments import cross_validate
from textsieve.operators.feedback import deduplicate_messages
from textsieve.operators.mllib import load_mllib
from textsieve.plans import inputs
from textsieve.plans.scoring import score_with_old_and_new_models, score_with_version
from textsieve.plans.versions import (
    IncrementalUpdate,
    evaluate_and_promote,
    get_version_metrics,
    reevaluate_versions,
    register_versions,
    train_and_test,
    train_version,
)
from textsieve.runtime import materialize
from textsieve.settings import TrainingSettings
from textsieve.sources.catalog import CorpusTable
from textsieve.sources.ledger import CorpusLedger
from textsieve.sources.models import ModelCard, ModelRegistry
from textsieve.sources.workspace import Workspace

# The reviews are labelled "deceptive" or "truthful", and the default pattern maps both to ham.
REVIEW_LABEL_SETTINGS = TrainingSettings(
    label_patterns={"opinion_reviews": "deceptive"}
)

QUALITY_METRICS = ("accuracy", "weighted_f1", "auc")


def tune_and_train_classifier(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    settings: TrainingSettings = REVIEW_LABEL_SETTINGS,
    widths: Sequence[int] = (1_000, 10_000, 100_000),
    smoothings: Sequence[float] = (0.1, 1.0, 10.0),
) -> DataFrame:
    """Tune the hash bucket count and smoothing, then train, evaluate and register the best model.

    Tuning cross-validates on the training split only and writes all results to
    ``cross_validation``. The best model becomes the next version, with its settings and held-out
    metrics.
    """
    workspace = workspace or Workspace(spark)
    table = CorpusTable(workspace)
    registry = ModelRegistry(workspace)
    table.publish(clean_corpus(settings.relabel(inputs.source_rows(spark, data_dir))))
    training, held_out = settings.split(table.read())
    cv_results = cross_validate(training, widths, smoothings, seed=settings.seed)
    best = workspace.write("cross_validation", cv_results).filter("best").first()
    settings = replace(
        settings, num_features=best.num_features, smoothing=best.smoothing
    )

    version, _ = train_version(
        registry, "tune_and_train_classifier", table.read(), settings
    )
    return reevaluate_versions(registry, [version], held_out).select(
        F.lit(best.num_features).alias("num_features"),
        F.lit(best.smoothing).alias("smoothing"),
        F.lit(best.correct).cast("long").alias("cv_correct"),
        *CONFUSION_CELLS,
    )


def track_model_versions(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Train on the sources, retrain with contributions and then with feedback; list all versions.

    Each step adds to the published corpus and trains on all of it, unless the corpus is unchanged
    since the previous step. A version's metrics come from its own corpus's held-out split, and are
    null for an imported model, whose corpus is unknown. Retraining is incremental and counts only
    the texts changed by that step, unless another job has also modified the corpus.
    """
    workspace = workspace or Workspace(spark)
    ledger = CorpusLedger(workspace)
    registry = ModelRegistry(workspace)
    contributions = inputs.read_text_table(spark, data_dir, "contributions")
    steps = {
        "sources": inputs.ledger_rows_from_sources(spark, data_dir),
        "contributions": inputs.ledger_rows_from_contributions(contributions),
        "feedback": inputs.ledger_rows_from_feedback(spark, data_dir),
    }
    last_trained_folder = corpus = training_result = None
    for step, rows in steps.items():
        ledger.admit(step, rows)
        if (folder := ledger.folder) != last_trained_folder:
            previous_corpus = corpus
            corpus = ledger.table.read()
            changed = (
                ledger.changed_texts(previous_corpus, corpus)
                if training_result
                else None
            )
            update = (
                None
                if changed is None
                else IncrementalUpdate(training_result.model, changed)
            )
            _, training_result = train_version(
                registry, "track_model_versions", corpus, update=update
            )
        last_trained_folder = folder
    return get_version_metrics(registry).select(
        "model_version", "corpus_rows", *QUALITY_METRICS
    )


def evaluate_stored_versions(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    train_on: Sequence[str] = ("sources", "merged", "sources", "contributions"),
) -> DataFrame:
    """Evaluate every registered version on every corpus's held-out split for comparison.

    The corpora are "sources", "contributions" and "merged". A model is first trained on each corpus
    in ``train_on``, in order; an already registered model keeps its version. A version that was
    imported or trained with a different split may have inflated metrics due to test data leakage.
    """
    if unknown := set(train_on) - set(inputs.CORPUS_LABEL_COLUMNS):
        raise ValueError(
            f"The corpora are {list(inputs.CORPUS_LABEL_COLUMNS)}, not {sorted(unknown)}"
        )
    workspace = workspace or Workspace(spark)
    registry = ModelRegistry(workspace)
    corpus = materialize(inputs.build_merged_corpus(spark, data_dir, workspace))
    if train_on:
        training_results = train_and_test(
            corpus, {name: inputs.CORPUS_LABEL_COLUMNS[name] for name in train_on}
        )
        register_versions(
            registry, "evaluate_stored_versions", map(training_results.get, train_on)
        )
    _, held_out = TrainingSettings().split(corpus)
    metrics = reevaluate_versions(
        registry, list(registry.versions()), held_out, inputs.CORPUS_LABEL_COLUMNS
    )
    report = metrics.join(
        registry.cards().select("model_version", "corpus_rows"), "model_version"
    )
    return report.select("model_version", "test_set", "corpus_rows", *QUALITY_METRICS)


def release_models_and_score(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Train three versions, compare them with the live one, and score the inbox with the best.

    They are trained on the sources, on sources and contributions, and on contributions alone.
    Promotion is based on user-confirmed messages. The predictions overwrite ``released_verdicts``.
    """
    workspace = workspace or Workspace(spark)
    registry = ModelRegistry(workspace)
    corpus = materialize(inputs.build_merged_corpus(spark, data_dir, workspace))
    training_results = train_and_test(corpus, inputs.CORPUS_LABEL_COLUMNS)
    versions = register_versions(
        registry, "release_models_and_score", training_results.values()
    )

    confirmed = prepare_messages(inputs.load_labelled_inbox(spark, data_dir))
    confirmed = materialize(confirmed.select("text", "label"))
    if registry.live_version() is None:
        registry.promote(versions[0])
    for candidate in versions[1:]:
        evaluate_and_promote(registry, candidate, confirmed)
    return _score_inbox(
        data_dir, workspace, "released_verdicts", registry.live_version()
    )


def _score_inbox(
    data_dir: str, workspace: Workspace, table: str, version: int
) -> DataFrame:
    messages = inputs.read_text_table(workspace.spark, data_dir, "inbox_messages")
    scored = score_with_version(messages, ModelRegistry(workspace), version)
    predictions = scored.select("message_id", "model_version", "prediction", "margin")
    return workspace.write(table, deduplicate_messages(predictions))


def adopt_and_score(
    spark: SparkSession,
    model_path: str,
    data_dir: str,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Store a saved MLlib pipeline as the next version, unchanged, and filter the inbox with it.

    A missing or differently built pipeline is refused before anything is stored, and one that was
    adopted before keeps its version. The verdicts replace the table ``adopted_verdicts``.
    """
    model = load_mllib(spark, model_path)
    workspace = workspace or Workspace(spark)
    registry = ModelRegistry(workspace)
    run = registry.store(model, ModelCard(origin=model_path))
    registry.log_runs("adopt_and_score", [run])
    predictions = _score_inbox(
        data_dir, workspace, "adopted_verdicts", run.model_version
    )
    return predictions.drop("model_version")


def retire_and_rescore(
    spark: SparkSession,
    version: int,
    reason: str,
    data_dir: str,
    workspace: Workspace,
    successor: int | None = None,
) -> DataFrame:
    """Permanently retire a version and return the messages whose prediction changes as a result.

    Unless another version is live, ``successor`` is promoted, defaulting to the previously live
    version. Later training or release jobs never reactivate the retired version. The result shows
    which messages to release or quarantine, and overwrites ``overturned_verdicts/v<version>``.
    """
    registry = ModelRegistry(workspace)
    registry.retire(version, reason, successor)
    models = registry.load(version), registry.load(registry.live_version())
    predictions = score_with_old_and_new_models(
        *models, inputs.read_text_table(spark, data_dir, "inbox_messages")
    )
    changed = deduplicate_messages(
        predictions.filter("old_prediction <> new_prediction")
    )
    return workspace.write(f"overturned_verdicts/v{version}", changed)
