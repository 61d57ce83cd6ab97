"""Training, evaluation and promotion steps shared by all jobs that use model versions.

Metrics are stored per version and test set. A test set is identified by a digest of its texts and
labels, so metrics for different test sets never overwrite each other, even if the names match.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from textsieve.operators.classifier import SpamModel, train_classifiers
from textsieve.operators.evaluation import (
    EvaluationMetrics,
    compare_models,
    evaluate_holdout,
    with_classification_metrics,
)
from textsieve.operators.features import Featurizer
from textsieve.operators.provenance import CONTRIBUTED_LABEL
from textsieve.runtime import dataframe_from_rows, run_concurrently
from textsieve.settings import TrainingSettings
from textsieve.sources.models import ModelCard, ModelRegistry
from textsieve.sources.upserts import UpsertTable

OUTCOME_COLUMNS = "tn bigint, fp bigint, fn bigint, tp bigint"
EVALUATION_SCHEMA = f"model_version int, test_set string, test_digest bigint, {OUTCOME_COLUMNS}, auc double"
RATIO_COLUMNS = (
    "accuracy double, weighted_f1 double, spam_precision double, spam_recall double"
)
DECISION_SCHEMA = (
    "candidate int, incumbent int, messages bigint, candidate_correct bigint,"
    " incumbent_correct bigint, promoted boolean"
)

# Maps the name of the full published corpus to its label column.
PUBLISHED_LABEL_COLUMNS = {"published": "label"}

# Number of stored versions evaluated per pass. Each pass is saved before the next one starts.
VERSIONS_PER_PASS = 16


class Training(NamedTuple):
    """A model, its corpus name, and its metrics (``figures``) by test set, including its own."""

    corpus: str
    model: SpamModel
    figures: Mapping[str, EvaluationMetrics]

    @property
    def own(self) -> EvaluationMetrics:
        return self.figures[self.corpus]

    @property
    def corpus_rows(self) -> int:
        return self.model.training_rows + sum(self.own.cells)


class IncrementalUpdate(NamedTuple):
    """A model trained in this run, and the texts that were inserted or relabelled since."""

    model: SpamModel
    changed: DataFrame


def train_and_test(
    corpus: DataFrame,
    labels: Mapping[str, str] = PUBLISHED_LABEL_COLUMNS,
    settings: TrainingSettings = TrainingSettings(),
    common_test: str | None = None,
    update: IncrementalUpdate | None = None,
) -> dict[str, Training]:
    """Train a model per corpus in one pass, then evaluate each on its holdout set in a second.

    ``corpus`` must be materialized and contain all corpora. ``labels`` maps each corpus name to its
    label column, which is null for texts outside that corpus. All models are also evaluated on
    ``common_test``. Each corpus needs both classes, except the contributions-only corpus, which may
    be all spam. With ``update``, training reads only the changed texts and produces the same model.
    """
    train_df, holdout_df = settings.split(corpus)
    base_model = None
    if update:
        base_model = update.model
        train_df = settings.split(update.changed)[0]
    featurizer = Featurizer(settings.num_features)
    label_columns = list(labels.values())
    classifiers = train_classifiers(
        train_df,
        label_columns,
        featurizer,
        settings.smoothing,
        [CONTRIBUTED_LABEL],
        base_model,
    )
    models = dict(zip(labels, classifiers))
    test_sets = {name: dict.fromkeys([name, common_test or name]) for name in labels}
    eval_pairs = [
        (models[name], labels[test]) for name in labels for test in test_sets[name]
    ]
    metrics = iter(evaluate_holdout(eval_pairs, holdout_df))
    return {
        name: Training(
            name, models[name], {test: next(metrics) for test in test_sets[name]}
        )
        for name in labels
    }


def register_versions(
    registry: ModelRegistry,
    job: str,
    results: Iterable[Training],
    settings: TrainingSettings = TrainingSettings(),
) -> list[int]:
    """Register each model, log its run and metrics, and return the new or existing versions."""
    results = list(results)
    params = (
        settings.label_patterns,
        settings.train_fraction,
        settings.seed,
        settings.smoothing,
    )
    runs = [
        registry.store(
            r.model, ModelCard(r.corpus, r.corpus_rows, r.own.digest, *params)
        )
        for r in results
    ]
    evaluations = [
        (run.model_version, test_set, metrics)
        for run, result in zip(runs, results)
        for test_set, metrics in result.figures.items()
    ]
    run_concurrently(
        registry.spark,
        lambda: registry.log_runs(job, runs),
        lambda: _record_holdout_metrics(registry, evaluations),
    )
    return [run.model_version for run in runs]


def train_version(
    registry: ModelRegistry,
    job: str,
    corpus: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    update: IncrementalUpdate | None = None,
) -> tuple[int, Training]:
    """Train on a full materialized corpus and register the model version with its metrics."""
    (result,) = train_and_test(
        corpus, PUBLISHED_LABEL_COLUMNS, settings, update=update
    ).values()
    return register_versions(registry, job, [result], settings)[0], result


def reevaluate_versions(
    registry: ModelRegistry,
    versions: Sequence[int],
    holdout_df: DataFrame,
    labels: Mapping[str, str] = PUBLISHED_LABEL_COLUMNS,
) -> DataFrame:
    """Evaluate stored model versions on each test set and return the recorded metrics."""
    evaluated = []
    for start in range(0, len(versions), VERSIONS_PER_PASS):
        models = {
            v: registry.load(v) for v in versions[start : start + VERSIONS_PER_PASS]
        }
        pairs = [(version, name) for version in models for name in labels]
        results = evaluate_holdout(
            [(models[v], labels[name]) for v, name in pairs], holdout_df
        )
        _record_holdout_metrics(
            registry, [(*pair, metrics) for pair, metrics in zip(pairs, results)]
        )
        evaluated += [(*pair, metrics.digest) for pair, metrics in zip(pairs, results)]
    table = holdout_metrics_table(registry)
    schema = "model_version int, test_set string, test_digest bigint"
    metrics_df = table.read().drop("test_set")
    return dataframe_from_rows(registry.spark, evaluated, schema).join(
        metrics_df, table.keys
    )


def _record_holdout_metrics(
    registry: ModelRegistry, evaluations: Iterable[tuple[int, str, EvaluationMetrics]]
) -> None:
    rows = {
        (version, metrics.digest): (version, name, *metrics)
        for version, name, metrics in evaluations
    }
    metrics_df = dataframe_from_rows(registry.spark, rows.values(), EVALUATION_SCHEMA)
    holdout_metrics_table(registry).upsert(
        with_classification_metrics(metrics_df).coalesce(1)
    )


def holdout_metrics_table(registry: ModelRegistry) -> UpsertTable:
    keys = ["model_version", "test_digest"]
    return registry.table(
        "metrics/holdout", f"{EVALUATION_SCHEMA}, {RATIO_COLUMNS}", keys
    )


def get_version_metrics(registry: ModelRegistry) -> DataFrame:
    """Return each version's model card with the holdout metrics for its own corpus."""
    table = holdout_metrics_table(registry)
    return registry.cards().join(table.read(), table.keys, "left")


def count_correct(
    registry: ModelRegistry, versions: list[int], feedback_df: DataFrame
) -> DataFrame:
    """Record each stored version's count of correct predictions on normalised, labelled messages."""
    models = {version: registry.load(version) for version in versions}
    counts_df = compare_models(models, feedback_df, "model_version").selectExpr(
        "model_version", "tn + fp + fn + tp AS messages", "tn + tp AS correct"
    )
    return registry.metrics("user_feedback", "messages bigint, correct bigint").upsert(
        counts_df
    )


def evaluate_and_promote(
    registry: ModelRegistry, candidate: int, feedback_df: DataFrame
) -> DataFrame | None:
    """Promote ``candidate`` if it is more accurate than the live version, and record the decision.

    A retired candidate is evaluated but never promoted. Returns the :func:`count_correct` results
    for both versions, or None if the candidate is already live.
    """
    incumbent = registry.live_version()
    if candidate == incumbent:
        return None
    counts_df = count_correct(registry, [incumbent, candidate], feedback_df)
    counts_by_version = {row.model_version: row for row in counts_df.collect()}
    new = counts_by_version[candidate]
    old = counts_by_version[incumbent]
    should_promote = new.correct > old.correct and candidate not in registry.retired()
    decision = (
        candidate,
        incumbent,
        new.messages,
        new.correct,
        old.correct,
        should_promote,
    )
    decisions(registry).upsert(
        dataframe_from_rows(registry.spark, [decision], DECISION_SCHEMA)
    )
    if should_promote:
        registry.promote(candidate)
    return counts_df


def decisions(registry: ModelRegistry) -> UpsertTable:
    return registry.table("decisions", DECISION_SCHEMA, ["candidate", "incumbent"])
