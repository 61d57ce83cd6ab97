"""Training jobs: publish a corpus from labelled sources, then train, save and evaluate a model."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.functions import metrics
from textsieve.operators import evaluation, profiling
from textsieve.operators.classifier import (
    SpamModel,
    classify_messages,
    predict,
    train_classifier,
)
from textsieve.operators.cleaning import clean_corpus
from textsieve.operators.sampling import train_test_split
from textsieve.plans import inputs
from textsieve.plans.ingest import load_deliveries
from textsieve.plans.versions import OUTCOME_COLUMNS, Training, register_versions
from textsieve.runtime import (
    dataframe_from_rows,
    materialize,
    run_concurrently,
    repartition_small_scan,
)
from textsieve.settings import TrainingSettings, require_job_inputs
from textsieve.sources import deliveries
from textsieve.sources.catalog import CorpusTable
from textsieve.sources.datasets import (
    LoadedSources,
    SourceSpec,
    land_sources,
    load_sources,
    messages_from_values,
    status_report,
)
from textsieve.sources.models import ModelRegistry, load_model, save_model
from textsieve.sources.tables import read_table
from textsieve.sources.workspace import Workspace

# Synthetic messages (two spam, two ham) used to sanity-check a new model's predictions.
SAMPLE_MESSAGES = (
    "Congratulations! A cash prize is waiting. Click to claim your free bonus today.",
    "Your password expires tonight. Verify your bank account at once to keep access.",
    "Draft agenda attached. Can we move the budget review to Monday morning?",
    "Thanks for the notes. I will send the team the new schedule tomorrow.",
)


def _publish_and_train(
    corpus: DataFrame, workspace: Workspace, settings: TrainingSettings
) -> tuple[SpamModel, DataFrame]:
    """Publish a corpus, and train from the catalog table.

    Returns the model and the held-out split.
    """
    table = CorpusTable(workspace)
    table.publish(corpus)
    training, held_out = settings.split(table.read())
    return settings.train(training), held_out


def _save_and_evaluate(
    model: SpamModel,
    held_out: DataFrame,
    workspace: Workspace,
    settings: TrainingSettings,
    extra_reports: Mapping[str, DataFrame],
) -> DataFrame:
    """Overwrite the saved model, write its reports and ``extra_reports``, and return its metrics.

    The model is also registered as a version, making it a candidate for promotion.
    """
    spark = workspace.spark
    registry = ModelRegistry(workspace)
    samples = messages_from_values(spark, SAMPLE_MESSAGES).coalesce(1)
    (holdout_metrics, auc_raw), *_ = run_concurrently(
        spark,
        lambda: evaluation.evaluate_with_raw_auc(model, held_out),
        lambda: save_model(spark, model, workspace.path(inputs.MODEL_FOLDER)),
        lambda: workspace.write(
            "sample_predictions", classify_messages(model, samples)
        ),
        lambda: workspace.write_all(extra_reports),
    )
    training = Training("sources", model, {"sources": holdout_metrics})
    written, _ = run_concurrently(
        spark,
        lambda: workspace.write_all(_build_quality_reports(spark, training, auc_raw)),
        lambda: register_versions(registry, "training", [training], settings),
    )
    return written["metrics"]


def _build_quality_reports(
    spark: SparkSession, training: Training, auc_raw: float | None
) -> dict[str, DataFrame]:
    cells = training.own.cells
    sizes = (training.corpus_rows, training.model.training_rows)
    schema = f"corpus_rows bigint, train_rows bigint, {OUTCOME_COLUMNS}, auc double, auc_raw double"
    outcomes = dataframe_from_rows(
        spark, [(*sizes, *cells, training.own.auc, auc_raw)], schema
    )
    confusion_rows = [
        (*pair, n) for pair, n in zip(metrics.CONFUSION_CELLS.values(), cells) if n
    ]
    counts = dataframe_from_rows(
        spark, confusion_rows, "label int, prediction int, n bigint"
    )
    return {
        "metrics": evaluation.with_classification_metrics(outcomes),
        "confusion_counts": counts.coalesce(1),
    }


def train_from_sources(
    spark: SparkSession,
    specs: Sequence[SourceSpec],
    workspace: Workspace | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Run the training job on any datasets, such as CSV files in a bucket, and return its metrics.

    Writes ``source_status``, ``source_counts``, ``corpus``, ``cleaning``, ``class_counts``,
    ``model``, ``metrics``, ``confusion_counts`` and ``sample_predictions``, and a model version.
    """
    return _train_from_sources(
        load_sources(spark, specs), workspace or Workspace(spark), settings
    )


def _train_from_sources(
    sources: LoadedSources, workspace: Workspace, settings: TrainingSettings
) -> DataFrame:
    counted_corpus = profiling.CountedCorpus(
        settings.relabel(repartition_small_scan(sources.rows)), sources.names
    )
    (model, held_out), _ = run_concurrently(
        workspace.spark,
        lambda: _publish_and_train(counted_corpus.corpus, workspace, settings),
        lambda: workspace.write("source_status", sources.report()),
    )
    rows_in = sum(counted_corpus.source_rows().values())
    class_counts = counted_corpus.class_counts()
    cleaning_stats = class_counts.selectExpr(
        f"{rows_in}L AS rows_in", "sum(n_texts) AS rows_kept"
    )
    reports = {
        "source_counts": counted_corpus.source_counts(),
        "class_counts": class_counts,
        "cleaning": cleaning_stats.withColumn(
            "rows_removed", F.expr("rows_in - rows_kept")
        ),
    }
    return _save_and_evaluate(model, held_out, workspace, settings, reports).selectExpr(
        f"{rows_in}L AS rows_loaded",
        "corpus_rows",
        *metrics.CONFUSION_CELLS,
        "accuracy",
        "weighted_f1",
        "auc",
        "auc_raw",
    )


def land_and_train(
    spark: SparkSession,
    specs: Sequence[SourceSpec],
    workspace: Workspace | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Copy datasets to the raw zone as Parquet, and run the training job on the copies.

    Each source is read once. An unreadable source is skipped, even if an earlier run left
    a copy of it. Writes ``raw`` and ``landing_status`` in addition to the usual training outputs.
    """
    workspace = workspace or Workspace(spark)
    raw_zone = workspace.path("raw")
    statuses = land_sources(spark, specs, raw_zone)
    workspace.write("landing_status", status_report(spark, statuses))
    landed_specs = [
        replace(spec, path=f"{raw_zone}/{spec.name}", format="parquet", options={})
        for spec, entry in zip(specs, statuses)
        if entry.status == "landed"
    ]
    sources = load_sources(spark, landed_specs)
    skipped = (entry for entry in statuses if entry.status != "landed")
    return _train_from_sources(
        replace(sources, statuses=(*sources.statuses, *skipped)), workspace, settings
    )


def train_from_landed_sources(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Merge the landed tables, publish their corpus, and train, evaluate and save a model."""
    specs = [inputs.build_landed_spec(data_dir, name) for name in inputs.LANDED_COLUMNS]
    return train_from_sources(spark, specs, workspace, settings)


def stage_and_train_classifier(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Run the end-to-end job: stage, load, clean and publish the delivered CSV files, then train.

    Every step overwrites its output, so the job is idempotent and can be rerun if interrupted.
    """
    require_job_inputs(spark, data_dir, ["source_manifest", "source_files"])
    workspace = workspace or Workspace(spark)
    files = read_table(spark, data_dir, "source_files")
    manifest = read_table(spark, data_dir, "source_manifest")

    raw_zone = deliveries.stage_deliveries(files, manifest, workspace)
    rows = settings.relabel(load_deliveries(raw_zone, manifest, workspace))
    counted_corpus = profiling.CountedCorpus(rows, sources=[])
    model, held_out = _publish_and_train(counted_corpus.corpus, workspace, settings)
    reports = {
        "class_counts": counted_corpus.class_counts(),
        "silent_sources": deliveries.silent_sources(files, manifest),
    }
    return _save_and_evaluate(model, held_out, workspace, settings, reports).select(
        "corpus_rows", "train_rows", *metrics.CONFUSION_CELLS, "accuracy", "weighted_f1"
    )


def train_and_save_model(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train on the published corpus, save the model, then reload it and return its parameters."""
    workspace = workspace or Workspace(spark)
    corpus = clean_corpus(settings.relabel(inputs.source_rows(spark, data_dir)))
    model, _ = _publish_and_train(corpus, workspace, settings)
    save_model(spark, model, path := workspace.path(inputs.MODEL_FOLDER))
    return load_model(spark, path).parameters(spark)


def classify_labelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier on long documents with toxicity labels; return held-out predictions."""
    labels = read_table(spark, data_dir, "labels").withColumnRenamed("toxic", "label")
    labelled = inputs.read_text_table(spark, data_dir, "documents").join(
        labels, "doc_id"
    )
    corpus = materialize(clean_corpus(labelled, F.min("doc_id").alias("doc_id")))
    training, held_out = train_test_split(corpus)
    scored = predict(train_classifier(training), held_out)
    return scored.select("doc_id", "label", "prediction", "margin")
