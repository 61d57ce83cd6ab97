"""Batch scoring of stored messages.

Messages are scored in their input partitions and deduplicated afterwards, so the shuffle
moves predictions rather than message text.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.functions.labels import SPAM
from textsieve.operators.classifier import (
    SpamModel,
    classify_messages,
    predict_with_models,
    prepare_messages,
)
from textsieve.operators.explanations import explain_spam_predictions
from textsieve.operators.feedback import deduplicate_messages
from textsieve.operators.mllib import to_mllib
from textsieve.plans import inputs
from textsieve.plans.retraining import register_old_and_new_models
from textsieve.runtime import materialize, repartition_small_scan
from textsieve.sources.datasets import (
    SourceSpec,
    read_messages,
    require_distinct_names,
    union_sources,
)
from textsieve.sources.folders import next_numbered_folder
from textsieve.sources.models import ModelRegistry
from textsieve.sources.tables import read_table
from textsieve.sources.upserts import UpsertTable
from textsieve.sources.workspace import Workspace


def score_new_messages(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Score the inbox with the live model, or else the saved one, and overwrite ``predictions``."""
    workspace = workspace or Workspace(spark)
    model = inputs.get_or_create_serving_model(data_dir, workspace)
    scored = classify_messages(
        model, inputs.read_text_table(spark, data_dir, "inbox_messages")
    )
    predictions = scored.select(
        "message_id", "prediction", "margin", "spam_probability"
    )
    return workspace.write("predictions", deduplicate_messages(predictions))


def score_datasets(
    spark: SparkSession, specs: Sequence[SourceSpec], workspace: Workspace
) -> DataFrame:
    """Score datasets with the live or saved model, and count flagged messages per dataset.

    Each dataset is written to ``scored/<name>`` with its original columns and the predictions.
    """
    require_distinct_names(specs)
    model = inputs.load_stored_model(workspace)
    scored = {
        f"scored/{spec.name}": classify_messages(model, read_messages(spark, spec))
        for spec in specs
    }
    stored = workspace.write_all(scored).values()
    totals = F.count("*").alias("messages"), F.expr(
        "count_if(prediction = 1) AS flagged"
    )
    return union_sources(
        [
            rows.agg(F.lit(spec.name).alias("source"), *totals)
            for spec, rows in zip(specs, stored)
        ]
    )


def export_mllib_model(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Export the serving model as a standard MLlib pipeline, and score the inbox with the export.

    Each export goes to a new folder, ``mllib_models/export=<number>``. Any Spark application can
    load it and apply it to raw ``text``.
    """
    workspace = workspace or Workspace(spark)
    path = next_numbered_folder(spark, workspace.path("mllib_models"), "export=")
    to_mllib(spark, inputs.get_or_create_serving_model(data_dir, workspace)).save(path)
    messages = inputs.read_text_table(spark, data_dir, "inbox_messages")
    predictions = (
        PipelineModel.load(path)
        .transform(messages)
        .select(
            "message_id",
            F.col("prediction").cast("int"),
            vector_to_array("probability")[SPAM].alias("spam_probability"),
        )
    )
    return deduplicate_messages(predictions)


def score_uncleaned_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each message both without and with the text normalization used in training."""
    model = inputs.train_source_model(spark, data_dir)
    messages = inputs.read_text_table(spark, data_dir, "inbox_messages")
    raw_predictions = classify_messages(model, messages, normalize=False).selectExpr(
        "message_id", "text", "prediction AS raw_prediction", "margin AS raw_margin"
    )
    predictions = classify_messages(model, raw_predictions).selectExpr(
        "message_id", "raw_prediction", "raw_margin", "prediction AS clean_prediction"
    )
    return deduplicate_messages(predictions)


def score_with_version(
    messages: DataFrame, registry: ModelRegistry, version: int | None = None
) -> DataFrame:
    """Score with a registered version (default: latest) and add a ``model_version`` column."""
    version = registry.resolve(version)
    scored = classify_messages(registry.load(version), messages)
    return scored.withColumn("model_version", F.lit(version))


def score_with_model_version(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    rollout: datetime = inputs.CURRENT_PERIOD_START,
) -> DataFrame:
    """Score messages from before a rollout with the first model, later ones with the latest."""
    workspace = workspace or Workspace(spark)
    registry = ModelRegistry(workspace)
    pinned_version, _ = register_old_and_new_models(
        "score_with_model_version", data_dir, workspace
    )
    messages = read_table(spark, data_dir, "inbox_messages")
    after_rollout = inputs.is_on_or_after("received_at", rollout)
    earlier = repartition_small_scan(messages.filter(~after_rollout))
    later = repartition_small_scan(messages.filter(after_rollout))
    scored = score_with_version(earlier, registry, pinned_version).unionByName(
        score_with_version(later, registry)
    )
    return deduplicate_messages(
        scored.select("message_id", "model_version", "prediction", "margin")
    )


def predictions_upsert_table(workspace: Workspace) -> UpsertTable:
    schema = "message_id bigint, client_id bigint, prediction int"
    return UpsertTable(workspace, "verdicts", schema, ["message_id"])


def score_with_old_and_new_models(
    old_model: SpamModel, new_model: SpamModel, messages: DataFrame
) -> DataFrame:
    """Score raw inbox messages with both models in a single pass."""
    return predict_with_models(
        {1: old_model, 2: new_model}, prepare_messages(messages)
    ).selectExpr(
        "message_id",
        "client_id",
        "prediction_1 AS old_prediction",
        "prediction_2 AS new_prediction",
    )


def rescore_after_retraining(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Return the messages whose prediction changes after retraining with contributions.

    Messages missing from the ``verdicts`` table are first inserted with the old model's
    predictions, then changed predictions are upserted. Both models score in the same pass.
    """
    old_model, new_model = inputs.train_old_and_new_models(spark, data_dir, workspace)
    scored = score_with_old_and_new_models(
        old_model, new_model, inputs.read_text_table(spark, data_dir, "inbox_messages")
    )
    predictions = materialize(deduplicate_messages(scored))
    changed = predictions.filter("old_prediction <> new_prediction")

    predictions_table = predictions_upsert_table(workspace or Workspace(spark))
    missing = predictions.join(predictions_table.read(), "message_id", "anti")
    predictions_table.upsert(missing.withColumnRenamed("old_prediction", "prediction"))
    predictions_table.upsert(changed.withColumnRenamed("new_prediction", "prediction"))
    return changed


def score_mail_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the unlabelled mail archive and report the predicted spam rate per mailbox."""
    messages = inputs.read_text_table(spark, data_dir, "mail_archive").selectExpr(
        "substring_index(file_path, '/', 1) AS mailbox", "message AS text"
    )
    return (
        classify_messages(inputs.train_source_model(spark, data_dir), messages)
        .groupBy("mailbox")
        .agg(
            F.count("*").alias("messages"),
            F.expr("count_if(prediction = 1) AS flagged"),
        )
        .withColumn("spam_share", F.expr("flagged / messages"))
    )


def explain_spam_verdicts(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` contributing tokens for each inbox message flagged as spam."""
    # All later steps reuse the partitioning from the deduplication shuffle.
    messages = prepare_messages(
        deduplicate_messages(read_table(spark, data_dir, "inbox_messages"))
    )
    return explain_spam_predictions(
        inputs.train_source_model(spark, data_dir), messages, "message_id", k
    )
