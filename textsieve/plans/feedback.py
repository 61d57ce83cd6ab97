"""Jobs that apply user label feedback and prioritise unlabelled messages for labelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.functions.hashing import is_training
from textsieve.operators.classifier import train_classifier
from textsieve.operators.feedback import deduplicate_messages, latest_reports
from textsieve.operators.moderation import select_most_uncertain, unlabelled_texts
from textsieve.operators.relational import lookup_join, prefilter
from textsieve.plans import inputs
from textsieve.runtime import materialize
from textsieve.sources.tables import SCHEMAS, read_table
from textsieve.sources.upserts import AppendTable, UpsertTable
from textsieve.sources.workspace import Workspace

LABELLED_SCHEMA = (
    "message_id bigint, text string, label int, feedback_id bigint, reported_at timestamp,"
    " reports bigint"
)


def apply_feedback(
    feedback: DataFrame, messages: DataFrame, workspace: Workspace
) -> DataFrame:
    """Upsert new feedback into ``labelled_messages`` and return the table.

    All reports are stored in ``feedback_log``, and a message is reprocessed when its report count
    in the table is lower than in the log. Out-of-order and duplicate feedback is therefore safe,
    and reports in ``unmatched_feedback`` are applied once their message arrives.
    """
    feedback_log = AppendTable(workspace, "feedback_log", SCHEMAS["label_feedback"])
    labelled_table = UpsertTable(
        workspace,
        "labelled_messages",
        LABELLED_SCHEMA,
        ["message_id"],
        present="label IS NOT NULL",
    )
    feedback_log.append(feedback.join(feedback_log.read(), "feedback_id", "anti"))
    reports = feedback_log.read()

    latest = latest_reports(reports)
    pending = materialize(
        latest.join(labelled_table.read(), ["message_id", "reports"], "anti")
    )
    matched_messages = deduplicate_messages(
        prefilter(messages, pending, ["message_id"])
    )
    texts = matched_messages.select("message_id", "text", F.lit(True).alias("known"))
    changes = materialize(pending.join(texts, "message_id", "left"))
    text_if_labelled = F.when(F.col("label").isNotNull(), F.col("text"))
    labelled_table.upsert(changes.filter("known").withColumn("text", text_if_labelled))

    unmatched_ids = changes.filter("known IS NULL").select("message_id")
    unmatched_reports = lookup_join(
        reports, unmatched_ids, ["message_id"], spread_by="feedback_id"
    )
    workspace.write("unmatched_feedback", unmatched_reports)
    return labelled_table.read()


def apply_label_feedback(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Apply each inbox message's latest user report and return the labelled messages."""
    feedback = read_table(spark, data_dir, "label_feedback")
    messages = read_table(spark, data_dir, "inbox_messages")
    return apply_feedback(feedback, messages, workspace or Workspace(spark))


def queue_texts_for_labelling(
    spark: SparkSession, data_dir: str, k: int = 100
) -> DataFrame:
    """Select the ``k`` unlabelled inbox texts where moderation would prevent the most errors.

    Texts are ranked by message count multiplied by the model's estimated error probability.
    """
    corpus = materialize(inputs.build_source_corpus(spark, data_dir))
    messages = read_table(spark, data_dir, "inbox_messages")
    candidates = unlabelled_texts(
        messages, read_table(spark, data_dir, "label_feedback"), corpus
    )
    return select_most_uncertain(
        train_classifier(corpus.filter(is_training())), candidates, k
    )
