"""Prioritize moderation by finding uncertain predictions and the hosts that spam links to."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.functions.links import extract_link_hosts
from textsieve.functions.metrics import logistic
from textsieve.operators.classifier import SpamModel, classify_messages, predict
from textsieve.operators.cleaning import filter_min_length, normalize
from textsieve.operators.explanations import RANKING_DECIMALS
from textsieve.operators.feedback import deduplicate_messages, latest_reports
from textsieve.operators.relational import top_k, with_column_no_pushdown


def unlabelled_texts(
    messages: DataFrame, feedback: DataFrame, labelled_df: DataFrame
) -> DataFrame:
    """Return texts that meet the minimum length and have no label from users or ``labelled_df``.

    The result has one row per text, with its ``messages`` count and minimum ``message_id``.
    """
    reports_df = latest_reports(feedback).select("message_id", "label")
    cleaned_df = filter_min_length(
        normalize(deduplicate_messages(messages).select("message_id", "text"))
    )
    return (
        cleaned_df.join(reports_df, "message_id", "left")
        .unionByName(labelled_df.select("text", "label"), allowMissingColumns=True)
        .groupBy("text")
        .agg(
            F.min("message_id").alias("message_id"),
            F.count("message_id").alias("messages"),
            F.count("label").alias("labels"),
        )
        .filter("labels = 0")
        .drop("labels")
    )


def select_most_uncertain(model: SpamModel, texts: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` :func:`unlabelled_texts` by expected misclassified message count."""
    expected_errors = F.col("messages") * logistic(-F.abs("margin"))
    scored_df = predict(model, texts).withColumn("expected_errors", expected_errors)
    order_by = [F.round("expected_errors", RANKING_DECIMALS).desc(), F.asc("text")]
    return top_k(scored_df, order_by, k).select(
        "rank", "message_id", "text", "messages", "prediction", "expected_errors"
    )


def host_reputations(
    model: SpamModel, messages: DataFrame, feedback: DataFrame
) -> DataFrame:
    """Aggregate model predictions and user reports by linked ``host``.

    Only messages with a link are scored, and their hosts are shuffled rather than their texts.
    """
    with_links_df = with_column_no_pushdown(
        messages, "hosts", extract_link_hosts("text")
    ).filter("size(hosts) > 0")
    predictions_df = classify_messages(model, with_links_df).select(
        "message_id", "received_at", "hosts", "prediction"
    )
    return (
        deduplicate_messages(predictions_df)
        .join(latest_reports(feedback), "message_id", "left")
        .withColumn("host", F.explode("hosts"))
        .groupBy("host")
        .agg(
            F.count("*").alias("messages"),
            F.expr("count_if(prediction = 1) AS flagged"),
            F.expr("count_if(label = 1) AS reported_spam"),
            F.expr("count_if(label = 0) AS reported_ham"),
            F.expr("count_if(label = 1 AND prediction = 0) AS missed_spam"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
