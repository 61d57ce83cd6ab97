"""Derive labels from user feedback on production messages."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.functions.labels import parse_feedback_label
from textsieve.operators.relational import prefilter, salted_join
from textsieve.runtime import materialize

MICROSECONDS_PER_SECOND = 1_000_000

# A message with more reports than this is a hot key and is salted across several tasks.
HOT_KEY_REPORT_THRESHOLD = 1_000
# Cap on the number of hot keys. Any message beyond the cap has at most 0.1% of a batch's reports.
MOST_BUSY_MESSAGES = 1_000


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Drop redelivered messages, which are exact duplicates."""
    return messages.dropDuplicates(["message_id"])


def latest_reports(feedback: DataFrame) -> DataFrame:
    """Return the latest report for each message, with the report count in ``reports``.

    ``label`` is the report's class, or null if it withdraws the message. Uses an aggregate rather
    than a window so that partial aggregation reduces hot keys before the shuffle.
    """
    report = F.struct(
        "reported_at",
        "feedback_id",
        parse_feedback_label(F.col("label")).alias("label"),
    )
    latest_df = feedback.groupBy("message_id").agg(
        F.max(report).alias("report"), F.count("*").alias("reports")
    )
    return latest_df.select("message_id", "report.*", "reports")


def confirmed_messages(messages: DataFrame, feedback: DataFrame) -> DataFrame:
    """Return deduplicated messages whose latest report assigns a class, with that ``label``."""
    return reported_messages(
        messages, latest_reports(feedback).filter("label IS NOT NULL")
    )


def reported_messages(messages: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Join deduplicated messages to ``latest_df``, a subset of :func:`latest_reports`.

    Few messages are ever reported, so the rest are filtered out before any text is shuffled.
    """
    latest_df = materialize(latest_df)
    reported_df = prefilter(messages, latest_df, ["message_id"])
    return deduplicate_messages(reported_df).join(latest_df, "message_id")


def join_reports_within_window(
    reports: DataFrame, messages: DataFrame, within: timedelta
) -> DataFrame:
    """Return reports made at most ``within`` after their message, joined to the message text.

    ``messages`` must be deduplicated. ``reports`` should be materialized, with the class in
    ``label``. Salting shuffles the text a second time, so only hot keys are salted.
    """
    join_keys = ["message_id"]
    is_hot_key = F.col("message_id").isin(_find_hot_message_ids(reports))
    salted_df = salted_join(
        reports.filter(is_hot_key),
        messages.filter(is_hot_key),
        join_keys,
        spread_by="feedback_id",
    )
    unsalted_df = reports.filter(~is_hot_key).join(
        prefilter(messages, reports, join_keys), join_keys
    )
    joined_df = unsalted_df.unionByName(salted_df)
    delay_micros = F.unix_micros("reported_at") - F.unix_micros("received_at")
    return joined_df.filter(
        delay_micros.between(0, within // timedelta(microseconds=1))
    ).select(
        "feedback_id",
        "message_id",
        "client_id",
        "text",
        "label",
        F.floor(delay_micros / MICROSECONDS_PER_SECOND).alias("delay_seconds"),
    )


def _find_hot_message_ids(reports: DataFrame) -> list[int]:
    counts_df = reports.filter("message_id IS NOT NULL").groupBy("message_id").count()
    hot_keys_df = counts_df.filter(F.col("count") > HOT_KEY_REPORT_THRESHOLD).orderBy(
        F.desc("count")
    )
    return [row.message_id for row in hot_keys_df.take(MOST_BUSY_MESSAGES)]
