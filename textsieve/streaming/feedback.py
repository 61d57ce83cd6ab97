"""Streaming join of incoming messages with their feedback reports."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.functions.labels import parse_feedback_label
from textsieve.functions.periods import utc_day
from textsieve.operators.feedback import join_reports_within_window
from textsieve.operators.relational import prefilter, salted_join
from textsieve.runtime import materialize
from textsieve.sources.tables import stream_table
from textsieve.sources.upserts import AppendTable, PartitionedLog
from textsieve.sources.workspace import Workspace
from textsieve.streaming.runner import deduplicate_stream, run_foreach_batch

REPORTING_WINDOW = timedelta(days=7)

# Shared schema for messages and reports; only reports have a non-null feedback_id.
ARRIVAL_SCHEMA = (
    "message_id bigint, day date, client_id bigint, received_at timestamp, text string,"
    " feedback_id bigint, reported_at timestamp, label int"
)
EXAMPLE_SCHEMA = (
    "feedback_id bigint, message_id bigint, client_id bigint, text string, label int,"
    " delay_seconds bigint"
)


def stream_feedback_join(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append every report made within a week of its message to ``labelled_examples``.

    Either side may arrive first or arbitrarily late. A stream-stream join would have to keep every
    text in state indefinitely, so both sides are appended to Parquet instead, and each batch is
    joined with the day partitions that could contain a match.
    """
    workspace = workspace or Workspace(spark)
    event_log = PartitionedLog(workspace, "feedback_arrivals", ARRIVAL_SCHEMA, "day")
    examples_table = AppendTable(workspace, "labelled_examples", EXAMPLE_SCHEMA)

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = materialize(batch_df)
        event_log.append(new_events, batch_id)
        earlier = read_join_candidates(event_log, new_events, batch_id)
        combined = new_events.unionByName(earlier)
        pending_reports = materialize(
            _select_reports(new_events).unionByName(
                _find_reports_for_late_messages(earlier, new_events)
            )
        )
        examples_table.append(
            join_reports_within_window(
                pending_reports, _select_messages(combined), REPORTING_WINDOW
            ),
            batch_id,
        )

    messages = deduplicate_stream(
        stream_table(spark, data_dir, "inbox_messages"), "message_id"
    )
    reports = stream_table(spark, data_dir, "label_feedback").withColumn(
        "label", parse_feedback_label(F.col("label"))
    )
    events = messages.unionByName(
        reports.filter("label IS NOT NULL"), allowMissingColumns=True
    )
    events_with_day = events.withColumn(
        "day", utc_day(F.coalesce("received_at", "reported_at"))
    )
    run_foreach_batch(
        events_with_day, join_batch, workspace, "labelled_examples", interval
    )
    return examples_table.read()


def read_join_candidates(
    event_log: PartitionedLog, new_events: DataFrame, batch_id: int
) -> DataFrame:
    """Read the rows from earlier batches that could join with ``new_events``.

    Only partitions for the week before a new report or after a new message are read. Unless the
    batch is very large, the scan also filters on ``message_id`` to avoid shuffling unrelated rows.
    """
    direction = F.expr("IF(feedback_id IS NULL, 1, -1)")
    days = {
        day + timedelta(offset * sign)
        for day, sign in new_events.select("day", direction).distinct().collect()
        for offset in range(REPORTING_WINDOW.days + 1)
    }
    return prefilter(event_log.read(days, before=batch_id), new_events, ["message_id"])


def _find_reports_for_late_messages(
    earlier: DataFrame, new_events: DataFrame
) -> DataFrame:
    """Return earlier reports whose message arrived in this batch, without reading message text."""
    message_ids = (
        _select_messages(new_events)
        .filter("received_at IS NOT NULL")
        .select("message_id")
    )
    return salted_join(
        _select_reports(earlier), message_ids, ["message_id"], spread_by="feedback_id"
    )


def _select_messages(events: DataFrame) -> DataFrame:
    return events.filter("feedback_id IS NULL").select(
        "message_id", "client_id", "received_at", "text"
    )


def _select_reports(events: DataFrame) -> DataFrame:
    return events.filter("feedback_id IS NOT NULL").select(
        "feedback_id", "message_id", "reported_at", "label"
    )
