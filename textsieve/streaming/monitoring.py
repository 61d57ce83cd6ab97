"""Streaming metrics for usage, model quality, feature drift and mass-mail bursts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.functions import metrics
from textsieve.functions.periods import utc_day
from textsieve.functions.text import text_digest
from textsieve.operators import bursts, usage
from textsieve.operators.cleaning import filter_min_length, normalize
from textsieve.operators.drift import drift_from_baseline
from textsieve.operators.evaluation import outcome_counts
from textsieve.operators.features import TEXTS_BUCKET, Featurizer, bucket_totals
from textsieve.operators.relational import prefilter
from textsieve.plans.inputs import build_source_corpus
from textsieve.runtime import materialize
from textsieve.sources.folders import is_committed
from textsieve.sources.tables import stream_table
from textsieve.sources.upserts import PartitionedLog, UpsertTable
from textsieve.sources.workspace import Workspace
from textsieve.streaming.runner import deduplicate_stream, run_foreach_batch

WINDOW_MINUTES = 60
SLIDE_MINUTES = 15

# Session gap: a longer gap between two messages with the same text starts a new burst.
BURST_GAP = timedelta(hours=72)
BURST_MESSAGES = 3
ACTIVITY_SCHEMA = (
    "digest binary, slot bigint, client_id bigint, first_at timestamp, last_at timestamp,"
    " messages bigint"
)


def stream_usage_windows(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate calls, errors and latency per endpoint in one-hour windows sliding by 15 minutes."""
    workspace = workspace or Workspace(spark)
    windows_table = UpsertTable(
        workspace,
        "usage_windows",
        "window_start timestamp, endpoint string, calls bigint, errors bigint,"
        " timed_calls bigint, total_ms double, max_ms double",
        keys=["window_start", "endpoint"],
        combine={**dict.fromkeys(usage.ADDITIVE_TOTALS, "sum"), "max_ms": "max"},
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        windows_table.upsert(
            usage.aggregate_sliding_windows(batch_df, WINDOW_MINUTES, SLIDE_MINUTES),
            batch_id,
        )

    log = stream_table(spark, data_dir, "prediction_log")
    calls = log.select("call_id", "called_at", "endpoint", "status", "latency_ms")
    run_foreach_batch(
        deduplicate_stream(calls, "call_id"),
        upsert_batch,
        workspace,
        "usage_windows",
        interval,
    )
    mean_latency = F.try_divide("total_ms", "timed_calls").alias("mean_ms")
    return windows_table.read().select(
        "window_start", "endpoint", "calls", "errors", mean_latency, "max_ms"
    )


def stream_model_metrics(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain confusion matrix counts and accuracy per model version and UTC day."""
    workspace = workspace or Workspace(spark)
    keys = ["day", "model_version"]
    outcomes_table = UpsertTable(
        workspace,
        "daily_outcomes",
        "day date, model_version int, tn bigint, fp bigint, fn bigint, tp bigint",
        keys,
        combine=dict.fromkeys(metrics.CONFUSION_CELLS, "sum"),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        outcomes_table.upsert(outcome_counts(batch_df, keys), batch_id)

    labelled = usage.filter_labelled_predictions(
        stream_table(spark, data_dir, "prediction_log")
    ).select(
        "call_id",
        utc_day("called_at").alias("day"),
        "model_version",
        "label",
        "prediction",
    )
    run_foreach_batch(
        deduplicate_stream(labelled, "call_id"),
        upsert_batch,
        workspace,
        "daily_outcomes",
        interval,
    )
    return outcomes_table.read().withColumn("accuracy", metrics.accuracy())


def stream_feature_drift(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track feature drift between live traffic and the source corpus per UTC day.

    Each batch updates token totals and recomputes the PSI only for the days it contains.
    """
    workspace = workspace or Workspace(spark)
    featurizer = Featurizer()
    if not is_committed(spark, workspace.path("drift/baseline")):
        corpus_counts = featurizer.counts(build_source_corpus(spark, data_dir))
        workspace.write("drift/baseline", bucket_totals(corpus_counts))
    baseline = workspace.read("drift/baseline")
    totals_table = UpsertTable(
        workspace,
        "drift/totals",
        "day date, bucket int, tokens bigint, texts bigint",
        keys=["day", "bucket"],
        combine={"tokens": "sum", "texts": "sum"},
    )
    drift_table = UpsertTable(
        workspace,
        "drift/daily",
        "day date, messages bigint, tokens bigint, psi double",
        ["day"],
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = totals_table.upsert(
            bucket_totals(featurizer.counts(normalize(batch_df)), ["day"]), batch_id
        )
        days = [
            row.day
            for row in batch_totals.filter(F.col("bucket") == TEXTS_BUCKET).collect()
        ]
        drift = drift_from_baseline(
            totals_table.unfolded(), baseline, days, featurizer.num_features
        )
        drift_table.upsert(drift, batch_id)

    inbox = stream_table(spark, data_dir, "inbox_messages").filter("text IS NOT NULL")
    messages = inbox.select("message_id", utc_day("received_at").alias("day"), "text")
    run_foreach_batch(
        deduplicate_stream(messages, "message_id"),
        upsert_batch,
        workspace,
        "drift",
        interval,
    )
    return drift_table.read()


def _burst_table(workspace: Workspace) -> UpsertTable:
    """Return the table of bursts keyed by digest and start slot; merged-away bursts are deleted."""
    schema = (
        "digest binary, slot bigint, starts boolean, text string, first_at timestamp,"
        " last_at timestamp, messages bigint, clients bigint"
    )
    return UpsertTable(
        workspace, "bursts", schema, ["digest", "slot"], present="starts"
    )


def read_current_bursts(workspace: Workspace) -> DataFrame:
    """Read the bursts detected by :func:`stream_mass_mail_bursts`. Safe to call while it runs."""
    current_bursts = _burst_table(workspace).read()
    return current_bursts.select("text", "first_at", "last_at", "messages", "clients")


def read_adjacent_activity(
    log: PartitionedLog, new_activity: DataFrame, batch_id: int
) -> DataFrame:
    """Union the materialized ``new_activity`` with earlier activity that may share a burst with it.

    Only slots around those containing the batch's texts are read. If those slots contain the
    texts too, the search expands, doubling its radius on each iteration.
    """
    digests = materialize(new_activity.select("digest").distinct())
    activity, scanned, radius, frontier = new_activity, set(), 1, new_activity
    while True:
        active_slots = {
            row.slot for row in frontier.select("slot").distinct().collect()
        }
        if {slot + offset for slot in active_slots for offset in (-1, 0, 1)} <= scanned:
            return activity
        slots = {
            slot + offset
            for slot in active_slots
            for offset in range(-radius, radius + 1)
        } - scanned
        candidates = prefilter(log.read(slots, before=batch_id), digests, ["digest"])
        frontier = materialize(candidates.join(digests, "digest", "semi"))
        activity, scanned, radius = (
            activity.unionByName(frontier),
            scanned | slots,
            2 * radius,
        )


def stream_mass_mail_bursts(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Detect campaigns in live traffic as bursts of three or more messages with the same text.

    Each batch updates the ``bursts`` table for the affected texts and time slots.
    """
    workspace = workspace or Workspace(spark)
    log = PartitionedLog(workspace, "text_activity", ACTIVITY_SCHEMA, "slot")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        cleaned = filter_min_length(normalize(batch_df))
        messages = materialize(cleaned.withColumn("digest", text_digest("text")))
        new_activity = materialize(bursts.slot_activity(messages, BURST_GAP))
        log.append(new_activity, batch_id)
        activity = read_adjacent_activity(log, new_activity, batch_id)
        updates = materialize(bursts.find_bursts(activity, BURST_GAP, BURST_MESSAGES))
        texts = (
            prefilter(messages, updates, ["digest"]).select("digest", "text").distinct()
        )
        updates_with_text = updates.join(texts, "digest").withColumn(
            "text", F.expr("IF(starts, text, NULL)")
        )
        _burst_table(workspace).upsert(updates_with_text, batch_id)

    inbox = stream_table(spark, data_dir, "inbox_messages").filter("text IS NOT NULL")
    run_foreach_batch(
        deduplicate_stream(inbox, "message_id"),
        upsert_batch,
        workspace,
        "bursts",
        interval,
    )
    return read_current_bursts(workspace)
