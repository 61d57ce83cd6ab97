"""Monitoring jobs for service load, latency, traffic drift and score drift."""

from datetime import datetime, timezone
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.functions.periods import SECONDS_PER_DAY, time_bucket, utc_day, utc_week
from textsieve.operators import drift, trends, usage
from textsieve.operators.cleaning import normalize
from textsieve.operators.features import NUM_FEATURES, Featurizer, bucket_totals
from textsieve.operators.feedback import deduplicate_messages
from textsieve.operators.incidents import ServiceLevelObjective, find_incidents
from textsieve.plans import inputs
from textsieve.runtime import repartition_small_scan
from textsieve.sources.tables import read_table
from textsieve.sources.upserts import UpsertTable
from textsieve.sources.workspace import Workspace

SCORE_BASELINE_END = datetime(2025, 1, 20, tzinfo=timezone.utc)

DAILY_REPORT_SCHEMA = (
    "day date, calls bigint, errors bigint, clients bigint, flagged bigint,"
    " mean_latency_ms double, judged bigint, accuracy double, spam_precision double,"
    " spam_recall double"
)


def _compute_inbox_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = read_table(spark, data_dir, "inbox_messages").filter("text IS NOT NULL")
    return Featurizer().counts(normalize(deduplicate_messages(messages)))


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    period_cols = {"day": utc_day("called_at"), "week_start": utc_week("called_at")}
    return read_table(spark, data_dir, "prediction_log").withColumns(period_cols)


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    current_from: datetime = inputs.CURRENT_PERIOD_START,
) -> DataFrame:
    """Compare the token distributions of current and earlier traffic per hash bucket."""
    is_current = inputs.is_on_or_after("received_at", current_from)
    counts = _compute_inbox_term_counts(spark, data_dir).withColumn(
        "is_current", is_current
    )
    return drift.bucket_drift(
        bucket_totals(counts, ["is_current"]), "is_current", NUM_FEATURES
    )


def weekly_drift_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each UTC week's feature drift from the previous week."""
    counts = _compute_inbox_term_counts(spark, data_dir).withColumn(
        "week_start", utc_week("received_at")
    )
    totals = bucket_totals(counts, ["week_start"])
    return drift.drift_from_previous_week(totals, "week_start", NUM_FEATURES)


def daily_score_drift(
    spark: SparkSession, data_dir: str, baseline_end: datetime = SCORE_BASELINE_END
) -> DataFrame:
    """Measure daily drift of predicted probabilities from the baseline. Requires no labels."""
    post_baseline_day = F.when(
        inputs.is_on_or_after("called_at", baseline_end), F.col("day")
    )
    scored = usage.filter_valid_probability(
        _read_prediction_log(spark, data_dir)
    ).withColumn("day", post_baseline_day)
    return drift.score_drift(usage.deduplicate_calls(scored), "spam_probability", "day")


def approx_traffic_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly distinct texts, terms and clients, plus cumulative vocabulary size."""
    inbox = read_table(spark, data_dir, "inbox_messages")
    messages = inbox.withColumn("week_start", utc_week("received_at"))
    counts = messages.groupBy("week_start").agg(
        F.count_distinct("message_id").alias("messages")
    )
    estimates = trends.estimate_distinct_counts(
        normalize(repartition_small_scan(messages)), "week_start"
    )
    return counts.join(estimates, "week_start")


def usage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute call counts and exact latency statistics per UTC day and endpoint."""
    calls = usage.deduplicate_calls(_read_prediction_log(spark, data_dir), "endpoint")
    return usage.latency_report(calls, ["day", "endpoint"])


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per UTC week and endpoint without sorting the log."""
    calls = usage.deduplicate_calls(_read_prediction_log(spark, data_dir), "endpoint")
    return usage.approx_latency_report(calls, ["week_start", "endpoint"])


def top_clients_by_week(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each UTC week's top ``k`` clients by calls, with spam, error and latency metrics."""
    return usage.top_clients_by_calls(
        _read_prediction_log(spark, data_dir), "week_start", k
    )


def service_incidents(
    spark: SparkSession,
    data_dir: str,
    failed_share: Fraction = ServiceLevelObjective.failed_share,
    slowdown: float = ServiceLevelObjective.slowdown,
    min_calls: int = ServiceLevelObjective.min_calls,
) -> DataFrame:
    """Find runs of consecutive hours in which an endpoint breached its error or latency SLO."""
    calls = usage.deduplicate_calls(
        read_table(spark, data_dir, "prediction_log"), "endpoint"
    )
    return find_incidents(
        calls, ServiceLevelObjective(failed_share, slowdown, min_calls)
    )


def daily_report_table(workspace: Workspace) -> UpsertTable:
    return UpsertTable(workspace, "daily_report", DAILY_REPORT_SCHEMA, ["day"])


def update_daily_report(
    log: DataFrame, table: UpsertTable, logged_from: datetime | None = None
) -> None:
    """Upsert the days affected by rows logged since ``logged_from``, or all days if ``None``.

    Distinct client counts are not additive, so each affected day is recomputed from all its calls.
    This also makes the update idempotent.
    """
    if logged_from is not None:
        epoch_day = time_bucket("called_at", SECONDS_PER_DAY)
        new_rows = log.filter(inputs.is_on_or_after("logged_at", logged_from))
        affected_days = [
            row[0] for row in new_rows.select(epoch_day).distinct().collect()
        ]
        if not affected_days:
            return
        # A plain lower bound on called_at allows predicate pushdown to skip older files.
        lower_bound = F.timestamp_seconds(F.lit(min(affected_days) * SECONDS_PER_DAY))
        log = log.filter(
            (F.col("called_at") >= lower_bound) & epoch_day.isin(affected_days)
        )
    calls = usage.deduplicate_calls(log.withColumn("day", utc_day("called_at")))
    table.upsert(usage.daily_report(calls))


def publish_monitoring_report(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    update_from: datetime = inputs.CURRENT_PERIOD_START,
) -> DataFrame:
    """Update the daily usage and quality table, recomputing days with late-arriving rows.

    If the table has no commits, it is first backfilled from rows logged before ``update_from``.
    Rows logged since then are applied incrementally.
    """
    log = read_table(spark, data_dir, "prediction_log")
    table = daily_report_table(workspace or Workspace(spark))
    if not table.has_commits():
        update_daily_report(
            log.filter(~inputs.is_on_or_after("logged_at", update_from)), table
        )
    update_daily_report(log, table, update_from)
    return table.read()
