"""Load, error and latency metrics computed from the prediction service's call log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsieve.functions import metrics
from textsieve.functions.periods import time_bucket
from textsieve.operators.ordered import exact_statistics
from textsieve.operators.relational import top_k_per_group
from textsieve.runtime import materialize

# The relative rank error of percentile_approx is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

# Output columns of aggregate_sliding_windows that can be summed across batches.
ADDITIVE_TOTALS = ("calls", "errors", "timed_calls", "total_ms")


def deduplicate_calls(log: DataFrame, *string_cols: str) -> DataFrame:
    """Drop redelivered rows, which are exact duplicates.

    Pass any string columns needed downstream: using them as keys keeps this a hash aggregation.
    """
    return log.dropDuplicates(["call_id", *string_cols])


def filter_labelled_predictions(log: DataFrame) -> DataFrame:
    """Return calls that have both a valid prediction and a valid ground-truth label."""
    return log.filter("label IN (0, 1) AND prediction IN (0, 1)")


def filter_valid_probability(log: DataFrame) -> DataFrame:
    return log.filter("spam_probability >= 0 AND spam_probability <= 1")


def with_finite_latency(calls: DataFrame) -> DataFrame:
    return calls.withColumn("latency_ms", metrics.finite_or_null(F.col("latency_ms")))


def _error_count() -> Column:
    return F.count_if(metrics.is_error(F.col("status"))).alias("errors")


def _flagged_count() -> Column:
    return F.expr("count_if(prediction = 1) AS flagged")


def latency_report(calls: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the call count and exact mean, median and p95 latency per group."""
    percentiles = {"p50_ms": 0.5, "p95_ms": 0.95}
    statistics = exact_statistics(
        with_finite_latency(calls), group_cols, "latency_ms", percentiles
    )
    return statistics.withColumnsRenamed({"rows": "calls", "mean": "mean_ms"})


def approx_latency_report(calls: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the count and approximate p50, p95 and p99 of finite latencies per group."""
    timed_calls = with_finite_latency(calls).filter("latency_ms IS NOT NULL")
    percentiles = F.percentile_approx(
        "latency_ms", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY
    )
    statistics = timed_calls.groupBy(*group_cols).agg(
        F.count("*").alias("n"), percentiles.alias("at")
    )
    return statistics.selectExpr(
        *group_cols, "n", "at[0] AS p50_ms", "at[1] AS p95_ms", "at[2] AS p99_ms"
    )


def top_clients_by_calls(log: DataFrame, period_col: str, k: int) -> DataFrame:
    """Return each period's top ``k`` non-null clients by calls. ``log`` may contain duplicates."""
    client_counts = materialize(
        deduplicate_calls(log)
        .groupBy(period_col, "client_id")
        .agg(F.count("*").alias("calls"), _flagged_count(), _error_count())
    )
    totals = client_counts.groupBy(period_col).agg(F.sum("calls").alias("all_calls"))
    order_by = [F.desc("calls"), F.asc("client_id")]
    top_clients = (
        top_k_per_group(
            client_counts.filter("client_id IS NOT NULL"), [period_col], order_by, k
        )
        .join(totals, period_col)
        .selectExpr(
            period_col,
            "client_id",
            "rank",
            "calls",
            "calls / all_calls AS share",
            "flagged",
            "errors",
        )
    )
    # Broadcast the top clients (at most k rows per period) so only their calls are shuffled again.
    top_client_log = log.select("call_id", period_col, "client_id", "latency_ms").join(
        F.broadcast(top_clients), [period_col, "client_id"]
    )
    top_client_calls = with_finite_latency(deduplicate_calls(top_client_log))
    statistics = exact_statistics(
        top_client_calls, top_clients.columns, "latency_ms", {"p95_ms": 0.95}
    )
    return statistics.drop("rows", "mean")


def daily_report(calls: DataFrame) -> DataFrame:
    """Compute usage and model quality metrics for each ``day``."""
    daily_totals = (
        with_finite_latency(calls)
        .groupBy("day")
        .agg(
            F.count("*").alias("calls"),
            _error_count(),
            F.count_distinct("client_id").alias("clients"),
            _flagged_count(),
            F.avg("latency_ms").alias("mean_latency_ms"),
            *metrics.confusion_matrix_counts(),
        )
    )
    quality_metrics = {
        "judged": metrics.confusion_matrix_total(),
        "accuracy": F.coalesce(metrics.accuracy(), F.lit(0.0)),
        "spam_precision": metrics.spam_precision(),
        "spam_recall": metrics.spam_recall(),
    }
    return daily_totals.withColumns(quality_metrics).drop(*metrics.CONFUSION_CELLS)


def aggregate_sliding_windows(
    calls: DataFrame, window_minutes: int, slide_minutes: int
) -> DataFrame:
    """Compute incrementally mergeable aggregates per sliding window and endpoint.

    Calls are pre-aggregated per slide interval, so only the aggregates are exploded into windows.
    """
    if window_minutes % slide_minutes:
        raise ValueError("A window must last a whole number of slides")
    slide_seconds = slide_minutes * 60
    slide_totals = (
        with_finite_latency(calls)
        .groupBy(time_bucket("called_at", slide_seconds).alias("slot"), "endpoint")
        .agg(
            F.count("*").alias("calls"),
            _error_count(),
            F.count("latency_ms").alias("timed_calls"),
            F.sum("latency_ms").alias("total_ms"),
            F.max("latency_ms").alias("max_ms"),
        )
    )
    start_slots = F.expr(
        f"explode(sequence(slot - {window_minutes // slide_minutes - 1}, slot))"
    )
    return (
        slide_totals.withColumn("slot", start_slots)
        .groupBy(
            F.timestamp_seconds(F.col("slot") * slide_seconds).alias("window_start"),
            "endpoint",
        )
        .agg(
            *(F.sum(name).alias(name) for name in ADDITIVE_TOTALS),
            F.max("max_ms").alias("max_ms"),
        )
    )
