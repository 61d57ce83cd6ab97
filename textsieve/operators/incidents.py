"""Detect periods in which the prediction service breached its service level objective (SLO).

Typical latency is the geometric mean, which is robust to a single timeout and, unlike the
median, can be rolled up from hourly aggregates to the endpoint level.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textsieve.functions.periods import time_bucket
from textsieve.operators.usage import with_finite_latency

SECONDS_PER_HOUR = 3_600
FIRST_SERVER_ERROR_STATUS = 500


@dataclass(frozen=True)
class ServiceLevelObjective:
    """Thresholds for marking an endpoint as degraded in a given hour.

    An hour is degraded when the server error rate reaches ``failed_share``, or latency reaches
    ``slowdown`` times the endpoint's baseline. The checks require ``min_calls`` failed or timed
    calls respectively, so that one bad call during low traffic does not trigger an incident.
    """

    failed_share: Fraction = Fraction(1, 10)
    slowdown: float = 3.0
    min_calls: int = 3


def degraded_hours(calls: DataFrame, slo: ServiceLevelObjective) -> DataFrame:
    """Return one row per ``endpoint`` and ``hour`` since the epoch that breached the SLO."""
    log_ms = F.when(F.col("latency_ms") > 0, F.log("latency_ms"))
    hourly_df = (
        with_finite_latency(calls)
        .groupBy("endpoint", time_bucket("called_at", SECONDS_PER_HOUR).alias("hour"))
        .agg(
            F.count("*").alias("calls"),
            F.count_if(F.col("status") >= FIRST_SERVER_ERROR_STATUS).alias(
                "failed_calls"
            ),
            F.count(log_ms).alias("timed_calls"),
            F.sum(log_ms).alias("log_ms"),
        )
    )
    # Window partitions stay small: one row per hour.
    endpoint_window = Window.partitionBy("endpoint")
    baseline_ms = F.exp(
        F.sum("log_ms").over(endpoint_window)
        / F.sum("timed_calls").over(endpoint_window)
    )

    failed_calls = F.col("failed_calls")
    timed_calls = F.col("timed_calls")
    error_threshold = slo.failed_share
    is_failing = (
        failed_calls * error_threshold.denominator
        >= F.col("calls") * error_threshold.numerator
    )
    is_slow = F.exp(F.col("log_ms") / timed_calls) >= F.col("usual_ms") * slo.slowdown
    return hourly_df.withColumn("usual_ms", baseline_ms).filter(
        is_failing & (failed_calls >= slo.min_calls)
        | is_slow & (timed_calls >= slo.min_calls)
    )


def find_incidents(calls: DataFrame, slo: ServiceLevelObjective) -> DataFrame:
    """Merge each endpoint's consecutive degraded hours into incidents. ``ended_at`` is exclusive."""
    # Gaps and islands: hour minus row number is constant across consecutive hours.
    island_id = F.col("hour") - F.row_number().over(
        Window.partitionBy("endpoint").orderBy("hour")
    )
    return (
        degraded_hours(calls, slo)
        .withColumn("run", island_id)
        .groupBy("endpoint", "run")
        .agg(
            F.timestamp_seconds(F.min("hour") * SECONDS_PER_HOUR).alias("started_at"),
            F.timestamp_seconds((F.max("hour") + 1) * SECONDS_PER_HOUR).alias(
                "ended_at"
            ),
            F.sum("calls").alias("calls"),
            F.sum("failed_calls").alias("failed_calls"),
            F.exp(F.sum("log_ms") / F.sum("timed_calls")).alias("typical_ms"),
            F.max("usual_ms").alias("usual_ms"),
        )
        .drop("run")
    )
