"""Detect bursts of messages with identical text using gap-based sessionisation.

Time is bucketed into slots the size of the maximum gap, so a slot never spans two bursts of a text.
Each text then needs one row per slot regardless of message volume, and these partial aggregates
can be merged in any order. This allows a late-arriving message to merge two bursts.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textsieve.functions.periods import time_bucket
from textsieve.operators.relational import lookup_join
from textsieve.runtime import materialize


def slot_activity(messages: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate first and last timestamps and message count by text ``digest``, slot and client."""
    slot = time_bucket("received_at", int(gap.total_seconds()))
    return messages.groupBy("digest", slot.alias("slot"), "client_id").agg(
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        F.count("*").alias("messages"),
    )


def find_bursts(activity: DataFrame, gap: timedelta, min_messages: int) -> DataFrame:
    """Find bursts in persisted :func:`slot_activity` rows, which may contain duplicate keys.

    Returns one row per ``digest`` and ``slot`` in a burst; ``starts`` flags the burst's first slot.
    """
    slots = activity.groupBy("digest", "slot").agg(
        F.min("first_at").alias("opens"),
        F.max("last_at").alias("closes"),
        F.sum("messages").alias("in_slot"),
    )
    # Each window partition holds at most one row per time slot.
    digest_window = Window.partitionBy("digest").orderBy("slot")
    burst_window = Window.partitionBy("digest", "first_at")
    idle_micros = F.unix_micros("opens") - F.unix_micros(
        F.lag("closes").over(digest_window)
    )
    is_same_burst = F.coalesce(
        idle_micros <= gap // timedelta(microseconds=1), F.lit(False)
    )
    burst_slots = materialize(
        slots.withColumn("starts", ~is_same_burst)
        .withColumn(
            "first_at",
            F.max(F.when(F.col("starts"), F.col("opens"))).over(digest_window),
        )
        .withColumn("last_at", F.max("closes").over(burst_window))
        .withColumn("messages", F.sum("in_slot").over(burst_window))
        .filter(F.col("messages") >= min_messages)
        .select("digest", "slot", "starts", "first_at", "last_at", "messages")
    )
    client_counts = (
        lookup_join(
            activity.select("digest", "slot", "client_id"),
            burst_slots.select("digest", "slot", "first_at"),
            ["digest", "slot"],
            spread_by="client_id",
        )
        .groupBy("digest", "first_at")
        .agg(F.count_distinct("client_id").alias("clients"))
    )
    return burst_slots.join(client_counts, ["digest", "first_at"])
