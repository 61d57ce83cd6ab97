"""Distribution drift, measured by the population stability index (PSI).

Proportions use add-one smoothing over all buckets, including empty ones. The token reports take
the output of :func:`~textsieve.operators.features.bucket_totals`, so they process at most one row
per period and bucket, regardless of message volume.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textsieve.functions.metrics import probability_bin
from textsieve.operators.features import TEXTS_BUCKET

SCORE_BINS = 10


def psi_term(share: Column, baseline_share: Column) -> Column:
    """Return one bucket's contribution to the PSI, which is always non-negative."""
    return (share - baseline_share) * F.log(share / baseline_share)


def bucket_drift(totals: DataFrame, is_current: str, num_buckets: int) -> DataFrame:
    """Return per-bucket token counts, shares and drift for the baseline and current periods."""
    buckets = totals.sparkSession.range(num_buckets, numPartitions=1).selectExpr(
        "int(id) AS bucket"
    )
    token_counts = (
        totals.filter(F.col("bucket") != TEXTS_BUCKET)
        .unionByName(buckets, allowMissingColumns=True)
        .groupBy("bucket")
        .agg(
            F.expr(f"sum(IF(NOT {is_current}, tokens, 0)) AS baseline_tokens"),
            F.expr(f"sum(IF({is_current}, tokens, 0)) AS current_tokens"),
        )
    )
    shares = {
        f"{period}_share": F.expr(
            f"({period}_tokens + 1) / (sum({period}_tokens) OVER () + {num_buckets})"
        )
        for period in ("baseline", "current")
    }
    drift = psi_term(F.col("current_share"), F.col("baseline_share"))
    return token_counts.withColumns(shares).withColumn("drift", drift)


def _token_psi(totals: DataFrame, period_col: str, num_buckets: int) -> DataFrame:
    """Compute ``messages``, ``tokens`` and ``psi`` per period from totals with ``is_baseline``.

    Both distributions sum to 1, so their normalising totals cancel out of the log ratio. The
    remaining term is zero for buckets empty in both, so one aggregation over the rest suffices.
    """
    paired = totals.groupBy(period_col, "bucket").agg(
        F.expr("sum(IF(is_baseline, 0, tokens)) AS current"),
        F.expr("sum(IF(is_baseline, tokens, 0)) AS earlier"),
        F.expr(
            f"sum(IF(bucket = {TEXTS_BUCKET} AND NOT is_baseline, texts, 0)) AS messages"
        ),
        F.bool_or("is_baseline").alias("has_baseline"),
    )

    def weighted_log_ratio(count_col: str) -> str:
        return f"sum(({count_col} + 1) * ln((current + 1) / (earlier + 1))) / (sum({count_col}) + {num_buckets})"

    psi_expr = f"{weighted_log_ratio('current')} - {weighted_log_ratio('earlier')}"
    period_stats = paired.groupBy(period_col).agg(
        F.sum("messages").alias("messages"),
        F.sum("current").alias("tokens"),
        F.expr(f"{psi_expr} AS psi"),
        F.bool_or("has_baseline").alias("has_baseline"),
    )
    return period_stats.filter("messages > 0")


def drift_from_previous_week(
    totals: DataFrame, week_col: str, num_buckets: int
) -> DataFrame:
    """Compute week-over-week PSI; null if the previous calendar week had no messages."""
    stack_expr = f"stack(2, {week_col}, false, date_add({week_col}, 7), true) AS ({week_col}, is_baseline)"
    psi = _token_psi(
        totals.selectExpr("bucket", "tokens", "texts", stack_expr),
        week_col,
        num_buckets,
    )
    return psi.withColumn("psi", F.expr("IF(has_baseline, psi, NULL)")).drop(
        "has_baseline"
    )


def drift_from_baseline(
    totals: DataFrame, baseline: DataFrame, days: Sequence[date], num_buckets: int
) -> DataFrame:
    """Compute the PSI for each ``day`` in ``days`` against fixed baseline totals."""
    day_array = F.lit(list(days)).cast("array<date>")
    daily_baseline = baseline.withColumn("day", F.explode(day_array)).withColumn(
        "is_baseline", F.lit(True)
    )
    current = totals.filter(F.col("day").isin(*days)).withColumn(
        "is_baseline", F.lit(False)
    )
    return _token_psi(current.unionByName(daily_baseline), "day", num_buckets).drop(
        "has_baseline"
    )


def score_drift(scored: DataFrame, probability_col: str, period_col: str) -> DataFrame:
    """Compute the PSI of served probabilities per period. Null-period rows form the baseline."""
    binned = scored.withColumn(
        "bin", probability_bin(F.col(probability_col), SCORE_BINS)
    )
    bin_counts_sql = ", ".join(f"count_if(bin = {i})" for i in range(SCORE_BINS))
    period_stats = binned.groupBy(period_col).agg(
        F.count("*").alias("n"),
        F.avg(probability_col).alias("mean_probability"),
        F.expr(f"array({bin_counts_sql}) AS bins"),
    )
    keys = [period_col, "n", "mean_probability"]
    shares = period_stats.select(
        *keys, F.posexplode("bins").alias("bin", "in_bin")
    ).withColumn("share", F.expr(f"(in_bin + 1) / (n + {SCORE_BINS})"))
    # Each window partition has one row per period. An empty baseline is treated as uniform.
    baseline = F.expr(f"max(IF({period_col} IS NULL, share, NULL))").over(
        Window.partitionBy("bin")
    )
    drift = psi_term(F.col("share"), F.coalesce(baseline, F.lit(1 / SCORE_BINS)))
    psi = (
        shares.withColumn("drift", drift)
        .groupBy(*keys)
        .agg(F.sum("drift").alias("psi"))
    )
    return psi.filter(F.col(period_col).isNotNull())
