"""ROC curves, thresholds and calibration for rows with a binary ``label`` (0 or 1) and a score."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textsieve.functions.metrics import Z_95, probability_bin
from textsieve.operators.ordered import running_totals


def _cumulative_class_counts(
    scored: DataFrame, score_col: str, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count ``spam`` and ``ham`` per group at each distinct score, at or above it, and in total."""
    score_counts = scored.groupBy(*by, F.col(score_col).alias("threshold")).agg(
        F.expr("count_if(label = 1) AS spam"),
        F.expr("count_if(label = 0) AS ham"),
        *extra_aggs,
    )
    return running_totals(
        score_counts, by, "threshold", ["spam", "ham"], descending=True
    )


def roc_auc(
    scored: DataFrame, score_col: str, by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute exact ROC AUC: the fraction of (spam, ham) pairs in which spam scores higher.

    Ties count as half. ``extra_aggs`` are computed in the same pass and must support
    re-aggregation over their own output, e.g. ``sum(n) AS n``.
    """
    # Use doubles because pair counts overflow 64-bit integers at a few billion rows.
    u_statistic = F.expr("sum(ham * (spam_through - spam / 2))")
    return (
        _cumulative_class_counts(scored, score_col, by, *extra_aggs)
        .groupBy(*by)
        .agg(
            F.expr("coalesce(sum(spam), 0) AS n_spam"),
            F.expr("coalesce(sum(ham), 0) AS n_ham"),
            F.try_divide(u_statistic, F.expr("double(sum(spam)) * sum(ham)")).alias(
                "auc"
            ),
            *extra_aggs,
        )
    )


def roc_auc_interval(
    scored: DataFrame, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`roc_auc` with DeLong's standard error and 95% confidence interval.

    A row's placement value is the fraction of the other class it is correctly ranked against.
    AUC is the mean placement value, and its variance derives from their within-class variances.
    The standard error and interval require at least two rows of each class.
    """
    placements = _cumulative_class_counts(scored, score_col, by).selectExpr(
        *by,
        "spam",
        "ham",
        "try_divide(ham_total - ham_through + ham / 2, ham_total) AS spam_share",
        "try_divide(spam_through - spam / 2, spam_total) AS ham_share",
    )
    moments = placements.groupBy(*by).agg(
        F.expr("coalesce(sum(spam), 0) AS n_spam"),
        F.expr("coalesce(sum(ham), 0) AS n_ham"),
        F.expr("try_divide(sum(spam * spam_share), sum(spam)) AS auc"),
        F.expr(
            "try_divide(sum(spam * spam_share * spam_share), sum(spam)) AS spam_square"
        ),
        F.expr("try_divide(sum(ham * ham_share * ham_share), sum(ham)) AS ham_square"),
    )
    variance = F.expr(
        "try_divide(spam_square - auc * auc, n_spam - 1)"
        " + try_divide(ham_square - auc * auc, n_ham - 1)"
    )
    # Floating-point error can make a zero variance slightly negative.
    auc = F.col("auc")
    std_err = F.sqrt(F.abs(variance))
    return moments.select(
        *by,
        "n_spam",
        "n_ham",
        "auc",
        std_err.alias("standard_error"),
        F.when(std_err.isNotNull(), F.greatest(auc - Z_95 * std_err, F.lit(0.0))).alias(
            "auc_low"
        ),
        F.when(std_err.isNotNull(), F.least(auc + Z_95 * std_err, F.lit(1.0))).alias(
            "auc_high"
        ),
    )


def approx_roc_auc(
    scored: DataFrame, score_col: str, by: Sequence[str] = (), points: int = 1000
) -> DataFrame:
    """Approximate :func:`roc_auc` to within ``1.2 / points`` with one aggregation of the input.

    Each class is summarised by ``points`` evenly spaced quantiles. These adapt to the score
    density and approximate each class's distribution to within ``0.6 / points``.
    """
    fractions = ", ".join(f"{(i + 0.5) / points}D" for i in range(points))

    def quantiles_sql(label: int) -> str:
        class_scores = f"IF(label = {label}, {score_col}, NULL)"
        return f"percentile_approx({class_scores}, array({fractions}), {10 * points})"

    sketches = scored.groupBy(*by).agg(
        F.expr("count_if(label = 1) AS n_spam"),
        F.expr("count_if(label = 0) AS n_ham"),
        F.expr(f"arrays_zip({quantiles_sql(1)}, {quantiles_sql(0)}) AS quantiles"),
    )
    keys = [*by, "n_spam", "n_ham"]
    quantile_scores = sketches.select(
        *keys, F.inline_outer("quantiles").alias("spam", "ham")
    ).selectExpr(*keys, "stack(2, 1, spam, 0, ham) AS (label, score)")

    # Each window partition has only 2 * points rows.
    window = Window.partitionBy(*keys).orderBy(F.desc("score"))
    spam_at_or_above = F.sum("label").over(window)
    spam_ties = F.sum("label").over(
        window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    ranked = quantile_scores.withColumn("beaten_by", spam_at_or_above - spam_ties / 2)
    auc = F.expr(
        f"sum(IF(label = 0 AND score IS NOT NULL, beaten_by, NULL)) / {points * points}"
    )
    return ranked.groupBy(*keys).agg(auc.alias("auc"))


def roc_curve(scored: DataFrame, score_col: str) -> DataFrame:
    """Return one point on the ROC and precision-recall curves for each distinct score."""
    return _cumulative_class_counts(scored, score_col, ()).selectExpr(
        "threshold",
        "spam_through AS tp",
        "ham_through AS fp",
        "try_divide(spam_through, spam_total) AS tpr",
        "try_divide(ham_through, ham_total) AS fpr",
        "spam_through / (spam_through + ham_through) AS spam_precision",
    )


def min_threshold_for_precision(
    scored: DataFrame, score_col: str, by: Sequence[str], precision: Fraction
) -> DataFrame:
    """Return the lowest threshold per group that achieves ``precision``, or nulls if none does."""
    fp_allowance = precision.denominator - precision.numerator
    meets_target = f"spam_through > 0 AND spam_through * {fp_allowance} >= ham_through * {precision.numerator}"
    # TP and FP never decrease as the threshold falls, so both peak at the minimum threshold.
    return (
        _cumulative_class_counts(scored, score_col, by)
        .groupBy(*by)
        .agg(
            F.expr(f"min(IF({meets_target}, threshold, NULL)) AS threshold"),
            F.expr(f"max(IF({meets_target}, spam_through, NULL)) AS tp"),
            F.expr(f"max(IF({meets_target}, ham_through, NULL)) AS fp"),
            F.expr(
                f"max(IF({meets_target}, spam_through / spam_total, NULL)) AS spam_recall"
            ),
        )
    )


def calibration_curve(
    scored: DataFrame, probability_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compare predicted and observed spam rates per group in ten equal-width probability bins."""
    return scored.groupBy(
        *by, probability_bin(F.col(probability_col)).alias("bin")
    ).agg(
        F.count("*").alias("n"),
        F.avg(probability_col).alias("mean_probability"),
        F.avg("label").alias("spam_rate"),
        F.expr(f"avg(pow({probability_col} - label, 2)) AS brier"),
    )
