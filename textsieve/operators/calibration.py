"""Convert the classifier's log-odds into calibrated probabilities.

Naive Bayes treats correlated words as independent, so nearly all its probabilities saturate at 0
or 1. Platt scaling recalibrates them on held-out texts while preserving their ranking.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsieve.functions.metrics import log_loss, logistic

# Rounding limits asinh(margin) to a few thousand distinct values, regardless of row count.
FIT_DECIMALS = 2

NEWTON_STEPS = 50


@dataclass(frozen=True)
class Calibration:
    """Calibrated log-odds, linear in ``asinh(margin)`` because margins grow with text length."""

    slope: float
    intercept: float

    def apply(self, margin: Column | str = "margin") -> Column:
        return F.asinh(margin) * self.slope + self.intercept


def fit_calibration(scored: DataFrame) -> Calibration:
    """Fit Platt scaling to held-out ``label`` and ``margin`` rows. Empty input gives even odds.

    The input is scanned once, and the regression iterates over its histogram. Label smoothing
    keeps the slope finite when the classes are perfectly separable.
    """
    histogram = (
        scored.groupBy(F.round(F.asinh("margin"), FIT_DECIMALS).alias("score"))
        .agg(
            F.expr("count_if(label = 0) AS ham"), F.expr("count_if(label = 1) AS spam")
        )
        .toArrow()
    )
    if histogram.num_rows == 0:
        return Calibration(0.0, 0.0)
    scores, ham, spam = (column.to_numpy() for column in histogram.columns)
    smoothed_spam = spam * (1 - 1 / (spam.sum() + 2)) + ham / (ham.sum() + 2)
    mean_score = np.average(scores, weights=ham + spam)
    slope, intercept = _fit_logistic_regression(
        scores - mean_score, smoothed_spam, ham + spam
    )
    return Calibration(float(slope), float(intercept - slope * mean_score))


def _fit_logistic_regression(
    x: np.ndarray, successes: np.ndarray, trials: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood slope and intercept using Newton's method with step halving."""
    design = np.column_stack([x, np.ones_like(x)])

    def loss(coefs: np.ndarray) -> float:
        return trials @ np.logaddexp(0, design @ coefs) - successes @ design @ coefs

    coefs = np.zeros(2)
    for _ in range(NEWTON_STEPS):
        p = np.exp(-np.logaddexp(0, -design @ coefs))
        hessian = design.T * (trials * p * (1 - p)) @ design
        step = np.linalg.pinv(hessian) @ design.T @ (successes - trials * p)
        while loss(coefs + step) > loss(coefs):
            step /= 2
        coefs += step
    return coefs


def probability_scores(
    labelled: DataFrame, log_odds: Mapping[str, Column]
) -> DataFrame:
    """Score each log-odds column against ``label``, one row each. Lower scores are better."""
    label = F.col("label")
    metrics = [
        F.struct(
            F.lit(name).alias("probability"),
            F.count("*").alias("texts"),
            F.avg(label).alias("spam_rate"),
            F.avg(logistic(margin)).alias("mean_probability"),
            F.avg(F.pow(logistic(margin) - label, 2)).alias("brier"),
            F.avg(log_loss(margin, label)).alias("log_loss"),
        )
        for name, margin in log_odds.items()
    ]
    return labelled.agg(F.array(*metrics).alias("scores")).select(F.inline("scores"))
