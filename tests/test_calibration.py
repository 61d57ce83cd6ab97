"""Tests for probability calibration and the AUC standard error against NumPy references."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from textsieve.operators.calibration import (
    Calibration,
    fit_calibration,
    probability_scores,
)
from textsieve.operators.curves import roc_auc_interval
from textsieve.plans.studies import calibrate_spam_probability
from textsieve.runtime import dataframe_from_rows

SCORED_SCHEMA = "label int, margin double"


def reference_platt_scaling(labels, margins):
    """Fit Platt scaling on unbinned rows using Newton's method and smoothed labels."""
    n_spam = sum(labels)
    n_ham = len(labels) - sum(labels)
    targets = np.where(labels, (n_spam + 1) / (n_spam + 2), 1 / (n_ham + 2))
    design = np.column_stack([np.arcsinh(margins), np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ coefficients))
        coefficients += np.linalg.solve(
            design.T * (p * (1 - p)) @ design, design.T @ (targets - p)
        )
    return coefficients


def generate_overconfident_scores(n):
    rng = random.Random(11)
    margins = [
        rng.choice([0.0, -4_000.0, *(rng.gauss(0, 40) for _ in "abc")])
        for _ in range(n)
    ]
    probabilities = (
        1 / (1 + math.exp(0.3 - 0.6 * math.asinh(margin))) for margin in margins
    )
    return [
        (int(rng.random() < p), margin) for p, margin in zip(probabilities, margins)
    ]


@pytest.mark.parametrize(
    "scored", [generate_overconfident_scores(5_000), [(0, -9.0), (0, -2.0), (1, 30.0)]]
)
def test_histogram_fit_matches_row_level_fit(spark, scored):
    fitted = fit_calibration(dataframe_from_rows(spark, scored, SCORED_SCHEMA))
    assert [fitted.slope, fitted.intercept] == pytest.approx(
        reference_platt_scaling(*zip(*scored)), abs=0.005
    )


def test_calibration_is_conservative_with_insufficient_data(spark):
    assert fit_calibration(
        dataframe_from_rows(spark, [], SCORED_SCHEMA)
    ) == Calibration(0.0, 0.0)
    spam_only_fit = fit_calibration(
        dataframe_from_rows(spark, [(1, 50.0)], SCORED_SCHEMA)
    )
    assert [spam_only_fit.slope, spam_only_fit.intercept] == pytest.approx(
        [0, math.log(2)], abs=1e-3
    )


def test_metrics_stay_finite_for_confident_misclassification(spark):
    scored_df = dataframe_from_rows(spark, [(0, 5_000.0), (1, 0.0)], SCORED_SCHEMA)
    expected = [("stated", 2, 0.5, 0.75, 0.625, (5_000 + math.log(2)) / 2)]
    assert_rows_equal(
        probability_scores(scored_df, {"stated": F.col("margin")}), expected
    )


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_calibration_generalises_to_live_texts(spark, request, workspace, tables):
    report_df = calibrate_spam_probability(
        spark, request.getfixturevalue(tables), workspace
    )
    calibrated, baseline, uncalibrated = report_df.orderBy("probability").collect()
    assert calibrated.texts == baseline.texts == uncalibrated.texts > 0
    if tables == "sample_dir":
        assert (
            calibrated.log_loss < baseline.log_loss
            and calibrated.brier < baseline.brier
        )
        assert calibrated.mean_probability == pytest.approx(
            calibrated.spam_rate, abs=0.08
        )
    assert (
        calibrated.log_loss < uncalibrated.log_loss
        and calibrated.brier < uncalibrated.brier
    )
    assert Calibration(*workspace.read("calibration").first()).slope > 0


def test_auc_standard_error_matches_pairwise_reference(spark):
    scored = [
        (label, round(math.asinh(margin)))
        for label, margin in generate_overconfident_scores(400)
    ]
    spam, ham = (
        np.array([score for label, score in scored if label == c]) for c in (1, 0)
    )
    concordance = (np.sign(spam[:, None] - ham) + 1) / 2
    auc = concordance.mean()
    std_error = math.sqrt(
        concordance.mean(1).var(ddof=1) / len(spam)
        + concordance.mean(0).var(ddof=1) / len(ham)
    )
    groups = {
        "many": scored,
        "one spam": [(1, 2), (0, 1), (0, 3)],
        None: [(0, 1), (0, 2)],
    }
    input_rows = [
        (name, label, float(score)) for name in groups for label, score in groups[name]
    ]
    assert_rows_equal(
        roc_auc_interval(
            dataframe_from_rows(spark, input_rows, f"name string, {SCORED_SCHEMA}"),
            "margin",
            ["name"],
        ),
        [
            (
                "many",
                len(spam),
                len(ham),
                auc,
                std_error,
                auc - 1.96 * std_error,
                auc + 1.96 * std_error,
            ),
            ("one spam", 1, 2, 0.5, None, None, None),
            (None, 0, 2, None, None, None, None),
        ],
    )
