"""Classifier diagnostics: feature importance, error analysis and hyperparameter tuning."""

import math
from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.functions.hashing import is_training
from textsieve.operators import experiments, explanations
from textsieve.operators.calibration import fit_calibration, probability_scores
from textsieve.operators.classifier import (
    SpamModel,
    predict,
    predict_with_scores,
    prepare_messages,
    train_classifier,
    predicted_class,
)
from textsieve.operators.cleaning import clean_corpus, dedup_text
from textsieve.operators.profiling import source_names
from textsieve.operators.sampling import train_test_split
from textsieve.plans import inputs
from textsieve.runtime import dataframe_from_rows, materialize, repartition_small_scan
from textsieve.sources.workspace import Workspace

# Differs from the training split's seed so that the two splits are independent.
CALIBRATION_SEED = 7


def _train_with_holdout(corpus: DataFrame) -> tuple[SpamModel, DataFrame]:
    training, held_out = train_test_split(materialize(corpus))
    return train_classifier(training), held_out


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out text with its true label, per-class scores and prediction."""
    model, held_out = _train_with_holdout(inputs.build_source_corpus(spark, data_dir))
    return predict_with_scores(model, held_out).drop("margin")


def holdout_metrics_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a single model on each source's held-out texts."""
    sources = inputs.load_labelled_sources(spark, data_dir)
    corpus = experiments.corpus_with_sources(
        repartition_small_scan(sources.rows), sources.names
    )
    return experiments.outcomes_by_source(*_train_with_holdout(corpus), sources.names)


def worst_holdout_errors(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the ``k`` most confidently misclassified held-out texts for each class."""
    model, held_out = _train_with_holdout(inputs.build_source_corpus(spark, data_dir))
    return explanations.confident_errors(model, held_out, k)


def suspect_corpus_labels(
    spark: SparkSession, data_dir: str, odds: float = 1000.0
) -> DataFrame:
    """Find corpus texts whose label disagrees with a high-confidence out-of-fold prediction.

    ``odds`` is the confidence threshold, and the ``sources`` column names the datasets to correct.
    """
    sources = inputs.load_labelled_sources(spark, data_dir)
    names = sorted(sources.names)
    corpus = experiments.corpus_with_sources(
        repartition_small_scan(sources.rows), names
    )
    is_suspect = (predicted_class("margin") != F.col("label")) & (
        F.abs("margin") >= math.log(odds)
    )
    suspect_rows = experiments.out_of_fold_margins(corpus).filter(is_suspect)
    sources_col = source_names("held_by", names)
    return suspect_rows.select("text", "label", "margin", sources_col.alias("sources"))


def calibrate_spam_probability(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Calibrate the model's overconfident probabilities on user-confirmed texts and evaluate them.

    Live traffic differs from the corpus, so the slope and intercept written to ``calibration`` are
    fitted on half of the confirmed texts. The other half is used to evaluate the uncalibrated and
    calibrated probabilities, plus a constant baseline at the first half's spam rate. Calibration
    is only useful if it beats that baseline.
    """
    confirmed = dedup_text(
        prepare_messages(inputs.load_labelled_inbox(spark, data_dir))
    )
    scored = predict(inputs.train_source_model(spark, data_dir), confirmed)
    in_fit_split = is_training(fraction=0.5, seed=CALIBRATION_SEED).alias("fits")
    scores = materialize(scored.select("label", "margin", in_fit_split))
    calibration = fit_calibration(scores.filter("fits"))
    baseline = fit_calibration(scores.filter("fits").withColumn("margin", F.lit(0.0)))
    coefficients = dataframe_from_rows(
        spark, [astuple(calibration)], "slope double, intercept double"
    )
    (workspace or Workspace(spark)).write("calibration", coefficients)
    log_odds = {
        "stated": F.col("margin"),
        "calibrated": calibration.apply(),
        "constant": F.lit(baseline.intercept),
    }
    return probability_scores(scores.filter("NOT fits"), log_odds)


def top_spam_terms(
    spark: SparkSession, data_dir: str, k: int = 50, min_texts: int = 3
) -> DataFrame:
    """Return the terms that the model treats as the strongest spam indicators."""
    training = materialize(
        inputs.build_source_corpus(spark, data_dir).filter(is_training())
    )
    return explanations.strongest_spam_terms(
        train_classifier(training), training, k, min_texts
    )


def leave_one_source_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each source in turn and use it to evaluate a model trained on the others."""
    sources = inputs.load_labelled_sources(spark, data_dir)
    return experiments.leave_each_source_out(
        repartition_small_scan(sources.rows), sources.names
    )


def cross_validate_settings(
    spark: SparkSession,
    data_dir: str,
    widths: Sequence[int] = (1_000, 10_000, 100_000),
    smoothings: Sequence[float] = (0.1, 1.0, 10.0),
) -> DataFrame:
    """Choose the number of hash buckets and the smoothing by five-fold cross-validation."""
    return experiments.cross_validate(
        inputs.build_source_corpus(spark, data_dir), widths, smoothings
    )


def learning_curve(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (20, 40, 60, 80)
) -> DataFrame:
    """Train on increasing fractions of sources and contributions to see if more data helps."""
    rows = repartition_small_scan(
        inputs.load_sources_and_contributions(spark, data_dir).rows
    )
    return experiments.compute_learning_curve(clean_corpus(rows), percents)
