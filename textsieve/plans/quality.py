"""Quality metrics for deployed models, computed from audited calls in the prediction log.

Filters are applied at the scan, so only matching rows are shuffled for deduplication.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from textsieve.functions.periods import utc_day, utc_week
from textsieve.operators import curves, evaluation
from textsieve.operators.usage import (
    deduplicate_calls,
    filter_labelled_predictions,
    filter_valid_probability,
)
from textsieve.sources.tables import read_table

VERSION_KEYS = ["model_version"]


def _load_labelled_predictions(
    spark: SparkSession, data_dir: str, condition: str = "true"
) -> DataFrame:
    log = read_table(spark, data_dir, "prediction_log").filter(condition)
    return deduplicate_calls(filter_labelled_predictions(log)).withColumn(
        "day", utc_day("called_at")
    )


def _load_scored_calls(
    spark: SparkSession, data_dir: str, condition: str = "true"
) -> DataFrame:
    log = read_table(spark, data_dir, "prediction_log").filter(condition)
    return deduplicate_calls(filter_valid_probability(log).filter("label IN (0, 1)"))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the calls for each observed pair of true and predicted class."""
    return evaluation.confusion_counts(_load_labelled_predictions(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix (true by predicted class) for each model version."""
    return evaluation.confusion_matrix(
        _load_labelled_predictions(spark, data_dir), VERSION_KEYS
    )


def accuracy_and_weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and class-weighted F1 for each model version."""
    return evaluation.accuracy_and_f1(
        _load_labelled_predictions(spark, data_dir), VERSION_KEYS
    )


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for ham and for spam."""
    return evaluation.class_metrics(_load_labelled_predictions(spark, data_dir))


def metrics_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision and recall for each UTC day."""
    return evaluation.metrics_by_period(
        _load_labelled_predictions(spark, data_dir), "day"
    )


def rolling_model_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's rolling seven-day accuracy and recall, plus its first-week recall."""
    return evaluation.rolling_model_metrics(
        _load_labelled_predictions(spark, data_dir, "model_version IS NOT NULL")
    )


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each model version."""
    return curves.roc_auc(
        _load_scored_calls(spark, data_dir), "spam_probability", VERSION_KEYS
    )


def roc_auc_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's ROC AUC with a 95% confidence interval.

    The interval helps distinguish real differences from sampling noise in small audits.
    """
    return curves.roc_auc_interval(
        _load_scored_calls(spark, data_dir), "spam_probability", VERSION_KEYS
    )


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each UTC week's ROC AUC from a curve downsampled to 1,000 points per class."""
    calls = _load_scored_calls(spark, data_dir).withColumn(
        "week_start", utc_week("called_at")
    )
    return curves.approx_roc_auc(calls, "spam_probability", ["week_start"])


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves over every logged probability."""
    return curves.roc_curve(_load_scored_calls(spark, data_dir), "spam_probability")


def threshold_for_precision(
    spark: SparkSession, data_dir: str, precision: Fraction = Fraction(95, 100)
) -> DataFrame:
    """Find the threshold that maximizes spam recall at the target precision, per model version."""
    calls = _load_scored_calls(spark, data_dir, "model_version IS NOT NULL")
    return curves.min_threshold_for_precision(
        calls, "spam_probability", VERSION_KEYS, precision
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's calibration curve: predicted probability vs. observed spam rate."""
    return curves.calibration_curve(
        _load_scored_calls(spark, data_dir), "spam_probability", VERSION_KEYS
    )
