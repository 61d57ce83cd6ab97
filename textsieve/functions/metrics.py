"""Classification and service metrics as column expressions. Spam is the positive class.

Ratios use the ``tn``, ``fp``, ``fn`` and ``tp`` columns from :func:`confusion_matrix_counts`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each confusion matrix cell to (true class, predicted class).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

FIRST_ERROR_STATUS = 400

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.96


def confusion_matrix_counts(
    label_col: str = "label", prediction_col: str = "prediction"
) -> list[Column]:
    """Return a count aggregate per confusion matrix cell, ignoring rows with non-binary values."""
    return [
        F.expr(
            f"count_if({label_col} = {actual} AND {prediction_col} = {predicted}) AS {cell}"
        )
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def confusion_matrix_total() -> Column:
    return F.expr("tn + fp + fn + tp")


def accuracy() -> Column:
    """Return the fraction of correct predictions, or null if there are no rows."""
    return F.try_divide(F.expr("tn + tp"), confusion_matrix_total())


def spam_precision() -> Column:
    return ratio_or_zero("tp", F.expr("tp + fp"))


def spam_recall() -> Column:
    return ratio_or_zero("tp", F.expr("tp + fn"))


def weighted_f1() -> Column:
    """Return the support-weighted mean of the per-class F1 scores, or null if there are no rows."""
    ham_f1 = ratio_or_zero(F.expr("2 * tn"), F.expr("2 * tn + fp + fn"))
    spam_f1 = ratio_or_zero(F.expr("2 * tp"), F.expr("2 * tp + fp + fn"))
    return F.try_divide(
        ham_f1 * F.expr("tn + fp") + spam_f1 * F.expr("tp + fn"),
        confusion_matrix_total(),
    )


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def probability_bin(probability: Column, num_bins: int = 10) -> Column:
    """Return the probability's equal-width bin index over [0, 1]. The last bin includes 1."""
    return F.least(F.floor(probability * num_bins), F.lit(num_bins - 1)).cast("int")


def logistic(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + F.exp(-margin))


def log_loss(margin: Column, label: Column) -> Column:
    """Compute binary cross-entropy from log-odds in a numerically stable form that stays finite."""
    return (
        F.greatest(margin, F.lit(0.0)) - margin * label + F.log1p(F.exp(-F.abs(margin)))
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def is_error(status: Column) -> Column:
    return status >= FIRST_ERROR_STATUS
