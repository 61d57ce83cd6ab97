"""Map raw labels from different datasets to binary classes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HAM, SPAM = 0, 1
CLASSES = (HAM, SPAM)

# A raw label is treated as spam if this case-sensitive pattern matches anywhere in it.
SPAM_PATTERN = "spam|1"

# Label values that the pattern is known to map correctly.
RECOGNISED_LABELS = ("spam", "ham", "1", "0")


def binarize_label(label: Column, pattern: str = SPAM_PATTERN) -> Column:
    """Return 1 if the label, cast to string, contains ``pattern``, else 0 (including for null).

    The default is deliberately permissive: "not spam" and "-1" map to 1, while "Spam" maps to 0.
    Use :func:`is_recognised` to find labels that may be mapped incorrectly.
    """
    return F.when(label.cast("string").rlike(pattern), SPAM).otherwise(HAM)


def is_recognised(label: Column) -> Column:
    """Check whether a raw label is in :data:`RECOGNISED_LABELS`; false for null."""
    return F.coalesce(label.cast("string").isin(*RECOGNISED_LABELS), F.lit(False))


def parse_feedback_label(label: Column) -> Column:
    """Map a user feedback label to its class, or null if it is not exactly "spam" or "ham"."""
    return F.when(label == "spam", SPAM).when(label == "ham", HAM)


def class_name(label: Column) -> Column:
    return F.when(label == SPAM, "spam").when(label == HAM, "ham")
