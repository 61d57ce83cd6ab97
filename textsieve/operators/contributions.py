"""Validation and quality reports for community datasets before they are merged into the corpus."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.functions.labels import binarize_label, is_recognised
from textsieve.functions.metrics import accuracy
from textsieve.functions.text import is_long_enough, text_digest
from textsieve.operators.classifier import SpamModel, predict
from textsieve.operators.cleaning import binarize, dedup_text, normalize
from textsieve.operators.evaluation import outcome_counts
from textsieve.operators.profiling import sum_or_zero, usable_digest
from textsieve.operators.relational import lookup_join
from textsieve.runtime import materialize

# Minimum fraction of usable rows required for a dataset to pass validation.
MIN_USABLE_FRACTION = Fraction(80, 100)


def _with_validation_flags(contributions: DataFrame) -> DataFrame:
    """Add ``bad_text``, ``bad_label``, ``is_spam`` and a text ``digest`` (null if unusable)."""
    label = F.col("label")
    bad_text = ~is_long_enough("_normalized")
    bad_label = ~is_recognised(label)
    validation_cols = {
        "bad_text": bad_text,
        "bad_label": bad_label,
        "is_spam": binarize_label(label),
        "digest": F.when(~(bad_text | bad_label), text_digest("_normalized")),
    }
    return normalize(contributions, "_normalized").withColumns(validation_cols)


def dataset_report(
    contributions: DataFrame, min_usable: Fraction = MIN_USABLE_FRACTION
) -> DataFrame:
    """Return invalid and usable row counts and a ``passed`` flag per ``dataset_id``."""
    text_stats = (
        _with_validation_flags(contributions)
        .groupBy("dataset_id", "digest")
        .agg(
            F.count("*").alias("copies"),
            F.count_if("bad_text").alias("bad_texts"),
            F.count_if("bad_label").alias("bad_labels"),
            F.expr("min(is_spam) < max(is_spam) AS conflicting"),
        )
    )
    passed_expr = (
        f"usable_rows * {min_usable.denominator} >= n_rows * {min_usable.numerator}"
    )
    return (
        text_stats.groupBy("dataset_id")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.sum("bad_texts").alias("bad_texts"),
            F.sum("bad_labels").alias("bad_labels"),
            sum_or_zero("IF(digest IS NULL, 0, copies)").alias("usable_rows"),
            F.count("digest").alias("distinct_texts"),
            F.expr("count_if(digest IS NOT NULL AND conflicting) AS conflicting_texts"),
        )
        .withColumn("passed", F.expr(passed_expr))
    )


def failed_datasets(report: DataFrame) -> DataFrame:
    """Return the ``dataset_id`` and ``reason`` for each failure in a :func:`dataset_report`."""
    reason = F.format_string("only %d of %d rows are usable", "usable_rows", "n_rows")
    return report.filter("NOT passed").select("dataset_id", reason.alias("reason"))


def with_quarantine_reasons(contributions: DataFrame, report: DataFrame) -> DataFrame:
    """Add an array of quarantine ``reasons`` to each submitted row, empty if none apply.

    ``report`` is the stored :func:`dataset_report` for the same rows.
    """
    statuses = report.select("dataset_id", "passed")
    joined = lookup_join(
        contributions, statuses, ["dataset_id"], spread_by="contribution_id"
    )
    reasons = F.array(
        F.when(F.col("bad_text"), "bad_text"),
        F.when(F.col("bad_label"), "bad_label"),
        F.when(~F.col("passed"), "dataset_rejected"),
    )
    return _with_validation_flags(joined).select(
        *contributions.columns, F.array_compact(reasons).alias("reasons")
    )


def dataset_overlap(contributions: DataFrame, corpus_labels: DataFrame) -> DataFrame:
    """Count each dataset's texts that already appear in the corpus or an earlier dataset.

    ``corpus_labels`` has one ``digest`` and ``label`` per corpus text. A text can appear in any
    number of datasets, so its history is aggregated by digest first and then joined back.
    """
    # Pack the timestamp and id into one exact decimal so both aggregations stay hash-based.
    arrival_key = F.expr(
        "CAST(unix_micros(submitted_at) AS DECIMAL(18)) * 20000000000000000000BD + contribution_id"
    )
    submitted = materialize(
        binarize(normalize(contributions))
        .groupBy("dataset_id", usable_digest().alias("digest"))
        .agg(F.max("label").alias("label"), F.min(arrival_key).alias("arrival"))
    )
    history = materialize(
        submitted.select("digest", "arrival")
        .unionByName(corpus_labels.select("digest", "label"), allowMissingColumns=True)
        .groupBy("digest")
        .agg(
            F.min("arrival").alias("first_arrival"),
            F.max("label").alias("corpus_label"),
        )
        .filter("digest IS NOT NULL AND first_arrival IS NOT NULL")
    )
    return (
        lookup_join(submitted, history, ["digest"], spread_by="dataset_id", how="left")
        .groupBy("dataset_id")
        .agg(
            F.count("digest").alias("texts"),
            F.count("corpus_label").alias("known"),
            F.expr("count_if(corpus_label <> label) AS contradicted"),
            F.expr(
                "count_if(corpus_label IS NULL AND arrival = first_arrival) AS new_texts"
            ),
            F.expr(
                "count_if(corpus_label IS NULL AND arrival > first_arrival) AS seen_earlier"
            ),
        )
    )


def contributor_stats(contributions: DataFrame, corpus_labels: DataFrame) -> DataFrame:
    """Count usable rows, corpus matches and conflicts with corpus labels per ``contributor``.

    ``corpus_labels`` has one ``digest`` and ``label`` per corpus text.
    """
    submitted = materialize(
        _with_validation_flags(contributions)
        .groupBy("contributor", "dataset_id", "digest", "is_spam")
        .agg(F.count("*").alias("copies"))
    )
    joined = lookup_join(
        submitted, materialize(corpus_labels), ["digest"], "dataset_id", "left"
    )
    stats = joined.groupBy("contributor").agg(
        F.count_distinct("dataset_id").alias("datasets"),
        F.sum("copies").alias("n_rows"),
        sum_or_zero("IF(digest IS NULL, 0, copies)").alias("usable_rows"),
        sum_or_zero("IF(label IS NULL, 0, copies)").alias("checked_rows"),
        sum_or_zero("IF(label <> is_spam, copies, 0)").alias("contradicted_rows"),
    )
    return stats.withColumn(
        "agreement", 1 - F.try_divide("contradicted_rows", "checked_rows")
    )


def model_agreement(model: SpamModel, contributions: DataFrame) -> DataFrame:
    """Compare model predictions with the labels of each dataset's deduplicated texts."""
    # Keep unusable rows with empty text and a null label, so datasets with no usable rows appear.
    is_usable = is_long_enough("text")
    cleaned = binarize(normalize(contributions)).select(
        "dataset_id",
        F.when(is_usable, F.col("text")).otherwise("").alias("text"),
        F.when(is_usable, F.col("label")).alias("label"),
    )
    scored = predict(model, dedup_text(cleaned, within=["dataset_id"]))
    return outcome_counts(scored, ["dataset_id"]).withColumn("agreement", accuracy())
