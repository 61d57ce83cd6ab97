"""Track the provenance of corpus texts and derive their labels from it.

An origin record holds a text's ``ham_rows`` and ``spam_rows`` counts for one ``origin``, or for one
contributed ``dataset_id`` within it. Each count is the maximum seen in any single batch, so
re-ingesting all or part of a batch is idempotent, and neither the records nor the resulting corpus
depend on batch order.

User feedback can change. A revision replaces a text's feedback record and supersedes all earlier
versions of it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsieve.functions.labels import HAM, SPAM
from textsieve.functions.text import text_digest
from textsieve.operators.cleaning import clean_rows, filter_min_length, normalize
from textsieve.operators.relational import lookup_join, prefilter
from textsieve.runtime import materialize

# Any origin other than these two is a source.
CONTRIBUTIONS_ORIGIN = "contributions"
FEEDBACK_ORIGIN = "inbox_messages"

# One label column per origin type; null if no origin of that type contains the text.
SOURCE_LABEL = "source_label"
CONTRIBUTED_LABEL = "contributed_label"
REPORTED_LABEL = "reported_label"
ORIGIN_LABEL_COLUMNS = (SOURCE_LABEL, CONTRIBUTED_LABEL, REPORTED_LABEL)

CLASS_COUNT_COLUMNS = {"ham_rows": HAM, "spam_rows": SPAM}


def count_origins(rows: DataFrame) -> DataFrame:
    """Aggregate raw ``origin``, ``dataset_id``, ``text`` and ``label`` rows into origin records.

    Only contributions have datasets that can be withdrawn, so the id is ignored for other origins.
    """
    dataset_id = F.when(
        F.col("origin") == CONTRIBUTIONS_ORIGIN, F.col("dataset_id")
    ).alias("dataset_id")
    return _count_labels_by_text(clean_rows(rows), F.col("origin"), dataset_id)


def _count_labels_by_text(cleaned_df: DataFrame, *origin_cols: Column) -> DataFrame:
    counts = (
        F.count_if(F.col("label") == label).alias(name)
        for name, label in CLASS_COUNT_COLUMNS.items()
    )
    return (
        cleaned_df.groupBy("text", *origin_cols)
        .agg(*counts)
        .withColumn("digest", text_digest("text"))
    )


def find_new_or_updated_records(
    incoming_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return incoming records that are new or have a higher count, without reading stored text."""
    key_conditions = [
        f"new.{name} <=> old.{name}" for name in ("digest", "origin", "dataset_id")
    ]
    already_recorded = F.expr(
        " AND ".join(
            [
                *key_conditions,
                *(f"new.{name} <= old.{name}" for name in CLASS_COUNT_COLUMNS),
            ]
        )
    )
    return incoming_df.alias("new").join(
        existing_df.alias("old"), already_recorded, "anti"
    )


def current_records(records_df: DataFrame) -> DataFrame:
    """Collapse the record history to the maximum counts per text, origin and dataset."""
    max_counts = (F.max(name).alias(name) for name in CLASS_COUNT_COLUMNS)
    return records_df.groupBy("text", "digest", "origin", "dataset_id").agg(*max_counts)


def mark_withdrawn(
    rows: DataFrame, datasets: DataFrame, spread_by: str = "digest"
) -> DataFrame:
    """Flag rows as ``withdrawn`` if their ``dataset_id`` is in the materialized ``datasets``."""
    flags_df = datasets.select("dataset_id", F.lit(True).alias("withdrawn"))
    return lookup_join(rows, flags_df, ["dataset_id"], spread_by, "left").fillna(
        False, ["withdrawn"]
    )


def _record_label() -> Column:
    return F.when(F.col("spam_rows") > 0, SPAM).otherwise(HAM)


def as_labelled_rows(records_df: DataFrame) -> DataFrame:
    """Return each record's ``text`` and ``label``, copying the label to its origin type column."""
    origin, label = F.col("origin"), _record_label()
    origin_conditions = {
        SOURCE_LABEL: origin.isNull()
        | ~origin.isin(CONTRIBUTIONS_ORIGIN, FEEDBACK_ORIGIN),
        CONTRIBUTED_LABEL: origin == CONTRIBUTIONS_ORIGIN,
        REPORTED_LABEL: origin == FEEDBACK_ORIGIN,
    }
    origin_labels = (
        F.when(condition, label).alias(name)
        for name, condition in origin_conditions.items()
    )
    return records_df.select("text", label.alias("label"), *origin_labels)


def label_without(excluded_col: str) -> Column:
    """Compute a corpus text's label, ignoring the label column of one origin type."""
    return F.greatest(*(name for name in ORIGIN_LABEL_COLUMNS if name != excluded_col))


def remove_withdrawn_datasets(
    corpus: DataFrame,
    records_df: DataFrame,
    to_remove_df: DataFrame,
    withdrawn: DataFrame,
) -> DataFrame:
    """Recompute the corpus without ``to_remove_df``, a subset of all ``withdrawn`` datasets.

    Each text gets a ``previous_label``, and a null ``label`` if no origin remains. Texts in the
    removed datasets also get ``withdrawn_copies``. Recomputation uses the digests of those texts.
    """
    contributions_df = records_df.filter(F.col("origin") == CONTRIBUTIONS_ORIGIN).drop(
        "text"
    )
    affected_df = (
        mark_withdrawn(contributions_df, to_remove_df)
        .filter("withdrawn")
        .select("digest")
    )
    affected_df = materialize(affected_df.distinct())
    grouped = prefilter(contributions_df, affected_df, ["digest"]).groupBy(
        "digest", "dataset_id"
    )
    flagged_df = mark_withdrawn(
        grouped.agg(*(F.max(name).alias(name) for name in CLASS_COUNT_COLUMNS)),
        withdrawn,
    )
    updates_df = flagged_df.groupBy("digest").agg(
        F.max(F.when(~F.col("withdrawn"), _record_label())).alias("remaining_label"),
        F.expr("sum(IF(withdrawn, ham_rows + spam_rows, 0)) AS withdrawn_copies"),
    )
    updates_df = materialize(updates_df.join(affected_df, "digest"))
    keyed_df = corpus.withColumns(
        {"digest": text_digest("text"), "previous_label": F.col("label")}
    )
    updated_label = F.expr(
        f"IF(withdrawn_copies IS NULL, {CONTRIBUTED_LABEL}, remaining_label)"
    )
    return (
        lookup_join(keyed_df, updates_df, ["digest"], "digest", "left")
        .withColumn(CONTRIBUTED_LABEL, updated_label)
        .withColumn("label", F.greatest(*ORIGIN_LABEL_COLUMNS))
        .drop("digest", "remaining_label")
    )


def revised_records(reported_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return feedback records that differ from ``existing_df``, without reading stored text.

    ``reported_df`` has each reported message's raw ``text`` and the class of its latest report as
    ``label``. The label is null for a withdrawal, so both counts of a record may be zero.
    """
    origin_cols = F.lit(FEEDBACK_ORIGIN).alias("origin"), F.lit(None).cast(
        "long"
    ).alias("dataset_id")
    incoming_df = _count_labels_by_text(
        filter_min_length(normalize(reported_df)), *origin_cols
    )
    previous_counts = existing_df.filter(F.col("origin") == FEEDBACK_ORIGIN).groupBy(
        "digest"
    )
    previous_counts = previous_counts.agg(
        *(F.max(name).alias(f"earlier_{name}") for name in CLASS_COUNT_COLUMNS)
    )
    has_changed = " OR ".join(
        f"{name} <> coalesce(earlier_{name}, 0)" for name in CLASS_COUNT_COLUMNS
    )
    return (
        incoming_df.join(previous_counts, "digest", "left")
        .filter(has_changed)
        .select(*incoming_df.columns)
    )


def active_records(records_df: DataFrame, revised: DataFrame) -> DataFrame:
    """Return records and revisions with a nonzero count that no later ``change`` supersedes."""
    is_feedback = F.col("origin").eqNullSafe(FEEDBACK_ORIGIN)
    latest_df = materialize(
        revised.groupBy("digest").agg(F.max("change").alias("last_revision"))
    )
    feedback_df = records_df.filter(is_feedback).unionByName(
        revised.filter(_has_labelled_rows())
    )
    joined_df = lookup_join(feedback_df, latest_df, ["digest"], "change", "left")
    active_df = joined_df.filter("change >= coalesce(last_revision, 0)").drop(
        "last_revision"
    )
    return records_df.filter(~is_feedback).unionByName(active_df)


def apply_revisions(corpus: DataFrame, revised: DataFrame) -> DataFrame:
    """Upsert feedback labels from the materialized :func:`revised_records` into the corpus.

    Each text gets a ``previous_label``, and a null ``label`` if no origin remains.
    """
    keyed_df = corpus.withColumns(
        {"digest": text_digest("text"), "previous_label": F.col("label")}
    )
    revision = F.struct(
        F.when(_has_labelled_rows(), _record_label()).alias("label")
    ).alias("revision")
    joined_df = lookup_join(
        keyed_df, revised.select("digest", revision), ["digest"], "digest", "left"
    )
    updated_df = joined_df.withColumn(
        REPORTED_LABEL,
        F.expr(f"IF(revision IS NULL, {REPORTED_LABEL}, revision.label)"),
    )
    existing_keys_df = prefilter(keyed_df.select("digest"), revised, ["digest"])
    inserts_df = as_labelled_rows(
        revised.filter(_has_labelled_rows()).join(existing_keys_df, "digest", "anti")
    )
    merged_df = updated_df.drop("digest", "revision").unionByName(
        inserts_df, allowMissingColumns=True
    )
    return merged_df.withColumn("label", F.greatest(*ORIGIN_LABEL_COLUMNS))


def _has_labelled_rows() -> Column:
    return F.expr("ham_rows + spam_rows > 0")


def withdrawal_impact(corpus: DataFrame, records_df: DataFrame) -> DataFrame:
    """Count each dataset's ``texts`` and those ``deleted`` or ``relabelled`` if it is withdrawn.

    ``records_df`` must exclude withdrawn datasets. A text can only be affected by the sole dataset
    that contains it or the sole dataset that labels it spam, so each text is aggregated to those
    two ids before the join.
    """
    grouped = records_df.filter(F.col("origin") == CONTRIBUTIONS_ORIGIN).groupBy(
        "digest", "dataset_id"
    )
    dataset_labels_df = materialize(grouped.agg(F.max(_record_label()).alias("label")))

    def single_value_or_null(sql_expr: str) -> Column:
        return F.expr(f"IF(count({sql_expr}) = 1, max({sql_expr}), NULL)")

    sole_datasets_df = dataset_labels_df.groupBy("digest").agg(
        single_value_or_null("dataset_id").alias("holder"),
        single_value_or_null(f"IF(label = {SPAM}, dataset_id, NULL)").alias("accuser"),
    )
    other_origin_cols = text_digest("text").alias("digest"), label_without(
        CONTRIBUTED_LABEL
    ).alias("other")
    is_deleted = "holder IS NOT NULL AND other IS NULL"
    changes_df = sole_datasets_df.join(
        corpus.select(*other_origin_cols), "digest"
    ).selectExpr(
        "coalesce(holder, accuser) AS dataset_id",
        f"{is_deleted} AS deleted",
        f"NOT ({is_deleted}) AND accuser IS NOT NULL AND NOT other <=> {SPAM} AS relabelled",
    )
    combined_df = dataset_labels_df.unionByName(
        changes_df.filter("deleted OR relabelled"), allowMissingColumns=True
    )
    impact_counts = (F.count_if(name).alias(name) for name in ("deleted", "relabelled"))
    return combined_df.groupBy("dataset_id").agg(
        F.count("digest").alias("texts"), *impact_counts
    )
