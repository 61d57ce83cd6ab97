"""Normalise and deduplicate raw labelled rows into a corpus. Other columns pass through."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsieve.functions.labels import CLASSES, SPAM_PATTERN, binarize_label
from textsieve.functions.text import SHORT_TEXT_LENGTH, is_long_enough, normalize_text
from textsieve.operators.relational import BROADCAST_ROW_LIMIT, with_column_no_pushdown


def normalize(df: DataFrame, output: str = "text") -> DataFrame:
    """Normalise the ``text`` column, preserving nulls."""
    return with_column_no_pushdown(df, output, normalize_text("text"))


def filter_min_length(df: DataFrame, longer_than: int = SHORT_TEXT_LENGTH) -> DataFrame:
    """Keep rows whose normalised text has more than ``longer_than`` characters."""
    return df.filter(is_long_enough("text", longer_than))


def binarize(df: DataFrame, pattern: str = SPAM_PATTERN) -> DataFrame:
    """Replace the raw ``label`` with its binary class."""
    return df.withColumn("label", binarize_label(F.col("label"), pattern))


def keep_valid_labels(df: DataFrame, allowed: Sequence[int] = CLASSES) -> DataFrame:
    return df.filter(F.col("label").isin(*allowed))


def clean_rows(df: DataFrame, pattern: str = SPAM_PATTERN) -> DataFrame:
    """Normalise texts, drop null and short ones, and binarise labels. Duplicates are kept."""
    return binarize(filter_min_length(normalize(df)), pattern)


def dedup_text(
    df: DataFrame, *aggregates: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by text, optionally per ``within`` group. Conflicting labels resolve to spam.

    Map-side partial aggregation reduces a heavily duplicated text to one row per task before the
    shuffle. Numeric ``aggregates`` over the duplicates keep this a hash aggregation.
    """
    return df.groupBy(*within, "text").agg(F.max("label").alias("label"), *aggregates)


def dedup_with_history(df: DataFrame, time_col: str) -> DataFrame:
    """Apply :func:`dedup_text`, adding ``copies``, ``first_seen`` and ``last_seen`` per text."""
    return dedup_text(
        df,
        F.count("*").alias("copies"),
        F.min(time_col).alias("first_seen"),
        F.max(time_col).alias("last_seen"),
    )


def clean_corpus(
    df: DataFrame, *aggregates: Column, pattern: str = SPAM_PATTERN
) -> DataFrame:
    """Clean and deduplicate raw ``text`` and ``label`` rows in one scan and one shuffle."""
    return dedup_text(clean_rows(df, pattern), *aggregates)


def merge_corpora(
    stored: DataFrame, incoming: DataFrame, labels: Sequence[str] = ()
) -> DataFrame:
    """Merge and deduplicate two sets of cleaned rows, either of which may contain duplicates.

    ``previous_label`` is the text's label in ``stored``, or null for a new text. Conflicts in the
    additional ``labels`` columns also resolve to spam; either side may lack those columns.
    """
    existing = stored.withColumn("previous_label", F.col("label"))
    combined = existing.unionByName(
        incoming.drop("previous_label"), allowMissingColumns=True
    )
    return dedup_text(
        combined, *(F.max(name).alias(name) for name in ("previous_label", *labels))
    )


def merge_into_corpus(
    corpus: DataFrame,
    incoming: DataFrame,
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
    labels: Sequence[str] = (),
    most_rows: int | None = None,
) -> DataFrame:
    """Upsert ``incoming`` into a deduplicated ``corpus`` using :func:`merge_corpora`.

    Both inputs should be persisted. If ``incoming`` is small enough, its text hashes are broadcast
    and unmatched corpus rows skip the shuffle. Hash collisions are safe because matches are merged
    by text. Pass ``most_rows``, an upper bound on the rows in ``incoming``, to avoid counting it.
    """
    if (incoming.count() if most_rows is None else most_rows) > broadcast_limit:
        return merge_corpora(corpus, incoming, labels)
    hashes = F.broadcast(incoming.select(F.xxhash64("text").alias("incoming_hash")))
    join_cond = F.xxhash64("text") == F.col("incoming_hash")
    unmatched = corpus.join(hashes, join_cond, "anti").withColumn(
        "previous_label", F.col("label")
    )
    matched = corpus.join(hashes, join_cond, "semi")
    return merge_corpora(matched, incoming, labels).unionByName(unmatched)


def merge_outcome() -> Column:
    """Return each text's :func:`merge_corpora` outcome: "inserted", "updated" or "unchanged"."""
    previous = F.col("previous_label")
    return (
        F.when(previous.isNull(), "inserted")
        .when(F.col("label") > previous, "updated")
        .otherwise("unchanged")
    )
