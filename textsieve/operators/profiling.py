"""Profile raw ``source``, ``text`` and ``label`` rows and the effect of cleaning them.

Reports that only need counts shuffle text digests instead of the full texts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from textsieve.functions.labels import (
    CLASSES,
    binarize_label,
    class_name,
    is_recognised,
)
from textsieve.functions.text import is_long_enough, text_digest
from textsieve.operators.cleaning import binarize, clean_rows, dedup_text, normalize
from textsieve.runtime import dataframe_from_rows

TOTAL = "total"


def usable_digest(normalized_col: str = "text") -> Column:
    """Return the text's digest, or null if the text is null or too short for a corpus."""
    return F.when(is_long_enough(normalized_col), text_digest(normalized_col))


def pad_missing_sources(df: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Add a null placeholder row per source so that empty sources appear in aggregates."""
    sources_df = dataframe_from_rows(
        df.sparkSession, [(name,) for name in sources], "source string"
    )
    return df.unionByName(sources_df, allowMissingColumns=True)


def sum_or_zero(sql_expr: str) -> Column:
    """Sum a SQL expression over a group, returning 0 instead of null."""
    return F.expr(f"coalesce(sum({sql_expr}), 0)")


def content_digest(*columns: str) -> Column:
    """Return a short, order-independent fingerprint of a group's rows."""
    hash_sum = F.sum(F.xxhash64(F.to_json(F.struct(*columns))).cast("decimal(38, 0)"))
    return F.substring(F.md5(F.concat_ws(":", F.count("*"), hash_sum)), 1, 16)


class CountedCorpus:
    """A ``corpus`` built from raw rows that collects source and class counts as it is written.

    Counts are shuffled with the texts, with dropped rows grouped under a null text. This lets
    them be observed in the final stage, where retried tasks are not double-counted.
    """

    def __init__(self, rows: DataFrame, sources: Sequence[str]):
        self._spark = rows.sparkSession
        self._observation = Observation()
        self._sources = {
            name: f"rows_{position}" for position, name in enumerate(sources)
        }
        normalized_df = normalize(rows).withColumn(
            "text", F.when(is_long_enough("text"), F.col("text"))
        )
        source_counts = (
            F.count_if(F.col("source") == s).alias(n) for s, n in self._sources.items()
        )
        source_totals = (
            sum_or_zero(name).alias(name) for name in self._sources.values()
        )
        class_counts = (
            F.expr(f"count_if(text IS NOT NULL AND label = {c}) AS of_{c}")
            for c in CLASSES
        )
        deduped_df = dedup_text(binarize(normalized_df), *source_counts).observe(
            self._observation, *source_totals, *class_counts
        )
        self.corpus = deduped_df.filter("text IS NOT NULL").select("text", "label")

    def source_rows(self) -> dict[str, int]:
        return {
            source: self._observation.get[name]
            for source, name in self._sources.items()
        }

    def source_counts(self) -> DataFrame:
        """Return the observed source counts in the format of :func:`count_source_rows`."""
        counts = self.source_rows().items()
        return _with_total(
            dataframe_from_rows(self._spark, counts, "source string, n_rows bigint")
        )

    def class_counts(self) -> DataFrame:
        """Return the observed class counts in the format of :func:`count_classes`."""
        counts = [(c, n) for c in CLASSES if (n := self._observation.get[f"of_{c}"])]
        return _with_class_shares(
            dataframe_from_rows(self._spark, counts, "label int, n_texts bigint")
        )


def count_source_rows(rows: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and ``share`` for each source, plus a "total" row."""
    padded_df = pad_missing_sources(
        rows.select("source", F.lit(1).alias("one")), sources
    )
    return _with_total(padded_df.groupBy("source").agg(F.count("one").alias("n_rows")))


def _with_total(counts_df: DataFrame) -> DataFrame:
    rollup_df = counts_df.rollup("source").agg(F.sum("n_rows").alias("n_rows"))
    # The unpartitioned window is safe: there is only one row per source.
    share = F.try_divide("n_rows", F.max("n_rows").over(Window.partitionBy()))
    return rollup_df.withColumn("share", share).fillna(TOTAL, ["source"])


def summarize_cleaning(rows: DataFrame) -> DataFrame:
    """Return a one-row summary of the null, short and duplicate rows that cleaning removes."""
    digest_counts_df = (
        normalize(rows)
        .groupBy(usable_digest().alias("digest"))
        .agg(F.count("*").alias("copies"), F.expr("count_if(text IS NULL) AS nulls"))
    )
    return digest_counts_df.agg(
        sum_or_zero("copies").alias("rows_in"),
        sum_or_zero("nulls").alias("null_texts"),
        sum_or_zero("IF(digest IS NULL, copies - nulls, 0)").alias("short_texts"),
        sum_or_zero("IF(digest IS NULL, 0, copies - 1)").alias("duplicate_rows"),
        F.count("digest").alias("rows_kept"),
    ).withColumn("rows_removed", F.expr("rows_in - rows_kept"))


def corpus_labels(rows: DataFrame) -> DataFrame:
    """Build the corpus from raw rows, with a ``digest`` in place of each text."""
    cleaned_df = clean_rows(rows)
    return cleaned_df.groupBy(text_digest("text").alias("digest")).agg(
        F.max("label").alias("label")
    )


def count_classes(corpus: DataFrame) -> DataFrame:
    """Return the name, text count and share of each class."""
    return _with_class_shares(
        corpus.groupBy("label").agg(F.count("*").alias("n_texts"))
    )


def _with_class_shares(counts_df: DataFrame) -> DataFrame:
    share = F.col("n_texts") / F.sum("n_texts").over(Window.partitionBy())
    name = class_name(F.col("label"))
    return counts_df.select(
        "label", name.alias("class_name"), "n_texts", share.alias("share")
    )


def source_quality(rows: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Count invalid texts, invalid labels, duplicates and label conflicts per source."""
    label = F.col("label")
    digest_stats_df = (
        normalize(rows)
        .withColumn("is_spam", binarize_label(label))
        .groupBy("source", usable_digest().alias("digest"))
        .agg(
            F.count("*").alias("copies"),
            F.expr("count_if(text IS NULL) AS null_texts"),
            F.expr("count_if(label IS NULL) AS null_labels"),
            F.count_if(label.isNotNull() & ~is_recognised(label)).alias("unrecognised"),
            F.expr("min(is_spam) < max(is_spam) AS conflicting"),
        )
    )
    return (
        pad_missing_sources(digest_stats_df, sources)
        .groupBy("source")
        .agg(
            sum_or_zero("copies").alias("n_rows"),
            sum_or_zero("null_texts").alias("null_texts"),
            sum_or_zero("IF(digest IS NULL, copies - null_texts, 0)").alias(
                "short_texts"
            ),
            sum_or_zero("null_labels").alias("null_labels"),
            sum_or_zero("unrecognised").alias("unrecognised_labels"),
            sum_or_zero("IF(digest IS NULL, 0, copies - 1)").alias("duplicate_rows"),
            F.expr("count_if(digest IS NOT NULL AND conflicting) AS conflicting_texts"),
        )
    )


def raw_label_distribution(rows: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Return the frequency and mapped class of each raw label per source.

    A wrongly mapped column can have as many distinct values as rows, so totals come from a
    separate aggregation rather than a window over each source's raw labels.
    """
    raw_label = F.col("raw_label")
    label_counts_df = rows.groupBy("source", F.col("label").alias("raw_label")).agg(
        F.count("*").alias("n_rows")
    )
    totals_df = rows.filter(F.col("source").isin(*sources)).groupBy("source").count()
    return label_counts_df.join(F.broadcast(totals_df), "source").select(
        "source",
        "raw_label",
        "n_rows",
        F.expr("n_rows / count AS share"),
        binarize_label(raw_label).alias("label"),
        is_recognised(raw_label).alias("recognised"),
    )


def source_bit(sources: Sequence[str]) -> Column:
    """Encode a row's source as a bit flag that ``bit_or`` can aggregate into a bitmask."""
    if len(sources) > 63:
        raise ValueError(f"At most 63 sources can be told apart, not {len(sources)}")
    position = F.array_position(F.lit(list(sources)), F.col("source")).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), position - 1)


def source_names(bitmask_col: str, sources: Sequence[str]) -> Column:
    """Decode a bitmask of :func:`source_bit` flags into source names, in the given order."""
    return F.filter(
        F.lit(list(sources)), lambda _, position: F.getbit(bitmask_col, position) == 1
    )


def label_conflicts(rows: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Return texts labelled as both ham and spam, with their per-class row counts and sources."""
    sorted_sources = sorted(sources)
    label_counts_df = (
        clean_rows(rows)
        .groupBy("text")
        .agg(
            F.expr("count_if(label = 0) AS ham_rows"),
            F.expr("count_if(label = 1) AS spam_rows"),
            F.bit_or(source_bit(sorted_sources)).alias("sources"),
        )
    )
    conflicts_df = label_counts_df.filter("ham_rows > 0 AND spam_rows > 0")
    return conflicts_df.withColumn("sources", source_names("sources", sorted_sources))
