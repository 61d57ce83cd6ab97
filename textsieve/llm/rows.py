"""Helpers for identifying and filtering rows without shuffling their text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsieve.operators.relational import BROADCAST_ROW_LIMIT
from textsieve.runtime import materialize


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def row_key() -> Column:
    """Build a document key that tolerates a null or duplicate ``doc_id``. Equal rows share a key."""
    return F.struct(F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash"))


def filter_by_keys(
    docs: DataFrame,
    keys: DataFrame,
    how: str,
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Filter documents by row key with a "semi" or "anti" join on the single column of ``keys``.

    The keys are materialized and counted. Small key sets are broadcast to avoid shuffling the text.
    """
    key_col = unique_column_name(docs, "_key")
    distinct_keys = materialize(keys.toDF(key_col).distinct())
    if distinct_keys.count() <= broadcast_limit:
        distinct_keys = F.broadcast(distinct_keys)
    return docs.join(distinct_keys, row_key() == F.col(key_col), how)


def deduplicate_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``. Other values are ignored; conflicts resolve to 1."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )
