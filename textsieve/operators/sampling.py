"""Deterministic limits, samples and splits that do not depend on input partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.functions.hashing import (
    SEED,
    TRAIN_FRACTION,
    is_training,
    unit_interval_hash,
)

# Number of log-scale hash buckets per power of two. There are at most 64 times this many in
# total, and the bucket at the cutoff holds about 0.3% of the row limit.
BANDS_PER_DOUBLING = 256


def limit_rows(df: DataFrame, limit: int | None) -> DataFrame:
    """Return exactly ``limit`` rows, or all if there are fewer. ``None`` or < 1 means no limit.

    Keeps the rows with the lowest content hashes. ``DataFrame.limit`` would shuffle up to
    ``limit`` rows from every partition into a single one. Instead, a histogram of the hashes gives
    a cutoff that each task applies independently, and only the small cutoff bucket is sorted.
    """
    if limit is None or limit <= 0:
        return df
    row_hash = F.shiftrightunsigned(F.xxhash64(*df), 1)
    bucket = F.floor(F.log2(row_hash + 1.0) * BANDS_PER_DOUBLING)
    remaining = limit
    for bucket_id, row_count in sorted(df.groupBy(bucket).count().collect()):
        if row_count > remaining:
            cutoff_df = (
                df.filter(bucket == bucket_id).orderBy(row_hash, *df).limit(remaining)
            )
            return df.filter(bucket < bucket_id).unionByName(cutoff_df)
        remaining -= row_count
    return df


def sample_rows(
    df: DataFrame,
    limit: int | None,
    size: int | None,
    seed: int = SEED,
    key: str | None = None,
) -> DataFrame:
    """Cap at ``limit`` rows, then keep each with probability ``size / limit``.

    Sampling is skipped if there is no limit or ``size`` is outside 1..limit. With a unique ``key``
    column, sampling is deterministic per key; otherwise it also depends on the partitioning.
    """
    limited_df = limit_rows(df, limit)
    if not is_sampled(limit, size):
        return limited_df
    if key is None:
        return limited_df.sample(fraction=size / limit, seed=seed)
    return limited_df.filter(unit_interval_hash(key, seed) < size / limit)


def is_sampled(limit: int | None, size: int | None) -> bool:
    return 0 < (size or 0) <= (limit or 0)


def train_test_split(
    df: DataFrame,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
    key: str | None = "text",
) -> tuple[DataFrame, DataFrame]:
    """Split all rows of ``df`` into disjoint, unstratified train and test sets.

    Assignment depends only on a row's ``key``, so a held-out text never leaks into training as
    data is added. ``key=None`` uses ``randomSplit``, which has no such guarantee.
    """
    if key is None:
        train_df, test_df = df.randomSplit([train_fraction, 1 - train_fraction], seed)
        return train_df, test_df
    is_train_row = is_training(key, train_fraction, seed)
    return df.filter(is_train_row), df.filter(~is_train_row)
