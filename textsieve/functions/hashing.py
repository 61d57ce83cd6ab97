"""Deterministic seeded key hashes, independent of partitioning, row order and task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
TRAIN_FRACTION = 0.8


def seeded_hash(key: Column | str, seed: int = SEED) -> Column:
    """Return the first 32 bits of MD5("<seed>:<key>") as a long, treating a null key as empty."""
    digest = F.md5(F.concat_ws("", F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def unit_interval_hash(key: Column | str, seed: int = SEED) -> Column:
    """Return :func:`seeded_hash` scaled to [0, 1)."""
    return seeded_hash(key, seed) / float(2**32)


def is_training(
    key: Column | str = "text", fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> Column:
    """Check whether a row is in the training split. Assignment is stable as the corpus grows."""
    return unit_interval_hash(key, seed) < fraction
