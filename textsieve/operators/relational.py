"""General-purpose relational operators that handle data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_SALT_BUCKETS = 256
# A million narrow rows (a few ids, numbers or names) take tens of megabytes.
BROADCAST_ROW_LIMIT = 1_000_000

GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column while blocking predicate pushdown of later filters on it.

    Catalyst pushes a filter below a projection by inlining the projected expression, which is
    then evaluated twice. It cannot do that across a generator, so the value is wrapped in one.
    """
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit within each task before the shuffle, so a large group never lands in
    a single partition. Raises ``ValueError`` if ``k`` exceeds the threshold for this optimization.
    """
    max_k = int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING))
    if k > max_k:
        raise ValueError(
            f"For {k} rows per group, raise {GROUP_LIMIT_SETTING} from {max_k}"
        )
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows, with a 1-based ``rank``. The window runs after the limit."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).withColumn("rank", rank)


def salted_join(
    many: DataFrame,
    one: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform a many-to-one join, salting the join key with a hash of ``spread_by``.

    Rows of ``one`` are replicated only for the salts their key has in ``many``, so rare keys cost
    nothing extra. ``many`` is read twice and should be materialized. ``how`` is "inner" or "left".
    """
    salted_df = many.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALT_BUCKETS))
    )
    replicated_df = salted_df.select(*on, "_salt").distinct().join(one, list(on))
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def lookup_join(
    many: DataFrame,
    one: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Count ``one`` and use a broadcast join if it is small, otherwise :func:`salted_join`.

    ``one`` should be materialized and contain no free text, so that its row count bounds its size.
    """
    if one.count() <= broadcast_limit:
        return many.join(F.broadcast(one), list(on), how)
    return salted_join(many, one, on, spread_by, how)


def prefilter(
    many: DataFrame,
    few: DataFrame,
    on: Sequence[str],
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Drop unmatched rows with a broadcast semi join ahead of a shuffle join with ``few``.

    ``few`` is counted and should be materialized. If it is too large to broadcast its keys,
    ``many`` is returned unchanged and the downstream join drops the unmatched rows.
    """
    if few.count() > broadcast_limit:
        return many
    return many.join(F.broadcast(few.select(*on)), list(on), "semi")
