"""Running totals and exact percentiles without sorting a whole group in one task.

Window functions and Spark's exact ``percentile`` both process each group in a single task. This
module buckets the values into ranges of roughly equal size. Each range is sorted independently
and offset by the total of the preceding ranges.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsieve.operators.relational import prefilter
from textsieve.runtime import materialize

RANGES_PER_SHUFFLE_PARTITION = 2

# The quantile sketch grows with the number of ranges and takes about 1 MB at this limit.
MAX_RANGES = 10_000

# The grouping columns are packed into a struct to make joins on them null-safe.
RANGE_KEYS = ["_group", "_range"]


def running_totals(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    sum_cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add an inclusive running total ``<col>_through`` and ``<col>_total`` for each sum column.

    ``counts_df`` must have one row per group and ``value_col`` value. Values must be finite or
    null, and nulls rank lowest.
    """
    direction = "DESC" if descending else "ASC"
    bucketed_df = _with_group_key(
        _with_range_id(materialize(counts_df), value_col), group_cols
    )
    range_sums_df = bucketed_df.groupBy(*RANGE_KEYS).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    offsets_df = _with_offsets(range_sums_df, sum_cols, direction).drop(*sum_cols)
    cumulative_cols = (_cumulative_sum(name, value_col, direction) for name in sum_cols)
    total_cols = (f"{name}_total" for name in sum_cols)
    return bucketed_df.join(offsets_df, RANGE_KEYS).select(
        *counts_df.columns, *cumulative_cols, *total_cols
    )


def exact_statistics(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, float],
) -> DataFrame:
    """Return each group's ``rows`` count, plus the ``mean`` and percentiles of non-null values.

    Percentiles are interpolated linearly. Per-range counts identify the ranges that contain a
    requested percentile, and only rows in those ranges are shuffled and sorted.
    """
    bucketed_df = _with_range_id(
        materialize(df.select(*group_cols, value_col)), value_col
    )
    range_sums_df = bucketed_df.groupBy(*group_cols, "_range").agg(
        F.count("*").alias("copies"),
        F.count(value_col).alias("known"),
        F.expr(f"coalesce(sum({value_col}), 0) AS mass"),
    )
    positions = {
        name: f"({quantile}D * (known_total - 1))"
        for name, quantile in percentiles.items()
    }
    contains_percentile = " OR ".join(
        f"(known_before <= ceil({position}) AND floor({position}) < known_before + known)"
        for position in positions.values()
    )
    offsets_df = _with_offsets(
        _with_group_key(range_sums_df, group_cols), ["copies", "known", "mass"], "ASC"
    )
    target_ranges_df = materialize(
        offsets_df.filter(f"known_total = 0 OR {contains_percentile}").drop("known")
    )
    ranked_df = (
        prefilter(
            _with_group_key(bucketed_df, group_cols), target_ranges_df, RANGE_KEYS
        )
        .groupBy(*RANGE_KEYS, value_col)
        .agg(F.count(value_col).alias("known"))
        .join(target_ranges_df, RANGE_KEYS)
        .select("*", _cumulative_sum("known", value_col, "ASC"))
    )

    def value_at(position: str) -> str:
        contains_position = (
            f"known_through - known <= {position} AND {position} < known_through"
        )
        return f"max(IF({contains_position}, {value_col}, NULL))"

    def interpolate_percentile(position: str) -> Column:
        lower = value_at(f"floor({position})")
        upper = value_at(f"ceil({position})")
        return F.expr(
            f"{lower} + max({position} - floor({position})) * ({upper} - {lower})"
        )

    return ranked_df.groupBy(*group_cols).agg(
        F.max("copies_total").alias("rows"),
        F.expr("max(try_divide(mass_total, known_total)) AS mean"),
        *(
            interpolate_percentile(position).alias(name)
            for name, position in positions.items()
        ),
    )


def _with_range_id(materialized_df: DataFrame, value_col: str) -> DataFrame:
    """Add the bucket index as ``_range``. Boundaries affect only load balance, not the result."""
    num_partitions = int(
        materialized_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_ranges = min(num_partitions * RANGES_PER_SHUFFLE_PARTITION, MAX_RANGES)
    boundaries = materialized_df.approxQuantile(
        value_col, [i / num_ranges for i in range(1, num_ranges)], 0.25 / num_ranges
    )
    splits = [float("-inf"), *sorted(set(boundaries) or {0.0}), float("inf")]
    bucketizer = Bucketizer(
        splits=splits, inputCol=value_col, outputCol="_range", handleInvalid="keep"
    )
    return bucketizer.transform(materialized_df).withColumn(
        "_range", F.expr("nvl(int(_range), -1)")
    )


def _with_group_key(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return df.withColumn("_group", F.struct(F.lit(0), *group_cols))


def _with_offsets(
    range_sums_df: DataFrame, sum_cols: Sequence[str], direction: str
) -> DataFrame:
    """Add the offset ``<col>_before`` and ``<col>_total``, given one row per group and range."""
    window_spec = f"PARTITION BY _group ORDER BY _range {direction}"
    return range_sums_df.selectExpr(
        "*",
        *(
            f"sum({name}) OVER ({window_spec}) - {name} AS {name}_before"
            for name in sum_cols
        ),
        *(
            f"sum({name}) OVER (PARTITION BY _group) AS {name}_total"
            for name in sum_cols
        ),
    )


def _cumulative_sum(sum_col: str, value_col: str, direction: str) -> Column:
    window_spec = f"PARTITION BY _group, _range ORDER BY {value_col} {direction} ROWS UNBOUNDED PRECEDING"
    return F.expr(
        f"{sum_col}_before + sum({sum_col}) OVER ({window_spec}) AS {sum_col}_through"
    )
