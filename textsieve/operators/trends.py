"""Frequent, trending and new term analysis. All inputs have a normalised ``text`` column."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textsieve.operators.features import Featurizer
from textsieve.operators.relational import top_k, top_k_per_group
from textsieve.runtime import materialize

# Pre-aggregate sketches into this many groups so no single task merges every task's sketch.
SKETCH_GROUPS = 100

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_REGISTER_BITS = 14


def _count_texts_per_term(
    texts: DataFrame, group_cols: list[str], *count_exprs: Column
) -> DataFrame:
    """Aggregate over the texts containing each term. The null term holds totals for all texts."""
    terms = Featurizer().terms(texts.fillna("", ["text"]))
    exploded = terms.withColumn(
        "term", F.expr("explode(array_append(array_distinct(terms), NULL))")
    )
    return materialize(exploded.groupBy(*group_cols, "term").agg(*count_exprs))


def find_emerging_terms(
    texts: DataFrame, is_current: Column, k: int, min_texts: int
) -> DataFrame:
    """Return the top ``k`` terms by period-over-period growth in their share of distinct texts."""
    period_flags = texts.groupBy("text").agg(
        F.bool_or(~is_current).alias("previous"), F.bool_or(is_current).alias("current")
    )
    counts = _count_texts_per_term(
        period_flags,
        [],
        F.count_if("previous").alias("previous_df"),
        F.count_if("current").alias("current_df"),
    )
    totals = counts.filter("term IS NULL").select("previous_df", "current_df").first()
    previous_total, current_total = totals or (0, 0)

    # Period totals scale all ratios equally. Rank without them so equal fractions tie exactly.
    growth = F.expr("(current_df + 1) / (previous_df + 1)")
    candidates = counts.filter(f"term IS NOT NULL AND current_df >= {min_texts}")
    log_ratio = F.log(growth * float(previous_total + 2) / float(current_total + 2))
    return top_k(candidates, [growth.desc(), F.asc("term")], k).select(
        "term", "rank", "previous_df", "current_df", log_ratio.alias("log_ratio")
    )


def find_weekly_rising_terms(
    messages: DataFrame, week_col: str, k: int, min_texts: int
) -> DataFrame:
    """Return each week's top ``k`` terms by growth, skipping weeks that follow an empty week."""
    counts = _count_texts_per_term(messages, [week_col], F.count("*").alias("df"))
    following_weeks = counts.filter("term IS NULL").select(
        F.date_add(week_col, 7).alias(week_col)
    )

    term_window = Window.partitionBy("term").orderBy(week_col)
    is_consecutive = F.datediff(week_col, F.lag(week_col).over(term_window)) == 7
    candidates = (
        counts.filter("term IS NOT NULL")
        .withColumn(
            "previous_df",
            F.when(is_consecutive, F.lag("df").over(term_window)).otherwise(0),
        )
        .filter(F.col("df") >= min_texts)
        .withColumn("growth", F.expr("(df + 1) / (previous_df + 1)"))
    )
    top_terms = top_k_per_group(
        candidates, [week_col], [F.desc("growth"), F.asc("term")], k
    )
    return top_terms.join(following_weeks, week_col, "semi").select(
        week_col, "term", "rank", "df", "previous_df", "growth"
    )


def find_frequent_terms(texts: DataFrame, min_share: float) -> DataFrame:
    """Find frequent terms using an approximate top-k sketch.

    Returns every term with at least ``min_share`` of all occurrences and none with under half that.
    The sketch has a fixed size, so the vocabulary is never shuffled. Its count error is at most
    ``3.5 / max_tracked`` of all occurrences, which is less than a fifth of ``min_share``.
    """
    max_tracked = round(20 / min_share)
    terms = Featurizer().terms(texts).select(F.explode("terms").alias("term"))
    sketches = (
        terms.withColumn("part", F.spark_partition_id() % SKETCH_GROUPS)
        .groupBy("part")
        .agg(
            F.expr(f"approx_top_k_accumulate(term, {max_tracked}) AS sketch"),
            F.count("*").alias("n"),
        )
    )
    # Group by a constant to handle empty input: Spark raises an error when combining zero sketches.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        F.sum("n").alias("total_terms"),
    )
    estimates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {round(2 / min_share)})) AS (term, occurrences)",
        "total_terms",
    )
    return estimates.filter(
        F.col("occurrences") >= 0.75 * min_share * F.col("total_terms")
    )


def estimate_distinct_counts(messages: DataFrame, period_col: str) -> DataFrame:
    """Estimate distinct texts, terms and clients per period, plus cumulative distinct terms.

    HyperLogLog sketches ignore duplicates, so no deduplication is needed and no text is shuffled.
    """
    kind_ids = {"texts": 0, "clients": 1, "terms": 2}
    # Sketches skip empty strings, so append a dot to ensure empty texts are counted.
    values_sql = (
        "concat(array(concat(text, '.'), string(client_id)), coalesce(terms, array()))"
    )
    exploded = (
        Featurizer()
        .terms(messages)
        .withColumn("part", F.spark_partition_id() % SKETCH_GROUPS)
        .selectExpr(
            period_col, "part", f"posexplode({values_sql}) AS (position, value)"
        )
    )
    sketches = (
        exploded.groupBy(
            period_col,
            "part",
            F.least("position", F.lit(kind_ids["terms"])).alias("kind"),
        )
        .agg(F.hll_sketch_agg("value", SKETCH_REGISTER_BITS).alias("sketch"))
        .groupBy(period_col)
        .agg(
            *(
                F.expr(
                    f"hll_union_agg(IF(kind = {kind_id}, sketch, NULL), true) AS {name}"
                )
                for name, kind_id in kind_ids.items()
            )
        )
    )
    # An unpartitioned window is safe here because there is only one row per period.
    terms_to_date = F.hll_union_agg("terms", True).over(Window.orderBy(period_col))
    return sketches.select(
        period_col,
        F.hll_sketch_estimate("texts").alias("distinct_texts"),
        F.hll_sketch_estimate("terms").alias("distinct_terms"),
        F.hll_sketch_estimate("clients").alias("distinct_clients"),
        F.hll_sketch_estimate(terms_to_date).alias("terms_to_date"),
    )
