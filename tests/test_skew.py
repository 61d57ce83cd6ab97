"""Test that skew-aware operators return the same results as their naive equivalents."""

import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, at, reference_auc, rows
from textsieve.operators import feedback
from textsieve.operators.cleaning import merge_into_corpus
from textsieve.operators.curves import roc_auc
from textsieve.operators.ordered import exact_statistics, running_totals
from textsieve.operators.relational import lookup_join, prefilter, top_k_per_group
from textsieve.runtime import dataframe_from_rows


@pytest.fixture(scope="module")
def measurements():
    """Return skewed rows with a hot key and a frequent value, plus null-key, tiny and all-null groups."""
    rng = random.Random(3)
    values = [
        rng.choice([0.25, None, *(rng.gauss(0, 1) for _ in "abc")])
        for _ in range(3_000)
    ]
    groups = rng.choices(["hot", "warm", None], [8, 1, 1], k=len(values))
    edge_cases = [("single", 2.0), ("unknown", None), ("zeros", 0.0), ("zeros", -0.0)]
    return [(*row, rng.randrange(2)) for row in [*zip(groups, values), *edge_cases]]


@pytest.fixture(scope="module")
def measured(spark, measurements):
    return dataframe_from_rows(
        spark, measurements, "name string, value double, label int"
    ).repartition(5)


def group_by_name(measurements):
    groups = defaultdict(list)
    for name, value, label in measurements:
        groups[name].append((value, label))
    return groups.items()


def test_exact_percentiles_match_numpy(measured, measurements):
    quantiles = {"least": 0.0, "median": 0.5, "p95": 0.95, "greatest": 1.0}
    expected = []
    for name, group in group_by_name(measurements):
        non_null = [value for value, _ in group if value is not None]
        stats = (
            [np.mean(non_null), *np.quantile(non_null, [*quantiles.values()])]
            if non_null
            else [None] * 5
        )
        expected.append((name, len(group), *stats))
    assert_rows_equal(
        exact_statistics(measured, ["name"], "value", quantiles), expected
    )


def test_exact_auc_matches_pairwise_reference(measured, measurements):
    expected = []
    for name, group in group_by_name(row for row in measurements if row[1] is not None):
        spam, ham = (
            [value for value, label in group if label == target] for target in (1, 0)
        )
        expected.append((name, len(spam), len(ham), reference_auc(spam, ham)))
    assert_rows_equal(
        roc_auc(measured.filter("value IS NOT NULL"), "value", ["name"]), expected
    )


def test_running_totals_are_correct_for_single_large_group(spark):
    counts_df = spark.range(20_000).selectExpr("double(id) AS value", "1L AS n")
    totals_df = running_totals(counts_df, [], "value", ["n"], descending=True)
    assert (
        totals_df.filter("n_through = 20000 - value AND n_total = 20000").count()
        == 20_000
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_limit", [0, 1_000])
def test_lookup_join_matches_regular_join_with_and_without_broadcast(
    spark, how, broadcast_limit
):
    fact_df = spark.range(2_000).selectExpr(
        "id", "nullif(IF(id % 3 = 0, 1, id % 50), 7) AS key"
    )
    lookup_df = spark.range(40).selectExpr("id AS key", "id * 10 AS value")
    joined_df = lookup_join(fact_df, lookup_df, ["key"], "id", how, broadcast_limit)
    assert_rows_equal(joined_df, rows(fact_df.join(lookup_df, "key", how)))


@pytest.mark.parametrize(("broadcast_limit", "kept"), [(2, 100), (3, 30)])
def test_prefilter_drops_rows_only_when_keys_fit_broadcast_limit(
    spark, broadcast_limit, kept
):
    fact_df = spark.range(100).selectExpr("id", "id % 10 AS key")
    keys_df = spark.range(3).selectExpr("id AS key")
    filtered_df = prefilter(fact_df, keys_df, ["key"], broadcast_limit)
    assert filtered_df.count() == kept
    assert_rows_equal(
        filtered_df.join(keys_df, "key"), rows(fact_df.join(keys_df, "key"))
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1_000])
def test_merge_result_is_same_with_and_without_broadcast(spark, broadcast_limit):
    corpus = [("kept", 0), ("raised", 0), ("spam", 1)]
    incoming = [("raised", 0), ("raised", 1), ("spam", 0), ("new", 0)]
    input_dfs = (
        dataframe_from_rows(spark, records, "text string, label int")
        for records in (corpus, incoming)
    )
    expected = [("kept", 0, 0), ("raised", 1, 0), ("spam", 1, 1), ("new", 0, None)]
    assert_rows_equal(merge_into_corpus(*input_dfs, broadcast_limit), expected)


@pytest.mark.parametrize("most_busy", [1, 10])
def test_reports_join_to_messages_exactly_once_with_hot_keys(
    spark, monkeypatch, most_busy
):
    monkeypatch.setattr(feedback, "MOST_BUSY_MESSAGES", most_busy)
    message_ids = [*[1, 2, None] * (feedback.HOT_KEY_REPORT_THRESHOLD + 1), 1, 3, 3, 9]
    reports_df = dataframe_from_rows(
        spark,
        [(n, message_id, at(seconds=n), 1) for n, message_id in enumerate(message_ids)],
        "feedback_id long, message_id long, reported_at timestamp, label int",
    )
    messages_df = dataframe_from_rows(
        spark,
        [(n, 7, at(), f"text {n}") for n in (1, 2, 3, 4, None)],
        "message_id long, client_id long, received_at timestamp, text string",
    )
    expected = [
        (n, m, 7, f"text {m}", 1, n)
        for n, m in enumerate(message_ids)
        if m in (1, 2, 3)
    ]
    assert_rows_equal(
        feedback.join_reports_within_window(reports_df, messages_df, timedelta(days=1)),
        expected,
    )


def test_top_k_per_group_ranks_within_each_group(spark):
    df = spark.range(1_000).selectExpr("IF(id < 2, NULL, 'hot') AS name", "id")
    expected = [
        (None, 1, 1),
        (None, 0, 2),
        ("hot", 999, 1),
        ("hot", 998, 2),
        ("hot", 997, 3),
    ]
    assert_rows_equal(top_k_per_group(df, ["name"], [F.desc("id")], 3), expected)


def test_top_k_per_group_rejects_k_above_window_group_limit(spark):
    with pytest.raises(ValueError, match="windowGroupLimitThreshold"):
        top_k_per_group(spark.range(1), ["id"], [F.desc("id")], 1_001)
