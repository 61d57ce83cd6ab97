"""Tests that approximate metrics stay within their error bounds of the exact results."""

import itertools
import math
import random
import re
from collections import defaultdict

import pytest

from tests.support import (
    at,
    week_start,
    reference_auc,
    plain_normalize,
    reference_terms,
    rows,
    write_tables,
)
from textsieve.plans import monitoring, quality


@pytest.fixture(scope="module")
def large_rows():
    """Generate synthetic tables with far higher cardinality than the sketches can track exactly."""
    rng = random.Random(5)
    words = [f"w{n}" for n in range(200_000)]
    cum_weights = list(
        itertools.accumulate(1 / rank for rank in range(1, len(words) + 1))
    )

    def make_text():
        return " ".join(rng.choices(words, cum_weights=cum_weights, k=12))

    def make_log_row(n):
        label = rng.randrange(2) if n % 10 == 0 else None
        saturated_score = 1 / (1 + math.exp(-rng.gauss(12 * (label or 0) - 6, 12)))
        latency = rng.choice(
            [30_000.0, rng.lognormvariate(3, 1), rng.lognormvariate(3, 1)]
        )
        return (
            n,
            1,
            at(n % 14),
            at(n % 14),
            "/predict",
            200,
            latency,
            1,
            1,
            saturated_score,
            label,
        )

    return {
        "contributions": [
            (n, 1, "ann", at(), make_text(), "spam") for n in range(30_000)
        ],
        "inbox_messages": [(n, n // 2, at(n % 14), make_text()) for n in range(30_000)],
        "prediction_log": [make_log_row(n) for n in range(60_000)],
    }


@pytest.fixture(scope="module", params=["odd_rows", "large_rows"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def data_dir(tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("estimates"), tables)


def deduplicate_by_id(records):
    return {row[0]: row for row in records}.values()


def test_weekly_auc(spark, tables, data_dir):
    scores_by_week = defaultdict(lambda: ([], []))
    for _, _, called_at, *_, probability, label in deduplicate_by_id(
        tables["prediction_log"]
    ):
        if label in (0, 1) and probability is not None and 0 <= probability <= 1:
            scores_by_week[week_start(called_at)][label].append(probability)
    estimates = rows(quality.roc_auc_binned(spark, data_dir))
    assert [row[0] for row in estimates] == sorted(scores_by_week)
    for week, n_spam, n_ham, auc in estimates:
        ham_scores, spam_scores = scores_by_week[week]
        assert (n_spam, n_ham) == (len(spam_scores), len(ham_scores))
        assert auc == pytest.approx(reference_auc(spam_scores, ham_scores), abs=0.002)


def test_weekly_auc_is_null_without_both_classes(spark, tmp_path):
    calls = [(n, 1, at(7 * n), at(7 * n), None, 200, 1.0, 1, 1, 0.5, n) for n in (0, 1)]
    data_dir = write_tables(tmp_path, {"prediction_log": calls})
    estimates = rows(quality.roc_auc_binned(spark, data_dir))
    assert estimates == [(at(0).date(), 0, 1, None), (at(7).date(), 1, 0, None)]


def test_latency_percentiles(spark, tables, data_dir):
    latencies_by_group = defaultdict(list)
    for _, _, called_at, _, endpoint, _, latency, *_ in deduplicate_by_id(
        tables["prediction_log"]
    ):
        if latency is not None and math.isfinite(latency):
            latencies_by_group[week_start(called_at), endpoint].append(latency)
    estimates = rows(monitoring.approx_latency_percentiles(spark, data_dir))
    assert len(estimates) == len(latencies_by_group)
    for week, endpoint, n, *percentiles in estimates:
        latencies = latencies_by_group[week, endpoint]
        assert n == len(latencies) and percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles):
            assert (
                sum(latency < estimate for latency in latencies)
                <= (quantile + 0.005) * n + 1
            )
            assert (
                sum(latency <= estimate for latency in latencies)
                >= (quantile - 0.005) * n - 1
            )


def test_traffic_distinct_counts(spark, tables, data_dir):
    messages_by_week = defaultdict(list)
    for _, client, received_at, text in deduplicate_by_id(tables["inbox_messages"]):
        messages_by_week[week_start(received_at)].append((client, text))
    estimates = rows(monitoring.approx_traffic_variety(spark, data_dir))
    assert [row[0] for row in estimates] == sorted(messages_by_week)
    vocabulary = set()
    for week, n_messages, *approx_counts in estimates:
        clients, texts = (
            set(column) - {None} for column in zip(*messages_by_week[week])
        )
        terms = set(reference_terms(texts))
        vocabulary |= terms
        exact_counts = map(
            len, (set(map(plain_normalize, texts)), terms, clients, vocabulary)
        )
        assert n_messages == len(messages_by_week[week])
        assert approx_counts == pytest.approx(list(exact_counts), rel=0.05, abs=2)
