"""Tests for detecting degraded hours and merging them into incidents."""

import math
from statistics import geometric_mean

from tests.support import assert_rows_equal, at, write_tables
from textsieve.plans.monitoring import service_incidents

GOOD = (200, 10.0)
SLOW = (200, 1_000.0)
FAILED = (503, None)


def test_consecutive_degraded_hours_merge_into_one_incident_per_endpoint(
    spark, tmp_path
):
    responses_by_endpoint_hour = {
        ("/predict", 23): [FAILED] * 3 + [GOOD] * 27,
        ("/predict", 24): [SLOW] * 3,
        ("/predict", 25): [FAILED] * 3 + [GOOD] * 28,
        ("/predict", 26): [SLOW] * 3 + [FAILED],
        ("/predict", 27): [FAILED] * 2 + [SLOW] * 2,
        ("/predict", 28): [(429, 0.0), (None, -1.0), (200, math.nan), (200, math.inf)]
        * 3,
        ("/always-slow", 24): [SLOW] * 9,
        (None, 25): [FAILED] * 3,
    }
    calls = [
        (*key, *response)
        for key, responses in responses_by_endpoint_hour.items()
        for response in responses
    ]
    log_rows = [
        (
            n,
            1,
            at(hours=hour, minutes=59),
            at(9),
            endpoint,
            status,
            latency,
            1,
            0,
            0.0,
            None,
        )
        for n, (endpoint, hour, status, latency) in enumerate(calls)
    ]
    baseline_latency = geometric_mean([10] * 55 + [1_000] * 8)
    first_incident_latency = geometric_mean([10] * 27 + [1_000] * 3)
    assert_rows_equal(
        service_incidents(
            spark, write_tables(tmp_path, {"prediction_log": log_rows + log_rows})
        ),
        [
            (
                "/predict",
                at(hours=23),
                at(hours=25),
                33,
                3,
                first_incident_latency,
                baseline_latency,
            ),
            ("/predict", at(hours=26), at(hours=27), 4, 1, 1_000.0, baseline_latency),
            (None, at(hours=25), at(hours=26), 3, 3, None, None),
        ],
    )
