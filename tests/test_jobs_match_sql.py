"""Tests that every job expressible in SQL matches its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from textsieve import expected_sql
from textsieve.jobs import all_jobs

JOBS = all_jobs()


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""

    def compare(job_name, fixture_name):
        data_dir = data_dirs[fixture_name]
        assert_matches_sql(
            JOBS[job_name](spark.newSession(), data_dir), job_name, data_dir
        )

    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    data_dirs = {
        fixture_name: request.getfixturevalue(fixture_name) for _, fixture_name in cases
    }
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(compare, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
@pytest.mark.parametrize("name", expected_sql.names())
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
