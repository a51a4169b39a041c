"""Tests that jobs match their reference SQL, where it exists, and that every job returns no rows for empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from tests.support import assert_matches_statement, sample_data_dir
from wordtide.cli import discover_jobs
from wordtide.plans import statements

JOBS = discover_jobs()
CASES = [
    (data, job) for data in ("awkward", "sample") for job in statements.names()
] + [("empty", job) for job in JOBS]


@pytest.fixture(scope="module")
def checks(request, spark, awkward_dir, empty_dir):
    """Yield a future per selected case. Cases run concurrently because jobs mostly wait on tables this small."""
    data_dirs = {
        "awkward": awkward_dir,
        "sample": sample_data_dir("sf0.001"),
        "empty": empty_dir,
    }

    def run_case(data, job):
        result_df = JOBS[job](spark.newSession(), data_dirs[data])
        if data == "empty":
            assert result_df.isEmpty()
        else:
            assert_matches_statement(result_df, job, data_dirs[data])

    # A session's first streaming query starts the callback server. That is not thread-safe, so start it up front.
    ensure_callback_server_started(spark.sparkContext._gateway)
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["data"], case["job"]): pool.submit(run_case, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "job"), CASES)
def test_job_returns_expected_result(checks, data, job):
    checks[data, job].result()
