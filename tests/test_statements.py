"""Every job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from patronage.cli import JOBS
from patronage.errors import ArtifactError
from patronage.sources import tables
from tests.samples import make_line
from tests.support import (
    STATEMENTS,
    assert_same_rows,
    collect_records,
    run_reference_sql,
)

SQL_REFERENCE_JOBS = [name for name in JOBS if name in STATEMENTS]
JOBS_REQUIRING_CUSTOMERS = [
    "predict_batch",
    "predict_without_ltv_models",
    "request_outcomes",
]


@pytest.fixture(scope="module")
def barren_dir(make_data_dir):
    """Create a data directory with no valid invoice lines and no score or lookup requests."""
    empty_requests = {tables.SCORE_REQUESTS: [], tables.LOOKUP_REQUESTS: []}
    return make_data_dir(
        {tables.INVOICE_LINES: [make_line(quantity="-1")], **empty_requests}
    )


@pytest.fixture(scope="module")
def runs(request, spark, odd_dir, barren_dir):
    """Run the selected jobs concurrently, as they are small, and yield futures keyed by (name, data_dir)."""
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)

    def run_job(name, data_dir):
        return collect_records(JOBS[name](spark, data_dir))

    pool = ThreadPoolExecutor(max_workers=4)
    cases = [
        (name, data_dir) for data_dir in (odd_dir, barren_dir) for name in job_names
    ]
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_REFERENCE_JOBS)
def test_job_matches_reference_sql(runs, odd_dir, name):
    expected = run_reference_sql(name, odd_dir)
    assert expected
    assert_same_rows(runs[name, odd_dir].result(), expected)


@pytest.mark.parametrize(
    "name",
    [name for name in SQL_REFERENCE_JOBS if name not in JOBS_REQUIRING_CUSTOMERS],
)
def test_job_matches_reference_sql_without_customers(runs, barren_dir, name):
    assert_same_rows(
        runs[name, barren_dir].result(), run_reference_sql(name, barren_dir)
    )


@pytest.mark.parametrize("name", JOBS_REQUIRING_CUSTOMERS)
def test_scoring_raises_without_customers(runs, barren_dir, name):
    with pytest.raises(ArtifactError, match="cannot score"):
        runs[name, barren_dir].result()
