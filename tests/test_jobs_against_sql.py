"""Test that every job with a reference SQL query returns exactly that query's result."""

import pytest

from stationcast.plans.catalogue import discover_jobs, get_sql_statement
from tests.comparison import assert_matches_sql

EXACT_JOBS = {
    name: job for name, job in discover_jobs().items() if get_sql_statement(job)
}


@pytest.mark.parametrize("tables", ["odd_tables", "small_tables"])
@pytest.mark.parametrize("job", EXACT_JOBS.values(), ids=EXACT_JOBS)
def test_job_matches_reference_sql(spark, request, job, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, tables_dir), get_sql_statement(job), tables_dir)
