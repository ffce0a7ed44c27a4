"""Tests that every corpus job expressible in SQL matches its reference query."""

import pytest

from stationcast.llm import jobs, jobs_sql
from tests.comparison import assert_matches_sql

STATEMENTS = {
    jobs.top_inner_products: jobs_sql.TOP_INNER_PRODUCTS,
    jobs.common_lines_dropped: jobs_sql.COMMON_LINES_DROPPED,
    jobs.near_duplicate_components: jobs_sql.NEAR_DUPLICATE_COMPONENTS,
}


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(spark, medium_tables, job):
    assert_matches_sql(job(spark, medium_tables), STATEMENTS[job], medium_tables)
