"""Test that every job with an equivalent SQL query matches it on deliberately dirty data."""

import pytest

from starledger.jobs import JOBS, equivalent_sql
from tests.support import assert_matches_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if equivalent_sql(job)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(spark, messy_folder, name):
    job = JOBS[name]
    assert assert_matches_sql(job, job(spark, messy_folder), messy_folder) > 0
