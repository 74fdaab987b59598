"""Tests that each job matches its equivalent SQL, where one exists, and that all jobs run on empty tables."""

import pytest

from matinee.plans import equivalent_sql, jobs, jobs_with_sql
from tests.helpers import assert_same_rows, connect_duckdb


@pytest.mark.parametrize("job", jobs_with_sql())
def test_job_matches_equivalent_sql(spark, data_dir, job):
    assert_same_rows(
        jobs()[job](spark, data_dir), connect_duckdb(data_dir), equivalent_sql(job)
    )


@pytest.mark.parametrize("job", jobs())
def test_job_runs_on_empty_tables(spark, empty_dir, job):
    expected_row_counts = {
        "forecast_model_catalog": 3,
        "distinct_customers_estimate": 1,
        "full_run_with_restart": 5,
    }
    assert len(jobs()[job](spark, empty_dir).collect()) == expected_row_counts.get(
        job, 0
    )
