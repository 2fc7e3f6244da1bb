"""Test that every job with a SQL definition exactly matches the DuckDB result."""

import pytest

from bazaarlens.cli import discover_jobs
from bazaarlens.plans.sql import load_statements
from tests.support import assert_matches_sql, sample_dir

JOBS = discover_jobs()
STATEMENTS = load_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql_on_sample_data(spark, name):
    data_dir = sample_dir("sf0.01")
    assert_matches_sql(JOBS[name](spark, data_dir), STATEMENTS[name], data_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql_on_edge_case_data_without_broadcasts(
    spark, no_broadcast, awkward_dir, name
):
    assert_matches_sql(JOBS[name](spark, awkward_dir), STATEMENTS[name], awkward_dir)
