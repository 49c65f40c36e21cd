"""Check that each job with a reference DuckDB query returns the same result as that query."""

import pytest

from segmentry.cli import JOBS
from segmentry.plans.statements import load_statement, statement_files
from tests.support import assert_matches_sql

JOBS_WITH_SQL = {job.__name__: job for job in JOBS if job.__name__ in statement_files()}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, any_source, name):
    result = JOBS_WITH_SQL[name](spark, any_source)
    assert_matches_sql(result, load_statement(name), any_source)
