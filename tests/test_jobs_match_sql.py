"""Check that each built-in job with a SQL equivalent returns the same results as that SQL."""

import pytest

from brandtally.queries import all_jobs
from brandtally.queries.sql import statement_for
from tests.support import assert_rows_equal, get_physical_plan, connect_duckdb

JOBS = [job for job in all_jobs().values() if statement_for(job)]


@pytest.fixture(scope="module")
def engine(tables):
    return connect_duckdb(tables.folder)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, tables, engine, job):
    result_df = job(spark, tables.folder)
    expected = engine.sql(statement_for(job))
    assert result_df.columns == list(expected.columns)
    actual = result_df.collect()
    assert actual
    assert_rows_equal(actual, expected.fetchall())
    for slow_operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert slow_operator not in get_physical_plan(result_df)
