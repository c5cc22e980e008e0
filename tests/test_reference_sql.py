"""Each job with reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import pytest
from oracle import assert_same_rows, duckdb_result

from loanbook.plans import jobs
from loanbook.plans.reference_sql import reference_sql
from loanbook.streaming import jobs as stream_jobs

SQL = reference_sql()
BATCH = sorted(n for n in SQL if hasattr(jobs, n))
STREAMING = sorted(n for n in SQL if hasattr(stream_jobs, n))


def test_every_reference_sql_has_a_job():
    assert set(BATCH) | set(STREAMING) == set(SQL)


@pytest.mark.parametrize("name", BATCH)
def test_job_matches_reference_sql(spark, sf001, name):
    got = getattr(jobs, name)(spark, sf001).toPandas()
    assert_same_rows(got, duckdb_result(sf001, SQL[name]))


@pytest.mark.parametrize("name", STREAMING)
def test_stream_matches_reference_sql(spark, sf0001, name):
    got = getattr(stream_jobs, name)(spark, sf0001).toPandas()
    assert_same_rows(got, duckdb_result(sf0001, SQL[name]))


@pytest.mark.parametrize(
    "name",
    ["current_loans", "duplicate_record_ids", "dropped_incomplete", "rejection_summary_by_month", "status_transitions"],
)
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    got = getattr(jobs, name)(spark, odd).toPandas()
    assert_same_rows(got, duckdb_result(odd, SQL[name]))
