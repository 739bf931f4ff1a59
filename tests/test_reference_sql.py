"""Every job that has a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from radtrack.plans import jobs
from radtrack.plans.reference_sql import statements

from compare import assert_same_rows, duck, duck_rows, spark_rows

STATEMENTS = statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, sf_small, name):
    want = duck_rows(duck(sf_small), STATEMENTS[name])
    got = spark_rows(getattr(jobs, name)(spark, sf_small))
    assert_same_rows(got, want)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement_on_odd_rows(spark, odd_folder, name):
    want = duck_rows(duck(odd_folder), STATEMENTS[name])
    got = spark_rows(getattr(jobs, name)(spark, odd_folder))
    assert_same_rows(got, want)
