"""Each job with reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import pytest

from aerowx.plans.catalog import JOBS
from aerowx.plans.reference_sql import available, reference_sql

from conftest import duckdb_over
from frames import assert_same_rows


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, sf001, name):
    expected = duckdb_over(sf001).execute(reference_sql(name)).df()
    actual = JOBS[name](spark, sf001).toPandas()
    assert_same_rows(actual, expected)
