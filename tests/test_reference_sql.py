"""Every job that has reference SQL returns exactly the rows of that SQL (run by DuckDB)."""

from __future__ import annotations

import pytest

from tests.compare import compare
from vaultspark.plans import queries as Q
from vaultspark.plans.reference_sql import REFERENCE_SQL


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql_on_sample(spark, sample, name):
    ok, msg = compare(getattr(Q, name)(spark, sample), REFERENCE_SQL[name], sample)
    assert ok, msg


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    ok, msg = compare(getattr(Q, name)(spark, odd), REFERENCE_SQL[name], odd)
    assert ok, msg
