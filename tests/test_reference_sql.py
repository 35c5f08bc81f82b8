"""Every job with reference SQL returns the same rows as the SQL in DuckDB."""

from __future__ import annotations

import pytest

from spotgrid.plans import market
from spotgrid.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows, duck

SQL = reference_sql()
MARKET = sorted(n for n in SQL if hasattr(market, n))


@pytest.mark.parametrize("name", MARKET)
@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_market_job_matches_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    got = getattr(market, name)(spark, tables_dir)
    want = duck(tables_dir, SQL[name])
    assert list(got.columns) == list(want.columns)
    assert_same_rows(got, want)
