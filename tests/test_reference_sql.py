"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tallyframe.plans import landing
from tallyframe.plans.reference_sql import QUERIES
from tests.conftest import duck_rows, duck_views, rows_of


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_views(sf001)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, sf001, duck, name):
    got = rows_of(getattr(landing, name)(spark, sf001))
    want = duck_rows(duck, QUERIES[name])
    assert len(got) == len(want)
    assert got == want
