"""Every job with a SQL statement of its result matches DuckDB on the sf0.01 tables."""

from __future__ import annotations

import pytest

from coinledger import runs
from coinledger.operators import daily, monthly
from tests.compare import diff, duck_rows


def test_report_order(spark, sf001):
    got = [tuple(r) for r in runs.monthly_report_sorted(spark, sf001).collect()]
    want = duck_rows(sf001, monthly.MONTHLY_AVG_PRICE_SQL + " ORDER BY coin, month")
    assert diff(got, want, ordered=True) is None
