"""The daily report refreshes its window, reports ready coins and lists the rest."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

from coinledger import jobs
from coinledger.schemas import CATALOG, DAILY
from coinledger.session import shared_dir
from coinledger.sources.store import CoinStore
from tests.helpers import payload, snapshot_frame


def test_daily_report(spark):
    store = CoinStore(spark, tempfile.mkdtemp(prefix="report-", dir=shared_dir(spark)))
    stored = [("a", dt.date(2024, 1, d), float(d), payload("a", float(d))) for d in range(1, 20)]
    stored += [("b", dt.date(2024, 1, d), 1.0, payload("b", 1.0)) for d in range(1, 20)]
    store.load_daily(spark.createDataFrame(stored, DAILY))
    store.load_months(spark.createDataFrame([], "coin STRING, year INT, month INT, "
                                                "min_price DOUBLE, max_price DOUBLE"))
    added = dt.datetime(2023, 1, 1)
    catalog = spark.createDataFrame(
        [("a", "a", "A", None, True, added), ("b", "b", "B", None, True, added),
         ("c", "c", "C", None, False, added)], CATALOG)
    fetched = dt.datetime(2024, 1, 21, 1)
    # Made-up fetches: coin a gets 2024-01-20 and a correction of 2024-01-10; b nothing new.
    snaps = snapshot_frame(spark, [
        (1, 1, "a", "2024-01-20", fetched, 200, payload("a", 40.0)),
        (2, 1, "a", "2024-1-10", fetched, 200, payload("a", 100.0)),
        (3, 1, "b", "2024-01-20", fetched, 429, "{}"),
        (4, 1, "a", "2023-11-01", fetched, 200, payload("a", 7.0)),
    ])
    report, not_ready = jobs.daily_report(store, snaps, catalog, "2024-01-20", n=5)
    rows = sorted((r["date"].day, r["price"], r["average_difference"]) for r in report.collect())
    assert [r[:2] for r in rows] == [(16, 16.0), (17, 17.0), (18, 18.0), (19, 19.0), (20, 40.0)]
    assert all(math.isclose(r[2], (16.0 - 40.0) / 4) for r in rows)
    assert [r["coin"] for r in not_ready.collect()] == ["b"]
    stored_a = {r["date"].day: r["price"] for r in
                store.daily.read().where("coin = 'a' AND month = 1").collect()}
    assert stored_a[10] == 100.0
    assert store.daily.read().where("year = 2023").count() == 0
    assert store.months.read().where("coin = 'a'").first()["max_price"] == 100.0
