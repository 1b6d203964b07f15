"""Drop groups, increase after drops, average difference and rebound on tiny series."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from coinledger.operators import drops, monthly, series
from tests.helpers import daily_frame, series_rows

SERIES = {
    "zig": [10, 12, 11, 15, 9],
    "slide": [20, 18, 16, 14, 17, 19, 15],
    "tail": [9, 8, 7, 6],
    "holes": [10, 8, None, 5, 4],
    "up": [1, 2, 3],
    "flat": [5, 5, 5],
    "solo": [7],
}
GROUPS = {
    "zig": [0, 0, 1, 1, 2], "slide": [0, 1, 2, 3, 3, 3, 4], "tail": [0, 1, 2, 3],
    "holes": [0, 1, 1, 1, 2], "up": [0, 0, 0], "flat": [0, 0, 0], "solo": [0],
}
INCREASE = {"zig": 0.0, "slide": -0.875, "tail": -1.0, "holes": -3.0}
CAP = {"zig": 1500, "slide": 1900, "tail": 800, "holes": 800}
DIFFERENCE = {"zig": 0.25, "slide": 5 / 6, "tail": 1.0, "holes": 1.5, "up": -1.0, "flat": 0.0,
              "solo": None}
REBOUND = {"slide": 3.0}


@pytest.fixture(scope="module")
def daily(spark):
    rows = [r for coin, prices in SERIES.items() for r in series_rows(coin, prices)]
    return daily_frame(spark, rows)


def test_drop_groups(daily):
    got = {}
    for r in drops.drop_group(daily).orderBy("coin", "date").collect():
        got.setdefault(r["coin"], []).append(r["drop_group"])
    assert got == GROUPS


def test_increase_after_drop(daily):
    rows = {r["coin"]: r for r in drops.increase_after_drop(daily).collect()}
    assert set(rows) == set(INCREASE)
    for coin, want in INCREASE.items():
        assert math.isclose(rows[coin]["average_increase"], want, abs_tol=1e-12)
        assert float(rows[coin]["market_cap_usd"]) == CAP[coin]


def test_join_free_matches_pairs(daily):
    from pyspark.sql import functions as F
    pairs = (drops.adjacent_group_join(daily).groupBy("coin")
             .agg(F.avg(F.col("a_price") - F.col("b_price")).alias("avg")))
    want = {r["coin"]: r["avg"] for r in pairs.collect()}
    got = {r["coin"]: r["average_increase"] for r in drops.avg_increase(daily).collect()}
    assert set(got) == set(want)
    for coin in want:
        assert (got[coin] is None and want[coin] is None) or math.isclose(got[coin], want[coin])


def test_average_difference(daily):
    got = {r["coin"]: r["average_difference"] for r in series.avg_price_difference(daily).collect()}
    assert set(got) == set(DIFFERENCE)
    for coin, want in DIFFERENCE.items():
        if want is None:
            assert got[coin] is None
        else:
            assert math.isclose(got[coin], want, rel_tol=1e-12)


def test_chronological_flips_sign(daily):
    got = {r["coin"]: r["average_difference"]
           for r in series.avg_price_difference(daily, chronological=True).collect()}
    assert math.isclose(got["up"], 1.0)


def test_rebound_after_streak(daily):
    got = {r["coin"]: (r["n_streaks"], r["average_rebound"])
           for r in series.rebound_after_streak(daily).collect()}
    assert got == {"slide": (1, 3.0)}


def test_gap_removes_rebound_only(spark):
    rows = series_rows("slide", SERIES["slide"], gap_after=3, gap_days=10)
    gapped = daily_frame(spark, rows)
    assert series.rebound_after_streak(gapped).count() == 0
    inc = drops.increase_after_drop(gapped).first()
    assert math.isclose(inc["average_increase"], -0.875)
    diff = series.avg_price_difference(gapped).first()["average_difference"]
    assert math.isclose(diff, 5 / 6)


def test_streak_listing(daily):
    rows = {(r["coin"], r["start_date"]): (r["n_drops"], r["rebound"])
            for r in series.drop_streaks(daily).collect()}
    start = dt.date(2024, 1, 29)
    assert rows[("slide", start + dt.timedelta(days=1))] == (3, 3.0)
    assert rows[("slide", start + dt.timedelta(days=6))] == (1, None)
    assert rows[("tail", start + dt.timedelta(days=1))] == (3, None)


def test_monthly_figures_of_slide(daily):
    got = {(r["year"], r["month"]): (r["average_price"], r["min_price"], r["max_price"])
           for r in monthly.coin_monthly_summary(daily.where("coin = 'slide'")).collect()}
    assert got == {(2024, 1): (18.0, 16.0, 20.0), (2024, 2): (16.25, 14.0, 19.0)}


def test_published_monthly_average(spark):
    prices = [42208.202176186474, 44168.68118687473, 44994.67388689237]
    rows = [("bitcoin", dt.date(2024, 1, i + 1), p, None) for i, p in enumerate(prices)]
    got = monthly.monthly_avg_price(daily_frame(spark, rows)).first()
    assert math.isclose(got["average_price"], 43790.51908331786, rel_tol=1e-12)
    assert got["month"] == dt.datetime(2024, 1, 1)


def test_latest_prices_counts_rows_not_days(spark):
    rows = [("c", dt.date(2024, 1, 1) + dt.timedelta(days=3 * i), float(i), None) for i in range(40)]
    latest = series.latest_prices(daily_frame(spark, rows), 30)
    assert latest.count() == 30
    assert latest.agg({"date": "min"}).first()[0] == dt.date(2024, 1, 1) + dt.timedelta(days=30)
