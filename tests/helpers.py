"""Small made-up inputs for the tests (invented coins, prices and payloads)."""

from __future__ import annotations

import datetime as dt
import json

from coinledger.schemas import DAILY, SNAPSHOTS

START = dt.date(2024, 1, 29)


def payload(coin: str, price, market_cap="same", extra: dict | None = None) -> str:
    """A made-up snapshot body in the price service's shape."""
    md = {"current_price": {"usd": price, "eur": None if price is None else price * 0.9}}
    if market_cap == "same":
        md["market_cap"] = {"usd": None if price is None else price * 100}
    elif market_cap is not None:
        md["market_cap"] = {"usd": market_cap}
    body = {"id": coin, "symbol": coin[:3], "name": coin.title(), "market_data": md}
    if extra:
        body.update(extra)
    return json.dumps(body)


def series_rows(coin: str, prices, start: dt.date = START, gap_after: int | None = None,
                gap_days: int = 0):
    rows = []
    for i, p in enumerate(prices):
        day = start + dt.timedelta(days=i + (gap_days if gap_after is not None and i >= gap_after else 0))
        rows.append((coin, day, None if p is None else float(p), payload(coin, p)))
    return rows


def daily_frame(spark, rows):
    return spark.createDataFrame(rows, DAILY)


def snapshot_frame(spark, rows):
    """Rows of (fetch_id, request_id, coin, day, fetched_at, status, body)."""
    return spark.createDataFrame(rows, SNAPSHOTS)


def ts(day: int, second: int = 0) -> dt.datetime:
    return dt.datetime(2024, 2, 1, 0, 0, second) + dt.timedelta(days=day)
