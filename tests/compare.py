"""Comparing a Spark result with a DuckDB statement over the same table folder."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("coin_snapshots", "fetch_requests", "coin_catalog", "coin_daily", "coin_months")


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, dt.date):
        return ("d", v)
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if v is None:
        return ("0", None)
    return ("s", v)


def _key(row):
    return tuple((t, "" if x is None else (x if not isinstance(x, float) else round(x, 6)))
                 for t, x in row)


def _close(a, b, rel=1e-9) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "n" and a[1] is not None and b[1] is not None:
        if math.isnan(a[1]) and math.isnan(b[1]):
            return True
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    return a[1] == b[1]


def diff(spark_rows: list[tuple], sql_rows: list[tuple], ordered: bool = False) -> str | None:
    """None when equal as multisets (or sequences when ``ordered``), else a short report."""
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in sql_rows]
    if len(left) != len(right):
        return f"row counts differ: spark {len(left)} vs sql {len(right)}"
    if not ordered:
        left.sort(key=_key)
        right.sort(key=_key)
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return f"first difference:\n spark {a}\n sql   {b}"
    return None
