"""Snapshot validation, payload lookups and request planning on odd made-up inputs."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from coinledger.functions.payload import usd_market_cap
from coinledger.operators import daily as daily_ops
from coinledger.operators import drops
from coinledger.plans import requests as plans
from coinledger.schemas import REQUESTS
from coinledger.session import new_run_dir
from coinledger.sources.snapshots import classify_attempts
from coinledger.sources.store import CoinStore
from tests.helpers import payload, snapshot_frame

T0 = dt.datetime(2024, 3, 1)


def test_outcomes(spark):
    # Made-up bodies covering every rejection and every priced form.
    good = payload("x", 5.0)
    rows = [
        (1, 1, "x", "2024-01-05", T0, 200, good),
        (2, 1, "x", "2024-1-6", T0, 200, '{"id": "x", "market_data": {"current_price": {"usd": 1.5e-07}}}'),
        (3, 1, "x", "2024-01-07", T0, 200, '{"id": "x", "market_data": {"current_price": {"usd": 0}}}'),
        (4, 1, "x", "2024-01-08", T0, 200, '{"id": "y", "market_data": {"current_price": {"usd": 123456789012345678}}}'),
        (5, 1, "x", "2024-02-30", T0, 200, good),
        (6, 1, "x", "2024-01-09", T0, None, None),
        (7, 1, "x", "2024-01-10", T0, 429, '{"status": {"error_code": 429}}'),
        (8, 1, "x", "2024-01-11", T0, 500, "<html>Bad gateway</html>"),
        (9, 1, "x", "2024-01-12", T0, 200, good[: len(good) // 2]),
        (10, 1, "x", "2024-01-13", T0, 200, '{"id": "x"}'),
        (11, 1, "x", "2024-01-14", T0, 200, '{"id": "x", "market_data": null}'),
        (12, 1, "x", "2024-01-15", T0, 200, '{"id": "x", "market_data": {"current_price": {"usd": null}}}'),
        (13, 1, "x", "2024-01-16", T0, 200, '{"id": "x", "market_data": {"current_price": {"usd": "5"}}}'),
        (14, 1, "x", "2024-01-17", T0, 200, "[1, 2]"),
        (1, 1, "x", "2024-01-05", T0, 200, good),
    ]
    got = {r["fetch_id"]: (r["outcome"], r["price"], r["id_mismatch"])
           for r in classify_attempts(snapshot_frame(spark, rows), parse_all_bodies=True).collect()}
    assert got[1] == ("ok", 5.0, False)
    assert got[2] == ("ok", 1.5e-07, False)
    assert got[3] == ("ok", 0.0, False)
    assert got[4] == ("ok", 123456789012345678.0, True)
    assert [got[i][0] for i in range(5, 15)] == [
        "bad_date", "timeout", "http_error", "http_error", "bad_json", "no_market_data",
        "no_market_data", "no_usd_price", "no_usd_price", "bad_json"]
    assert got[7][2] is None and got[9][2] is None
    store = CoinStore(spark, new_run_dir(spark, "rejected"))
    store.add_attempts(classify_attempts(snapshot_frame(spark, rows)), loading=False)
    q = {r["fetch_id"]: r["reason"] for r in store.read_quarantine().collect()}
    assert q == {5: "bad_date", 6: "timeout", 7: "http_error", 8: "http_error", 9: "bad_json",
                 14: "bad_json"}
    loaded = daily_ops.drop_missing_price(snapshot_frame(spark, rows))
    assert sorted(r["fetch_id"] for r in loaded.collect()) == [1, 2, 3, 4]
    assert {r["coin"] for r in loaded.collect()} == {"x"}


def test_market_cap_is_exact(spark):
    docs = ['{"market_data": {"market_cap": {"usd": 1.187737045885174e12}}}',
            '{"market_data": {"market_cap": {"usd": 123456789012345678}}}',
            '{"market_data": {"market_cap": {"usd": 0.123456789012345}}}',
            '{"market_data": {"market_cap": {}}}', '{"market_data": null}', None]
    df = spark.createDataFrame([(d,) for d in docs], "json STRING")
    got = [r[0] for r in df.select(usd_market_cap("json")).collect()]
    assert got == [Decimal("1187737045885.1740000000"), Decimal("123456789012345678.0000000000"),
                   Decimal("0.1234567890"), None, None, None]


def test_max_market_cap_skips_missing(spark):
    rows = [("m", dt.date(2024, 1, 1), 10.0, payload("m", 10.0)),
            ("m", dt.date(2024, 1, 2), 8.0, payload("m", 8.0, market_cap=None)),
            ("m", dt.date(2024, 1, 3), 9.0, payload("m", 9.0))]
    df = spark.createDataFrame(rows, "coin STRING, date DATE, price DOUBLE, json STRING")
    assert drops.max_market_cap(df).first()["market_cap_usd"] == Decimal("900.0000000000")


def _requests(spark, rows):
    full = [(i, T0, "manual", coin, d, s, e, 3, True) for i, (coin, d, s, e) in enumerate(rows)]
    return spark.createDataFrame(full, REQUESTS)


def test_request_planning(spark):
    req = _requests(spark, [
        ("a", None, "2024-02-28", "2024-03-01"),
        ("a", None, "2024-01-05", "2024-01-05"),
        ("a", None, "2024-01-06", "2024-01-05"),
        ("a", "2024-1-5", "2024-02-01", "2024-02-10"),
        ("a", "2024-02-30", "2024-02-01", "2024-02-10"),
        (None, "2024-01-01", None, None),
        ("a", None, "2024-01-01", None),
    ])
    plan = {}
    for r in plans.request_plan(req).collect():
        plan.setdefault(r["request_id"], []).append(r["date"])
    assert len(plan[0]) == 3 and plan[0][-1] == dt.date(2024, 3, 1)
    assert plan[1] == [dt.date(2024, 1, 5)]
    assert plan[3] == [dt.date(2024, 1, 5)]
    assert set(plan) == {0, 1, 3}
    modes = {r["request_id"]: (r["mode"], r["n_days"])
             for r in plans.validate_run_arguments(req).collect()}
    assert modes == {0: ("range", 3), 1: ("range", 1), 2: ("empty_range", 0), 3: ("single", 1),
                     4: ("bad_date", 0), 5: ("no_coin", 0), 6: ("no_dates", 0)}


def test_trailing_range(spark):
    days = spark.range(1).select(plans.trailing_range("2024-01-21").alias("d")).first()["d"]
    assert len(days) == 31 and days[0] == dt.date(2023, 12, 22)


def test_urls_and_names(spark):
    req = _requests(spark, [(" Bitcoin", "2024-1-5", None, None)])
    row = plans.request_urls(req, "https://service.example/v3").first()
    assert row["url"] == "https://service.example/v3/coins/ Bitcoin/history?date=05-01-2024"
    assert row["file_name"] == " Bitcoin_2024-01-05.json"


def test_archive_names_round_trip(spark):
    from coinledger.sources.archive import from_file_names
    files = spark.createDataFrame([("my_coin_2024-01-05.json", "{}"), ("bad.json", "{}")],
                                  "file_name STRING, body STRING")
    got = [(r["coin"], r["date"]) for r in from_file_names(files).collect()]
    assert got == [("my_coin", dt.date(2024, 1, 5))]


def test_archive_files_read_back(spark, tmp_path):
    from coinledger.sources.archive import read_archive_files
    for name, body in [("a_2024-01-05.json", payload("a", 1.0)), ("b_2024-1-6.json", "not json")]:
        (tmp_path / name).write_text(body)
    got = sorted((r["coin"], r["date"], r["json"][:1]) for r in
                 read_archive_files(spark, str(tmp_path)).collect())
    assert got == [("a", dt.date(2024, 1, 5), "{"), ("b", dt.date(2024, 1, 6), "n")]
    assert json.loads([r for r in read_archive_files(spark, str(tmp_path)).collect()
                       if r["coin"] == "a"][0]["json"])["id"] == "a"


def test_merge_statements():
    from coinledger.sources.export import merge_statement
    pg = merge_statement("coin_data", "coin_data_staging", ["coin", "date", "price"],
                         ("coin", "date"))
    assert pg.endswith("ON CONFLICT (coin, date) DO UPDATE SET price = EXCLUDED.price")
    std = merge_statement("m", "s1", ["coin", "year", "month", "min_price"],
                          ("coin", "year", "month"), dialect="merge")
    assert "WHEN MATCHED THEN UPDATE SET min_price = s.min_price" in std
