"""Payload, identity and replay rules on small inputs made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from coinledger import jobs, runs
from coinledger.functions.payload import is_json_object, parse_body, usd_price
from coinledger.operators.drops import increase_after_drop, max_market_cap
from coinledger.schemas import DAILY, SNAPSHOTS
from coinledger.session import new_run_dir
from coinledger.sources.fetch import attempt_id
from coinledger.sources.store import CoinStore
from tests.helpers import payload, ts

PRICED = '{"market_data": {"current_price": {"usd": 5}}}'


@pytest.mark.parametrize("body, price", [
    (PRICED, 5.0), (f" \n{PRICED}\n ", 5.0), (PRICED + PRICED, None), (PRICED + " and more", None),
    (PRICED + "]", None), (PRICED + ",1", None), (PRICED[:-1], None), (f"[{PRICED}]", None), ("", None), (None, None),
    ('{"a": 1, "a": 2, "market_data": {"current_price": {"usd": 5}}}', 5.0)])
def test_a_body_is_exactly_one_object(spark, body, price):
    row = spark.createDataFrame([(body,)], "body string").withColumn("v", parse_body("body")).select(
        usd_price("body"), is_json_object("body", "v")).first()
    assert tuple(row) == (price, price is not None)


def capped(spark, caps: list[str]):
    rows = [("c", dt.date(2024, 1, d + 1), p, '{"market_data": {"market_cap": {"usd": %s}}}' % cap)
            for d, (p, cap) in enumerate(zip([3.0, 2.0, 4.0], caps, strict=True))]
    return spark.createDataFrame(rows, "coin string, date date, price double, json string")


def test_market_caps_count_from_the_first_drop(spark):
    for bad in ('"text"', '"5"'):
        early = capped(spark, [bad, "7", "8"])
        assert float(max_market_cap(early).first().market_cap_usd) == 8
        assert float(increase_after_drop(early).first().market_cap_usd) == 8
        with pytest.raises(Exception, match="is not a number"):
            max_market_cap(capped(spark, ["1", "7", bad])).collect()


def test_attempts_have_ids_of_their_own():
    ids = {attempt_id(r, f"coin{c}", f"2024-01-{d}", 1) for r in range(50) for c in range(400) for d in range(25)}
    assert len(ids) == 500_000


def snapshots(spark, price: int, hour: int, fetch_id: int, status: int = 200):
    body = '{"market_data": {"current_price": {"usd": %d}}}' % price
    return spark.createDataFrame(
        [(fetch_id, 1, "c", "2024-01-05", dt.datetime(2024, 1, 6, hour), status, body)],
        "fetch_id long, request_id long, coin string, day string, fetched_at timestamp, status int, body string")


def test_a_replay_after_a_rebuild_keeps_the_newer_price(spark):
    store = CoinStore(spark, new_run_dir(spark, "replay"))
    old, new = snapshots(spark, 10, 1, 1), snapshots(spark, 20, 2, 2)
    jobs.upsert_batch(store, old.unionByName(new))
    jobs.rebuild_months(store, old.unionByName(new))
    jobs.upsert_batch(store, old)
    assert [r.price for r in store.daily.read().collect()] == [20.0]


def test_each_ingest_keeps_its_own_quarantine(spark):
    store = CoinStore(spark, new_run_dir(spark, "ingests"))
    requests = spark.createDataFrame([(1, True)], "request_id long, load_db boolean")
    for fetch_id in (1, 2):
        jobs.ingest(store, snapshots(spark, 1, 1, fetch_id, status=500), requests)
    assert sorted(r.fetch_id for r in store.read_quarantine().collect()) == [1, 2]


def test_an_archive_run_writes_one_file_per_coin(spark):
    store = CoinStore(spark, new_run_dir(spark, "day-files"))
    jobs.daily_archive_run(store, snapshots(spark, 1, 1, 1), dt.date(2024, 1, 5))
    files = spark.read.text(f"{store.root}/files/date=2024-01-05").select("value", "coin", F.input_file_name())
    assert [(r.coin, "market_data" in r.value) for r in files.collect()] == [("c", True)]


@pytest.mark.parametrize("job", ["usd_price", "market_ranking", "currency_prices", "daily_key_audit",
                                 "payload_currency_drift"])
def test_a_repeated_key_is_read_whatever_the_session_says(spark, job):
    """Results must not depend on which job ran before."""
    folder = new_run_dir(spark, "repeated-key")
    body = payload("a", 5.0).replace('"usd": 5.0', '"usd": 4.0, "usd": 5.0', 1)
    spark.createDataFrame([(1, 1, "a", "2024-01-01", ts(0), 200, body)], SNAPSHOTS) \
        .write.parquet(f"{folder}/coin_snapshots.parquet")
    spark.createDataFrame([("a", dt.date(2024, 1, 1), 5.0, body)], DAILY).write.parquet(f"{folder}/coin_daily.parquet")
    found = []
    for setting in ("false", "true"):
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", setting)
        found.append(sorted(map(str, getattr(runs, job)(spark, folder).collect())))
    assert found[0] == found[1]
    if job == "usd_price":
        assert "5.0" in found[0][0]
