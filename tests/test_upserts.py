"""The upsert sequence on Parquet tables: corrections narrow, replays change nothing."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from coinledger import jobs
from coinledger.session import shared_dir
from coinledger.sources.copies import keep_first, with_place
from coinledger.sources.snapshots import classify_attempts
from coinledger.sources.store import CoinStore, versioned
from coinledger.sources.tables import read_table
from tests.helpers import payload, snapshot_frame

JAN = dt.date(2024, 1, 1)


def snap(fetch_id, coin, day, price, second, priced=True):
    """A made-up successful fetch; ``priced=False`` leaves out the USD price."""
    body = payload(coin, price) if priced else payload(coin, None)
    fetched = dt.datetime(2024, 3, 1) + dt.timedelta(seconds=second)
    return (fetch_id, 1, coin, day, fetched, 200, body)


def daily_of(store, coin="a", month=1):
    rows = store.daily.read().where(f"coin = '{coin}' AND month = {month}").orderBy("date").collect()
    return [r["price"] for r in rows]


def month_of(store, coin="a", month=1):
    r = store.months.read().where(f"coin = '{coin}' AND month = {month}").first()
    return (r["min_price"], r["max_price"])


@pytest.fixture()
def store(spark):
    root = tempfile.mkdtemp(prefix="store-", dir=shared_dir(spark))
    return CoinStore(spark, root)


def test_upsert_sequence(spark, store):
    others = [snap(1, "b", "2024-01-01", 7.0, 1), snap(2, "a", "2024-02-01", 9.0, 1)]
    batch1 = [snap(10, "a", "2024-01-01", 10.0, 10), snap(11, "a", "2024-01-02", 30.0, 11)]
    jobs.upsert_batch(store, snapshot_frame(spark, others + batch1))
    assert daily_of(store) == [10.0, 30.0] and month_of(store) == (10.0, 30.0)

    jobs.upsert_batch(store, snapshot_frame(spark, [snap(20, "a", "2024-1-2", 20.0, 20)]))
    assert daily_of(store) == [10.0, 20.0] and month_of(store) == (10.0, 20.0)

    jobs.upsert_batch(store, snapshot_frame(spark, [snap(30, "a", "2024-01-02", None, 30, False)]))
    assert daily_of(store) == [10.0, 20.0] and month_of(store) == (10.0, 20.0)

    batch4 = [snap(40, "a", "2024-01-03", 5.0, 40), snap(41, "a", "2024-01-03", 0.0, 41),
              snap(42, "a", "2024-01-03", None, 42, False)]
    jobs.upsert_batch(store, snapshot_frame(spark, batch4))
    assert daily_of(store) == [10.0, 20.0, 0.0] and month_of(store) == (0.0, 20.0)

    jobs.upsert_batch(store, snapshot_frame(spark, batch1))
    assert daily_of(store) == [10.0, 20.0, 0.0] and month_of(store) == (0.0, 20.0)

    assert daily_of(store, "b") == [7.0] and month_of(store, "b") == (7.0, 7.0)
    assert daily_of(store, "a", 2) == [9.0] and month_of(store, "a", 2) == (9.0, 9.0)


def test_untouched_months_keep_their_files(spark, store):
    rows = [("a", dt.date(2023, 5, 1), 1.0, payload("a", 1.0)),
            ("a", dt.date(2024, 1, 1), 2.0, payload("a", 2.0)),
            ("a", dt.date(2024, 2, 1), 5.0, payload("a", 5.0))]
    store.load_daily(spark.createDataFrame(rows, "coin STRING, date DATE, price DOUBLE, json STRING"))
    assert store.daily.month_folders() == {}
    jobs.upsert_batch(store, snapshot_frame(spark, [snap(1, "a", "2024-01-01", 3.0, 1)]))
    first = store.daily.month_folders()
    assert list(first) == [(2024, 1)]
    jobs.upsert_batch(store, snapshot_frame(spark, [snap(2, "a", "2024-02-01", 6.0, 2)]))
    second = store.daily.month_folders()
    assert sorted(second) == [(2024, 1), (2024, 2)] and second[2024, 1] == first[2024, 1]
    assert daily_of(store) == [3.0] and daily_of(store, "a", 2) == [6.0]
    assert daily_of(store, "a", 5) == [1.0]


def test_replay_twice_equals_once(spark, store):
    batch = snapshot_frame(spark, [snap(1, "a", "2024-01-01", 3.0, 1),
                                   snap(2, "a", "2024-01-01", 4.0, 2),
                                   snap(3, "c", "2024-01-05", 1.0, 3)])
    jobs.upsert_batch(store, batch)
    once = sorted(map(tuple, store.daily.read().collect()))
    jobs.upsert_batch(store, batch)
    assert sorted(map(tuple, store.daily.read().collect())) == once


def test_reading_a_month_lists_only_its_folder(spark, store):
    rows = [("a", dt.date(2023, m, 1), float(m), None) for m in range(1, 13)]
    store.daily.write(versioned(spark.createDataFrame(rows, "coin STRING, date DATE, price DOUBLE, json STRING")))
    assert [r["price"] for r in store.daily.read([(2023, 3)]).collect()] == [3.0]
    assert all("month=3" in name for name in store.daily.read([(2023, 3)]).inputFiles())


def test_a_small_change_leaves_the_months_alone(spark, store):
    """A correction is one small write; folding it later changes no result."""
    jobs.upsert_batch(store, snapshot_frame(spark, [snap(i, "a", f"2024-01-{i:02d}", float(i), i) for i in range(1, 9)]))
    folders = store.daily.month_folders()
    jobs.upsert_batch(store, snapshot_frame(spark, [snap(20, "a", "2024-01-05", 50.0, 20)]), fold=False)
    assert store.daily.month_folders() == folders
    assert daily_of(store) == [1.0, 2.0, 3.0, 4.0, 50.0, 6.0, 7.0, 8.0] and month_of(store) == (1.0, 50.0)
    before = sorted(map(tuple, store.daily.read().collect()))
    store.fold()
    assert store.daily.month_folders() != folders and store.daily.changes() is None
    assert sorted(map(tuple, store.daily.read().collect())) == before
    store.fold()  # nothing is left to fold


def test_writes_that_stopped_half_way_do_not_count(spark, store):
    batch = snapshot_frame(spark, [snap(1, "a", "2024-01-01", 3.0, 1)])
    jobs.upsert_batch(store, batch)
    stopped = snapshot_frame(spark, [snap(2, "a", "2024-01-01", 9.0, 9), snap(3, "a", "2024-01-02", 9.0, 9)])
    jobs.upsert_batch(store, stopped)
    for folder in (list(store.log.batches().values())[-1][1], store.daily.month_folders()[2024, 1].split("/year=")[0],
                   store.months.month_folders()[2024, 1].split("/year=")[0]):
        os.remove(f"{folder.removeprefix('file:')}/_SUCCESS")
    assert daily_of(store) == [3.0] and month_of(store) == (3.0, 3.0)
    jobs.upsert_batch(store, stopped)
    assert daily_of(store) == [9.0, 9.0] and month_of(store) == (9.0, 9.0)


def test_a_repeated_batch_name_replaces_the_batch(spark, store):
    for price in (1.0, 2.0):
        rows = snapshot_frame(spark, [snap(1, "a", "2024-01-01", price, 1)])
        store.add_attempts(classify_attempts(rows), "one")
    assert daily_of(store) == [2.0] and len(store.log.batches()) == 1


def test_each_body_is_written_at_most_twice(spark, store, sf001):
    """Once to the log, and once more when its month is merged."""
    snapshots = read_table(spark, sf001, "coin_snapshots")
    jobs.ingest(store, snapshots, read_table(spark, sf001, "fetch_requests"))
    everything = spark.read.option("recursiveFileLookup", True).option("mergeSchema", True).parquet(store.root)
    written = everything.where("fetch_id IS NOT NULL AND (body IS NOT NULL OR json IS NOT NULL)")
    expected = snapshots.where("body IS NOT NULL").groupBy("fetch_id").count()
    most = written.groupBy("fetch_id").agg(F.count("*").alias("written")).join(expected, "fetch_id")
    assert most.where("written > count + 1").count() == 0
    assert written.count() < 2 * snapshots.count()


def test_merging_does_not_shuffle_stored_payloads(spark, store):
    jobs.upsert_batch(store, snapshot_frame(spark, [snap(i, "a", f"2024-01-{i:02d}", 1.0, i) for i in range(1, 9)]))
    jobs.upsert_batch(store, snapshot_frame(spark, [snap(20, "a", "2024-01-05", 50.0, 20)]), fold=False)
    merged = store.daily.read()
    merged.collect()
    plan = merged._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "BroadcastHashJoin" in plan
    scans = re.findall(r"ReadSchema: (\S+)", plan)
    assert any("json" in s for s in scans) and any("json" not in s and "body" not in s for s in scans)
    assert merged.count() == keep_first(store.daily.read(), ["coin", "date"]).count() == 8


def test_the_first_row_of_a_key_is_the_same_by_place_and_by_shuffle(spark, sf001):
    rows = with_place(read_table(spark, sf001, "coin_snapshots"))
    order = [F.col("fetched_at").desc(), F.col("fetch_id").desc()]
    ways = [keep_first(rows, ["coin", "day"], order, ["fetched_at", "fetch_id"], most) for most in (10**6, 0)]
    by_place, by_shuffle = (sorted(map(str, w.collect())) for w in ways)
    assert by_place == by_shuffle
    assert "BroadcastHashJoin" in ways[0]._jdf.queryExecution().executedPlan().toString()


def test_a_long_list_of_replaced_rows_is_packed_instead_of_shuffling_payloads(spark, sf001):
    rows = with_place(read_table(spark, sf001, "coin_snapshots"))
    order = [F.col("fetched_at").desc(), F.col("fetch_id").desc()]
    assert rows.count() - rows.select("coin").distinct().count() > 20  # so many rows are left out
    packed, shuffled = (keep_first(rows, ["coin"], order, ["fetched_at", "fetch_id"], most).select("fetch_id", "body")
                        for most in (20, 0))
    assert sorted(map(str, packed.collect())) == sorted(map(str, shuffled.collect()))
    plan = packed._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "BroadcastHashJoin" in plan
    schemas = re.findall(r"ReadSchema: (\S+)", plan)
    assert sorted("body" in schema for schema in schemas) == [False, True]


def test_stored_bodies_are_compressed_well(spark, store):
    jobs.upsert_batch(store, snapshot_frame(spark, [snap(1, "a", "2024-01-01", 1.0, 1)]))
    files = [*store.daily.read().inputFiles(), *store.attempts(("ok",)).inputFiles()]
    assert len(files) >= 2
    for name in files:
        stored = pq.ParquetFile(name.removeprefix("file://"))
        assert stored.metadata.num_rows == 0 or stored.metadata.row_group(0).column(0).compression == "ZSTD"
