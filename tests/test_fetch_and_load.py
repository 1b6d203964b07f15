"""From run arguments to loaded tables with a made-up price service."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid
from collections import Counter

import pytest

from coinledger import __main__ as command
from coinledger import jobs
from coinledger.schemas import REQUESTS
from coinledger.session import new_run_dir, shared_dir
from coinledger.sources.fetch import fetch_history, fetch_in_slices, service_fetcher
from coinledger.sources.snapshots import classify_attempts
from coinledger.sources.store import CoinStore
from tests.helpers import payload

SUBMITTED = dt.datetime(2024, 3, 1)


def request(number, coin, start, end, load_db=True, workers=2):
    return (number, SUBMITTED, "manual", coin, None, start, end, workers, load_db)


def service(spark):
    """Made-up answers: day 2 is cut off once, day 3 always fails, the others arrive."""
    good = payload("a", 5.0)

    def transport(url):
        day, round_no = url[-4:-2], int(url[-1])
        if day == "03":
            raise TimeoutError("made-up timeout")
        if day == "02" and round_no == 1:
            return 200, good[:-5]
        return 200, good

    def address(pending, round_no):
        return pending.selectExpr("*", f"concat(coin, '/', date, '/{round_no}') AS url")

    return service_fetcher(transport, address)


def test_fetches_archives_and_loads(spark):
    store = CoinStore(spark, new_run_dir(spark, "fetch-test"))
    requests = spark.createDataFrame([request(1, "a", "2024-01-01", "2024-01-03"),
                                      request(2, "b", "2024-01-01", "2024-01-1", load_db=False),
                                      request(3, None, "2024-01-01", "2024-01-02")], REQUESTS)
    daily, failed = jobs.fetch_and_load(store, requests, service(spark), f"{store.root}/fetch")
    assert sorted((r.coin, r.date.day, r.price) for r in daily.collect()) == [("a", 1, 5.0), ("a", 2, 5.0)]
    assert [(r.request_id, r.coin, r.date.day) for r in failed.collect()] == [(1, "a", 3)]
    assert sorted((r.coin, r.date.day) for r in store.archived().collect()) == [("a", 1), ("a", 2), ("b", 1)]
    assert [tuple(r) for r in store.months.read().select("coin", "min_price", "max_price").collect()] \
        == [("a", 5.0, 5.0)]
    assert store.read_quarantine().count() == 3  # the cut answer and two timeouts

    report = jobs.backfill_until_complete(store, requests, service(spark), f"{store.root}/backfill", 3)
    found = {(r.coin, r.date.day): (r.result, r.arrived_round, r.n_attempts) for r in report.collect()}
    assert found == {("a", 1): ("stored", None, 0), ("a", 2): ("stored", None, 0),
                     ("a", 3): ("missing", None, 3), ("b", 1): ("arrived", 1, 1)}


def test_each_answer_is_parsed_once(spark, monkeypatch):
    """Two calls are made, and only what they bring is parsed; loading uses what was found."""
    parsed = []
    monkeypatch.setattr(jobs, "classify_attempts", lambda rows: parsed.append(rows) or classify_attempts(rows))
    store = CoinStore(spark, new_run_dir(spark, "parse-once"))
    requests = spark.createDataFrame([request(1, "a", "2024-01-01", "2024-01-03")], REQUESTS)
    daily, _ = jobs.fetch_and_load(store, requests, service(spark), f"{store.root}/fetch")
    assert [(r.date.day, r.price) for r in daily.orderBy("date").collect()] == [(1, 5.0), (2, 5.0)]
    assert len(parsed) == 2


def test_each_run_keeps_to_its_workers_and_pauses(spark):
    plan = spark.range(12).selectExpr("1L AS request_id", "'a' AS coin", "1 AS workers", "'x' AS url",
                                      "date_add(DATE'2024-01-01', CAST(id AS INT)) AS date")
    started = dt.datetime.now()
    attempts = fetch_history(plan, lambda url: (200, "{}"), pause_seconds=0.05).collect()
    assert dt.datetime.now() - started >= dt.timedelta(seconds=0.05) * len(attempts)  # before the first call too
    times = sorted(r.fetched_at for r in attempts)
    assert len({r.fetch_id for r in attempts}) == 12
    assert min(b - a for a, b in zip(times, times[1:], strict=False)) >= dt.timedelta(seconds=0.05)


def test_a_stopped_fetch_goes_on_after_its_last_slice(spark):
    """The made-up service notes each call as a file and goes down after 12 of them."""
    folder = tempfile.mkdtemp(prefix="calls-", dir=shared_dir(spark).removeprefix("file://"))
    plan = spark.range(24).selectExpr("1L AS request_id", "'a' AS coin", "CAST(id AS STRING) AS url",
                                      "date_add(DATE'2024-01-01', CAST(id AS INT)) AS date")

    def transport(url, most=12):
        if len(os.listdir(folder)) >= most:
            raise SystemExit("the executor is lost")
        open(f"{folder}/{url}-{uuid.uuid4().hex}", "w").close()
        return 200, "{}"

    path = new_run_dir(spark, "slices")
    with pytest.raises(Exception, match="lost|SystemExit|exited"):
        fetch_in_slices(plan, transport, path, workers=1, calls_per_task=4)
    rows = fetch_in_slices(plan, lambda url: transport(url, 1000), path, workers=1, calls_per_task=4)
    assert rows.count() == rows.select("day").distinct().count() == 24
    calls = Counter(name.split("-")[0] for name in os.listdir(folder))
    assert len(calls) == 24 and sum(calls.values()) < 24 + 12


def test_the_command_archives_or_loads(spark):
    store = CoinStore(spark, new_run_dir(spark, "command"))
    asked = ["a", "--start", "2024-01-01", "--end", "2024-1-3", "--store", store.root, "--service", "made-up"]
    daily, failed = command.fetch(store, command.parse_arguments(asked), service(spark))
    assert daily.count() == 0 and store.archived().count() == 2
    daily, failed = command.fetch(store, command.parse_arguments([*asked, "--load"]), service(spark))
    assert [(r.coin, r.date.day) for r in daily.orderBy("date").collect()] == [("a", 1), ("a", 2)]
    assert [r.date.day for r in failed.collect()] == [3]


@pytest.mark.parametrize("argv", [["a"], ["a", "--start", "2024-01-01"], ["a", "--date", "2024-01-01", "--workers", "0"]])
def test_the_command_refuses_incomplete_arguments(argv):
    with pytest.raises(SystemExit):
        command.parse_arguments([*argv, "--store", "x", "--service", "y"])
