"""Streams over snapshot files equal one batch, whatever the batching and restarts."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from coinledger import jobs
from coinledger.session import shared_dir
from coinledger.sources.store import CoinStore
from coinledger.sources.tables import read_table
from coinledger.streaming.jobs import PriceAlerts, SnapshotStreamJobs, run_until_caught_up, snapshot_stream
from tests.helpers import payload, snapshot_frame, ts


def _split(spark, folder, out, parts):
    """Write the snapshots as ``parts`` files, copies of a row landing in different files."""
    snaps = read_table(spark, folder, "coin_snapshots")
    snaps.repartition(parts).write.mode("overwrite").parquet(out)
    return sorted(f for f in os.listdir(out) if f.endswith(".parquet"))


def test_stream_equals_batch_across_restarts(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-", dir=shared_dir(spark))
    files = _split(spark, sf001, f"{scratch}/all", 6)
    incoming = f"{scratch}/incoming"
    os.makedirs(incoming)
    store = CoinStore(spark, f"{scratch}/store")
    store.load_daily(read_table(spark, sf001, "coin_daily"))
    store.load_months(read_table(spark, sf001, "coin_months"))
    stream_jobs = SnapshotStreamJobs(store)
    handler = stream_jobs.ingest_handler(refresh_months=True)
    for chunk in (files[:3], files[3:]):
        for name in chunk:
            shutil.copy(f"{scratch}/all/{name}", f"{incoming}/{name}")
        run_until_caught_up(snapshot_stream(spark, incoming, files_per_batch=1), handler,
                            f"{scratch}/checkpoint")

    batch = CoinStore(spark, f"{scratch}/batch")
    batch.load_daily(read_table(spark, sf001, "coin_daily"))
    batch.load_months(read_table(spark, sf001, "coin_months"))
    jobs.upsert_batch(batch, read_table(spark, sf001, "coin_snapshots"))

    cols = ["coin", "date", "price", "json"]
    assert sorted(map(tuple, store.daily.read().select(*cols).collect())) == \
        sorted(map(tuple, batch.daily.read().select(*cols).collect()))
    mcols = ["coin", "year", "month", "min_price", "max_price"]
    assert sorted(map(tuple, store.months.read().select(*mcols).collect())) == \
        sorted(map(tuple, batch.months.read().select(*mcols).collect()))

    archived = stream_jobs.archived()
    assert archived.count() == archived.select("fetch_id").distinct().count()
    quarantined = stream_jobs.quarantined()
    assert quarantined.count() == quarantined.select("fetch_id").distinct().count()
    accepted = (read_table(spark, sf001, "coin_snapshots").where(F.col("status") == 200)
                .select("fetch_id").distinct().count())
    rejected = quarantined.where("status = 200 AND reason IN ('bad_date', 'bad_json')").count()
    assert archived.count() + rejected == accepted


def test_a_correction_withdraws_an_alert(spark):
    """Made-up prices: day 2 jumps, then day 1 is corrected to the same level; day 3 falls from it."""
    alerts = PriceAlerts(CoinStore(spark, tempfile.mkdtemp(prefix="alerts-", dir=shared_dir(spark))))
    handle = alerts.handler()

    def batch(number, *prices):
        handle(snapshot_frame(spark, [(number * 10 + i, 1, "a", f"2024-01-0{day}", ts(number), 200, payload("a", p))
                                      for i, (day, p) in enumerate(prices)]), number)
        return sorted((r.date.day, r.previous_price, r.price) for r in alerts.current().collect())

    assert batch(0, (2, 20.0)) == []
    assert batch(1, (1, 10.0)) == [(2, 10.0, 20.0)]
    assert batch(1, (1, 10.0)) == [(2, 10.0, 20.0)]  # replayed
    assert batch(2, (3, 10.0)) == [(2, 10.0, 20.0), (3, 20.0, 10.0)]
    assert batch(3, (1, 19.5)) == [(3, 20.0, 10.0)]
