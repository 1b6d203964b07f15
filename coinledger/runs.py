"""Jobs over a folder of stored tables.

Each function takes a session and a folder holding the tables
(``coin_snapshots``, ``fetch_requests``, ``coin_catalog``, ``coin_daily``,
``coin_months``, one Parquet file or directory each) and returns the job's
result as a DataFrame.  Jobs that write (upserts, archive, quarantine,
streams) never modify the folder: they open a store over its tables under a
fresh run folder inside the session's shared folder (``spark.checkpoint.dir``),
write the months they change into that run folder, and return the resulting
tables read back.

Parameters that a scheduler would pass (a run date, coins to look up) default
to values read from the tables themselves, so every job runs over whole
tables of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinledger import jobs
from coinledger.functions.payload import usd_market_cap
from coinledger.operators import (audits, daily as daily_ops, drops, history, market, monthly,
                                  performance, series)
from coinledger.plans import requests as plans
from coinledger.session import new_run_dir
from coinledger.sources import archive
from coinledger.sources.snapshots import classify_attempts
from coinledger.sources.store import CoinStore
from coinledger.sources.tables import read_table, table_scan as scan
from coinledger.streaming.jobs import (PriceAlerts, SnapshotStreamJobs, run_until_caught_up,
                                       snapshot_stream)

SERVICE_BASE = "https://prices.example/api/v3"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# -- parameters read from the tables ------------------------------------------------------
def latest_stored_date(spark: SparkSession, folder: str):
    """The newest date in the daily table: the default run date of table checks."""
    return _t(spark, folder, "coin_daily").agg(F.max("date")).first()[0]


def latest_snapshot_day(spark: SparkSession, folder: str):
    """The newest valid requested day among successful fetches: the default report date."""
    snaps = _t(spark, folder, "coin_snapshots").where(F.col("status") == 200)
    from coinledger.functions.dates import parse_date_text
    return snaps.agg(F.max(parse_date_text("day"))).first()[0]


def newest_stored_key(spark: SparkSession, folder: str):
    """(coin, date) of the newest stored row, smallest coin on ties: the default lookup key."""
    row = (_t(spark, folder, "coin_daily").select("coin", "date")
           .orderBy(F.col("date").desc(), F.col("coin")).first())
    return row["coin"], row["date"]


def _store(spark: SparkSession, folder: str, label: str, with_tables: bool = True) -> CoinStore:
    store = CoinStore(spark, new_run_dir(spark, label))
    if with_tables:
        store.load_daily(_t(spark, folder, "coin_daily"))
        store.load_months(_t(spark, folder, "coin_months"))
    return store


# -- analytics over the daily table ----------------------------------------------------------
def monthly_avg_price(spark, folder):
    return monthly.monthly_avg_price(_t(spark, folder, "coin_daily"))


def monthly_min_max(spark, folder):
    return monthly.monthly_min_max(_t(spark, folder, "coin_daily"))


def monthly_report_sorted(spark, folder):
    return monthly.monthly_report_sorted(_t(spark, folder, "coin_daily"))


def coin_monthly_summary(spark, folder):
    return monthly.coin_monthly_summary(_t(spark, folder, "coin_daily"))


def month_bucket(spark, folder):
    return monthly.month_bucket(_t(spark, folder, "coin_daily"))


def year_month(spark, folder):
    return monthly.year_month(_t(spark, folder, "coin_daily"))


def avg_increase(spark, folder):
    return drops.avg_increase(_t(spark, folder, "coin_daily"))


def max_market_cap(spark, folder):
    return drops.max_market_cap(_t(spark, folder, "coin_daily"))


def increase_after_drop(spark, folder):
    return drops.increase_after_drop(_t(spark, folder, "coin_daily"))


def adjacent_group_join(spark, folder):
    return drops.adjacent_group_join(_t(spark, folder, "coin_daily"))


def previous_price(spark, folder):
    return drops.previous_price(_t(spark, folder, "coin_daily"))


def drop_flag(spark, folder):
    return drops.drop_flag(_t(spark, folder, "coin_daily"))


def drop_group(spark, folder):
    return drops.drop_group(_t(spark, folder, "coin_daily"))


def latest_prices(spark, folder):
    return series.latest_prices(_t(spark, folder, "coin_daily"), 30)


def avg_price_difference(spark, folder):
    return series.avg_price_difference(_t(spark, folder, "coin_daily"), 30)


def drop_null_differences(spark, folder):
    return series.drop_null_differences(_t(spark, folder, "coin_daily"), 30)


def price_difference(spark, folder):
    return series.price_difference(_t(spark, folder, "coin_daily"))


def drop_streaks(spark, folder):
    return series.drop_streaks(_t(spark, folder, "coin_daily"))


def rebound_after_streak(spark, folder):
    return series.rebound_after_streak(_t(spark, folder, "coin_daily"), 3)


def coin_coverage(spark, folder):
    return audits.coin_coverage(_t(spark, folder, "coin_daily"))


def missing_days_report(spark, folder):
    return audits.missing_days_report(_t(spark, folder, "coin_daily"))


def daily_key_audit(spark, folder):
    return audits.daily_key_audit(_t(spark, folder, "coin_daily"))


def monthly_table_audit(spark, folder):
    return audits.monthly_table_audit(_t(spark, folder, "coin_daily"),
                                      _t(spark, folder, "coin_months"))


def payload_currency_drift(spark, folder):
    return audits.payload_currency_drift(_t(spark, folder, "coin_daily"))


def approx_coins_loaded_per_day(spark, folder):
    return audits.approx_coins_loaded_per_day(_t(spark, folder, "coin_daily"))


def usd_market_cap_of_rows(spark, folder):
    d = _t(spark, folder, "coin_daily")
    return d.select("coin", "date", usd_market_cap("json").alias("market_cap_usd"))


def table_scan(spark, folder):
    return scan(_t(spark, folder, "coin_daily"))


def coin_prices(spark, folder):
    """Series of the catalog's tracked coins (a semi-join, so the coin list never leaves Spark)."""
    d = _t(spark, folder, "coin_daily")
    tracked = _t(spark, folder, "coin_catalog").where(F.col("tracked")).select("coin")
    return d.join(tracked, "coin", "left_semi").select("coin", "date", "price")


def filter_coin_month(spark, folder):
    coin, day = newest_stored_key(spark, folder)
    return daily_ops.filter_coin_month(_t(spark, folder, "coin_daily"), coin, day.year, day.month)


def filter_coin_date(spark, folder):
    coin, day = newest_stored_key(spark, folder)
    return daily_ops.filter_coin_date(_t(spark, folder, "coin_daily"), coin, day)


def data_readiness(spark, folder):
    return audits.data_readiness(_t(spark, folder, "coin_catalog"), _t(spark, folder, "coin_daily"),
                                 latest_stored_date(spark, folder))


def tracked_coin_lag(spark, folder):
    return audits.tracked_coin_lag(_t(spark, folder, "coin_catalog"),
                                   _t(spark, folder, "coin_daily"),
                                   latest_stored_date(spark, folder))


def market_ranking(spark, folder):
    return market.market_ranking(_t(spark, folder, "coin_daily"))


def currency_prices(spark, folder):
    return market.currency_prices(_t(spark, folder, "coin_daily"))


def benchmark_correlation(spark, folder):
    return market.benchmark_correlation(_t(spark, folder, "coin_daily"))


def market_index(spark, folder):
    return performance.market_index(_t(spark, folder, "coin_daily"))


def performance_report(spark, folder):
    return performance.performance_report(_t(spark, folder, "coin_daily"))


def refetch_value(spark, folder):
    return performance.refetch_value(_t(spark, folder, "coin_snapshots"))


def recover_usd_prices(spark, folder):
    return performance.recover_usd_prices(_t(spark, folder, "coin_snapshots"), _t(spark, folder, "coin_daily"))


def backfill_plan(spark, folder):
    return history.backfill_plan(_t(spark, folder, "coin_catalog"), _t(spark, folder, "coin_daily"),
                                 latest_stored_date(spark, folder))


# -- snapshots ---------------------------------------------------------------------------
def daily_rows(spark, folder):
    return daily_ops.daily_rows(_t(spark, folder, "coin_snapshots"))


def drop_missing_price(spark, folder):
    return daily_ops.drop_missing_price(_t(spark, folder, "coin_snapshots"))


def usd_price(spark, folder):
    return daily_ops.usd_prices(_t(spark, folder, "coin_snapshots"))


def newest_revision(spark, folder):
    return audits.newest_revision(_t(spark, folder, "coin_snapshots"))


def price_corrections(spark, folder):
    return audits.price_corrections(_t(spark, folder, "coin_snapshots"),
                                    _t(spark, folder, "coin_daily"))


def price_versions(spark, folder):
    return history.price_versions(_t(spark, folder, "coin_snapshots"))


def fetch_window_report(spark, folder):
    return history.fetch_window_report(_t(spark, folder, "fetch_requests"),
                                       _t(spark, folder, "coin_snapshots"))


def fetch_failure_summary(spark, folder):
    return audits.fetch_failure_summary(_t(spark, folder, "coin_snapshots"))


def snapshot_validation(spark, folder):
    """Every attempt's outcome; attempts other than ``ok`` are written to a quarantine table."""
    classified = classify_attempts(_t(spark, folder, "coin_snapshots"), parse_all_bodies=True)
    root = new_run_dir(spark, "snapshot-validation")
    columns = ["fetch_id", "coin", "day", "date", "status", "outcome", "id_mismatch"]
    classified.select(columns).dropDuplicates(["fetch_id"]).write.parquet(f"{root}/validation")
    checked = spark.read.parquet(f"{root}/validation")
    checked.where("outcome <> 'ok'").select("fetch_id", "coin", "day", "status", F.col("outcome").alias("reason")) \
        .write.parquet(f"{root}/quarantine")
    return checked.drop("day")


def quarantine_failures(spark, folder):
    """Rejected attempts with their reason, as kept in the quarantine; accepted ones are loaded."""
    store = _store(spark, folder, "quarantine", with_tables=False)
    jobs.upsert_batch(store, _t(spark, folder, "coin_snapshots"), fold=False)
    return store.read_quarantine()


def raw_archive_scan(spark, folder):
    return archive.scan_snapshot_files(_t(spark, folder, "coin_snapshots"))


def raw_archive_write(spark, folder):
    store = _store(spark, folder, "archive", with_tables=False)
    store.add_attempts(classify_attempts(_t(spark, folder, "coin_snapshots")), loading=False)
    return store.archived().select("coin", "date", "file_name", "fetch_id", "body")


# -- request planning --------------------------------------------------------------------
def parse_request_dates(spark, folder):
    return plans.parse_request_dates(_t(spark, folder, "fetch_requests"))


def trailing_days(spark, folder):
    return plans.trailing_days(_t(spark, folder, "fetch_requests"))


def typed_snapshots(spark, folder):
    return daily_ops.typed_snapshots(_t(spark, folder, "coin_daily"))


def validate_run_arguments(spark, folder):
    return plans.validate_run_arguments(_t(spark, folder, "fetch_requests"))


def date_range_expand(spark, folder):
    return plans.date_range_expand(_t(spark, folder, "fetch_requests"))


def request_plan(spark, folder):
    return plans.request_plan(_t(spark, folder, "fetch_requests"))


def format_request_dates(spark, folder):
    return plans.format_request_dates(_t(spark, folder, "fetch_requests"))


def request_urls(spark, folder):
    return plans.request_urls(_t(spark, folder, "fetch_requests"), SERVICE_BASE)


def day_arithmetic(spark, folder):
    return plans.day_arithmetic(_t(spark, folder, "fetch_requests"))


def run_date(spark, folder):
    return plans.run_date(_t(spark, folder, "fetch_requests"))


def unfetched_requests(spark, folder):
    return audits.unfetched_requests(_t(spark, folder, "fetch_requests"),
                                     _t(spark, folder, "coin_snapshots"))


# -- jobs that write -----------------------------------------------------------------------
def upsert_daily(spark, folder):
    store = _store(spark, folder, "upsert-daily")
    jobs.upsert_batch(store, _t(spark, folder, "coin_snapshots"))
    return store.daily.read().select("coin", "date", "price", "json")


def upsert_monthly(spark, folder):
    store = _store(spark, folder, "upsert-monthly")
    jobs.upsert_batch(store, _t(spark, folder, "coin_snapshots"), fold=False)
    return store.months.read().select("coin", "year", "month", "min_price", "max_price")


def ingest(spark, folder):
    store = _store(spark, folder, "ingest")
    return jobs.ingest(store, _t(spark, folder, "coin_snapshots"),
                       _t(spark, folder, "fetch_requests"))


def daily_report(spark, folder):
    store = _store(spark, folder, "daily-report")
    as_of = latest_snapshot_day(spark, folder)
    report, not_ready = jobs.daily_report(store, _t(spark, folder, "coin_snapshots"),
                                          _t(spark, folder, "coin_catalog"), as_of)
    not_ready.write.mode("overwrite").parquet(f"{store.root}/not_ready")
    return report


def daily_archive_run(spark, folder):
    store = _store(spark, folder, "daily-archive", with_tables=False)
    return jobs.daily_archive_run(store, _t(spark, folder, "coin_snapshots"),
                                  latest_snapshot_day(spark, folder))


def rebuild_from_archive(spark, folder):
    store = _store(spark, folder, "rebuild")
    return jobs.rebuild_months(store, _t(spark, folder, "coin_snapshots"))


# -- streams -------------------------------------------------------------------------------
def _snapshot_source(spark, folder):
    """Stream the snapshot table, whether it is one Parquet file or a folder of files."""
    path = f"{folder.rstrip('/')}/coin_snapshots.parquet"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return snapshot_stream(spark, path)
    return snapshot_stream(spark, folder, glob="coin_snapshots.parquet")


def _stream(spark, folder, label, with_tables, **handler_args):
    store = _store(spark, folder, label, with_tables=with_tables)
    stream_jobs = SnapshotStreamJobs(store)
    source = _snapshot_source(spark, folder)
    run_until_caught_up(source, stream_jobs.ingest_handler(**handler_args),
                        f"{store.root}/_checkpoint")
    return store, stream_jobs


def stream_ingest(spark, folder):
    store, _ = _stream(spark, folder, "stream-ingest", False)
    return store.daily.read().select("coin", "date", "price", "json")


def stream_upsert(spark, folder):
    store, _ = _stream(spark, folder, "stream-upsert", True, refresh_months=True)
    return store.daily.read().select("coin", "date", "price", "json")


def stream_monthly_refresh(spark, folder):
    store, _ = _stream(spark, folder, "stream-months", True, refresh_months=True)
    return store.months.read().select("coin", "year", "month", "min_price", "max_price")


def stream_quarantine(spark, folder):
    _, sj = _stream(spark, folder, "stream-quarantine", False, upsert=False)
    return sj.quarantined()


def stream_archive(spark, folder):
    _, sj = _stream(spark, folder, "stream-archive", False, upsert=False)
    return sj.archived()


def stream_readiness(spark, folder):
    as_of = latest_snapshot_day(spark, folder)
    store, sj = _stream(spark, folder, "stream-readiness", False, upsert=False)
    return sj.readiness(_t(spark, folder, "coin_catalog"), _t(spark, folder, "coin_daily"), as_of)


def stream_price_alerts(spark, folder):
    store = _store(spark, folder, "stream-alerts")
    alerts = PriceAlerts(store)
    run_until_caught_up(_snapshot_source(spark, folder), alerts.handler(), f"{store.root}/_checkpoint")
    return alerts.current()


def backfill_until_complete(spark, folder):
    """Backfill every planned day by replaying the recorded fetch attempts round by round."""
    from coinledger.sources.fetch import replay_fetcher
    store = _store(spark, folder, "backfill")
    fetcher = replay_fetcher(_t(spark, folder, "coin_snapshots"), f"{store.root}/recorded")
    return jobs.backfill_until_complete(store, _t(spark, folder, "fetch_requests"), fetcher,
                                        f"{store.root}/backfill")
