"""Fetch snapshots from a shell and load them::

    python -m coinledger solvarin --start 2026-11-01 --end 2026-11-30 --workers 3 --load \\
        --store s3a://bucket/coinledger --service https://prices.example/api/v3

Without ``--load`` the answers are only archived.  Days that never arrived are
printed, and the exit code is 1 if there are any.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinledger import jobs
from coinledger.functions.dates import api_date
from coinledger.schemas import REQUESTS
from coinledger.session import build_session
from coinledger.sources.fetch import http_transport, service_fetcher
from coinledger.sources.store import CoinStore


def parse_arguments(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser("coinledger", description="Fetch the daily snapshots of one coin.")
    parser.add_argument("coin")
    parser.add_argument("--date", help="a single day, year-month-day; wins over a range")
    parser.add_argument("--start", help="first day of a range")
    parser.add_argument("--end", help="last day of a range")
    parser.add_argument("--workers", type=int, default=3, help="calls under way at once")
    parser.add_argument("--load", action="store_true", help="load the daily and monthly tables, too")
    parser.add_argument("--store", required=True, help="folder of the stored tables")
    parser.add_argument("--service", required=True, help="address of the price service")
    parser.add_argument("--pause", type=float, default=0.0, help="seconds before each call")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    if not args.date and not (args.start and args.end):
        parser.error("give --date, or --start and --end")
    if args.workers < 1:
        parser.error("--workers must be at least 1")
    return args


def fetch(store: CoinStore, args: argparse.Namespace,
          fetcher: Callable[[DataFrame, int], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Run the fetch that the arguments ask for; returns the daily table and the days that never arrived."""
    request = (uuid.uuid4().int >> 65, dt.datetime.now(dt.UTC), "manual", args.coin, args.date, args.start, args.end,
               args.workers, args.load)
    requests = store.spark.createDataFrame([request], REQUESTS)
    return jobs.fetch_and_load(store, requests, fetcher, f"{store.root}/fetches/{request[0]}")


def main(argv: list[str]) -> int:
    args = parse_arguments(argv)
    spark = build_session(args.master)

    def address(pending: DataFrame, round_no: int) -> DataFrame:
        return pending.withColumn("url", F.concat(F.lit(f"{args.service}/coins/"), "coin", F.lit("/history?date="),
                                                  api_date("date")))

    _, failed = fetch(CoinStore(spark, args.store), args, service_fetcher(http_transport(), address, args.pause))
    missing = [f"{row.date:%Y-%m-%d}" for row in failed.orderBy("date").toLocalIterator()]
    print("every day arrived" if not missing else f"never arrived: {', '.join(missing)}")
    spark.stop()
    return int(bool(missing))


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
