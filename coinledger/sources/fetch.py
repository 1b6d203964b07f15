"""Fetching snapshots from the price service, and replaying recorded fetches.

Fetching is a side effect, so a fetch runs once and its attempts are written
before anything reads them.  The plan is split into ``workers`` partitions;
each partition sends its requests one after another with a pause before
each, so the request rate is bounded by ``workers / pause_seconds`` whatever
the size of the cluster.  Retryable answers (rate limiting, server errors,
timeouts) are retried a bounded number of times, and every attempt comes back
as a row shaped like ``coin_snapshots``: failures are data, not exceptions.

The transport is injected: a picklable callable ``transport(url) -> (status,
body)`` that raises on a timeout or connection error.  :func:`http_transport`
is the real one; credentials are added by the transport when sending and never
appear in a column.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinledger.functions.dates import iso_date
from coinledger.sources.store import CODEC, complete_folders

ATTEMPT_SCHEMA = ("fetch_id BIGINT, request_id BIGINT, coin STRING, day STRING, "
                  "fetched_at TIMESTAMP, status INT, body STRING, error STRING")

RETRY_STATUSES = (429, 500, 502, 503, 504)
ROWS_PER_BATCH = 500  # answers that a task holds before it passes them on

Transport = Callable[[str], tuple[int, str]]


def http_transport(timeout_seconds: float = 30.0, headers: dict | None = None) -> Transport:
    """A transport doing an HTTP GET with a timeout; ``headers`` may carry an API key."""
    extra = dict(headers or {})

    def send(url: str) -> tuple[int, str]:
        import urllib.error
        import urllib.request
        request = urllib.request.Request(url, headers=extra)
        try:
            with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
                return response.status, response.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")

    return send


def attempt_id(request_id: int, coin: str, day: str, attempt: int) -> int:
    """A stable 64-bit id of an attempt, so a re-run task reproduces its ids."""
    key = f"{request_id}|{coin}|{day}|{attempt}".encode()
    return int.from_bytes(blake2b(key, digest_size=8).digest(), signed=True)


def fetch_history(plan: DataFrame, transport: Transport, workers: int = 3,
                  pause_seconds: float = 0.0, max_attempts: int = 3,
                  retry_statuses=RETRY_STATUSES, first_attempt: int = 1) -> DataFrame:
    """Send one request per planned (request_id, coin, date, url), paced, with bounded retries.

    At most ``workers`` requests are under way at once.  If the plan has a column
    ``workers``, that limit holds for each run by itself instead.  Attempts are
    numbered from ``first_attempt``, so that a later round gets ids of its own.
    Returns one row per attempt (``ATTEMPT_SCHEMA``).  The result is lazy:
    write it once (see :func:`fetch_in_slices`) before using it twice.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for req in batch.itertuples(index=False):
                if len(out) >= ROWS_PER_BATCH:
                    yield pd.DataFrame(out, columns=names)
                    out = []
                for attempt in range(first_attempt, first_attempt + max_attempts):
                    time.sleep(pause_seconds)
                    status, body, error = None, None, None
                    try:
                        status, body = transport(req.url)
                    except Exception as exc:
                        error = f"{type(exc).__name__}: {exc}"
                    out.append({
                        "fetch_id": attempt_id(req.request_id, req.coin, req.iso_date, attempt),
                        "request_id": req.request_id, "coin": req.coin, "day": req.iso_date,
                        "fetched_at": pd.Timestamp.now(tz="UTC"),
                        "status": status, "body": body, "error": error})
                    if status is not None and status not in retry_statuses:
                        break
            yield pd.DataFrame(out, columns=names)

    names = [c.split(" ")[0] for c in ATTEMPT_SCHEMA.split(", ")]
    requests = plan.select("request_id", "coin", "url", iso_date("date").alias("iso_date"))
    if "workers" not in plan.columns:
        return requests.repartition(workers).mapInPandas(run, ATTEMPT_SCHEMA)
    # A lane is worked off by one task, so a run with three lanes has three requests under way.
    lane = F.pmod(F.xxhash64("coin", "date"), F.greatest("workers", F.lit(1)))
    tasks = int(plan.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (plan.select("request_id", "coin", "url", iso_date("date").alias("iso_date"), lane.alias("_lane"))
            .repartition(tasks, "request_id", "_lane").mapInPandas(run, ATTEMPT_SCHEMA))


def service_fetcher(transport: Transport, address: Callable[[DataFrame, int], DataFrame],
                    pause_seconds: float = 0.0) -> Callable[[DataFrame, int], DataFrame]:
    """A fetcher that calls the price service once per pending day and round.

    ``address(pending, round_no)`` returns the pending days with their ``url``.
    """
    def fetch(pending: DataFrame, round_no: int) -> DataFrame:
        return fetch_history(address(pending, round_no), transport, pause_seconds=pause_seconds,
                             max_attempts=1, first_attempt=round_no)

    return fetch


def fetch_in_slices(plan: DataFrame, transport: Transport, path: str, workers: int = 3,
                    calls_per_task: int = 100, **settings) -> DataFrame:
    """Fetch a plan slice by slice, writing each slice's attempts under ``path`` before the next.

    A slice gives each of the ``workers`` tasks about ``calls_per_task`` planned
    days.  A lost executor repeats at most its part of one slice, and a job
    started again with the same plan and ``path`` goes on after the last slice
    written.  ``settings`` are those of :func:`fetch_history`.  Returns all
    attempts read back.
    """
    spark = plan.sparkSession
    slices = max(1, -(-plan.count() // (workers * calls_per_task)))
    number = F.pmod(F.xxhash64("request_id", "coin", "date"), F.lit(slices))
    for k in range(slices):
        name = f"{path}/slice-{k}-of-{slices}"
        if not complete_folders(spark, f"{name}-*"):
            fetch_history(plan.where(number == k), transport, workers, **settings) \
                .write.option("compression", CODEC).parquet(f"{name}-{uuid.uuid4().hex[:8]}")
    return spark.read.schema(ATTEMPT_SCHEMA).parquet(*complete_folders(spark, f"{path}/slice-*-of-{slices}-*"))


def replay_fetcher(recorded: DataFrame, stage_path: str | None = None
                   ) -> Callable[[DataFrame, int], DataFrame]:
    """A fetcher that answers round ``k`` with the k-th recorded attempt of each request and day.

    ``recorded`` has the ``coin_snapshots`` columns.  Requests without a k-th
    recorded attempt get no answer that round.  All of it is a Spark join, so
    replaying a fetch log of any size stays distributed.  With ``stage_path``
    the ranked log is written once, partitioned by round, so each round reads
    only its own answers.
    """
    from coinledger.functions.dates import parse_date_text
    ranked = (recorded.dropDuplicates(["fetch_id"])
              .withColumn("date", parse_date_text("day"))
              .where(F.col("request_id").isNotNull() & F.col("date").isNotNull())
              .withColumn("_round", F.row_number().over(
                  Window.partitionBy("request_id", "date").orderBy("fetched_at", "fetch_id"))))
    if stage_path is not None:
        ranked.write.mode("overwrite").partitionBy("_round").parquet(stage_path)
        ranked = recorded.sparkSession.read.parquet(stage_path)

    def fetch(pending: DataFrame, round_no: int) -> DataFrame:
        answers = ranked.where(F.col("_round") == round_no).drop("_round")
        keys = pending.select(F.col("request_id").alias("_rid"), F.col("date").alias("_date"))
        joined = answers.join(keys, (F.col("request_id") == F.col("_rid"))
                              & (F.col("date") == F.col("_date")), "left_semi")
        return joined.drop("date").withColumn("error", F.lit(None).cast("string"))

    return fetch
