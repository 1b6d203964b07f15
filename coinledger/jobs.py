"""End-to-end jobs over a :class:`~coinledger.sources.store.CoinStore`.

``ingest``           load a batch of fetched snapshots: archive, quarantine, upsert both tables
``daily_report``     refresh the trailing 31 days, check readiness, report the latest series
``daily_archive_run``the scheduled single-day fetch that only archives
``fetch_and_load``   plan each run's days, fetch them, archive the answers and load the tables
``backfill_until_complete`` fetch days that are not stored yet until they arrive
``rebuild_months``   restore chosen months of both tables by replaying the snapshot archive

Each step writes its result before the next reads it, so Spark never
re-evaluates a fetch or a parse, and every step can be rerun after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinledger.operators.series import series_differences
from coinledger.plans.requests import request_plan
from coinledger.sources.snapshots import ACCEPTED_OUTCOMES as ACCEPTED
from coinledger.sources.snapshots import CLASSIFIED_SNAPSHOTS_SQL as _C
from coinledger.sources.snapshots import accepted, classify_attempts
from coinledger.sources.store import CODEC, CoinStore, month_filter, months_of, with_month_parts


def ingest(store: CoinStore, snapshots: DataFrame, requests: DataFrame,
           batch_name: str | None = None) -> DataFrame:
    """Archive, quarantine and (for runs with ``load_db``) upsert a batch of snapshots.

    One pass parses each body and writes it to the store's log, of which the
    archive and the quarantine are views; folding then writes the daily table.
    A repeated ``batch_name`` replaces that batch, by default each call has a new
    one.  Attempts that are classified already are taken as they are.  Returns the
    resulting daily table (coin, date, price, json).
    """
    classified = snapshots if "outcome" in snapshots.columns else classify_attempts(snapshots)
    store.add_attempts(classified, batch_name, requests.where(F.col("load_db")))
    store.fold()
    return store.daily.read().select("coin", "date", "price", "json")


def upsert_batch(store: CoinStore, snapshots: DataFrame, fold: bool = True) -> None:
    """Upsert every priced snapshot of a batch and refresh the months it touches.

    Without ``fold`` the batch stays a small change beside the stored months, so
    its cost does not depend on their size.
    """
    store.add_attempts(classify_attempts(snapshots))
    if fold:
        store.fold()


def daily_archive_run(store: CoinStore, snapshots: DataFrame, as_of) -> DataFrame:
    """Archive each coin's newest accepted snapshot for ``as_of``; tables stay untouched.

    Rejected attempts of that day go to the quarantine.  Returns the archived
    rows: coin, date, file_name, fetch_id, body.
    """
    of_day = classify_attempts(snapshots).where(F.col("date") == F.lit(as_of).cast("date"))
    store.add_attempts(of_day, f"archive-{as_of}", loading=False)
    rows = store.archived(as_of)
    store.write_day_files(rows, str(as_of))
    return rows.select("coin", "date", "file_name", "fetch_id", "body")


def daily_report(store: CoinStore, snapshots: DataFrame, catalog: DataFrame, as_of,
                 n: int = 30) -> tuple[DataFrame, DataFrame]:
    """Refresh the 31 days ending on ``as_of``, then report ready coins' latest series.

    Returns ``(report, not_ready)``: the report has one row per ready coin and
    series date (coin, date, price, average_difference); ``not_ready`` lists
    tracked coins without a row on ``as_of``.
    """
    day = F.lit(as_of).cast("date")
    window = snapshots.where(F.col("status") == 200)
    store.add_attempts(classify_attempts(window).where(
        (F.col("date") >= F.date_sub(day, 30)) & (F.col("date") <= day)))

    daily = store.daily.read(payload=False)
    tracked = catalog.where(F.col("tracked")).select("coin")
    present = daily.where(F.col("date") == day).select("coin").distinct()
    ready = tracked.join(present, "coin", "left_semi")
    not_ready = tracked.join(present, "coin", "left_anti")
    series = series_differences(daily.join(ready, "coin", "left_semi"), n, as_of)
    averages = series.groupBy("coin").agg(F.avg("difference").alias("average_difference"))
    report = series.join(averages, "coin").select("coin", "date", "price", "average_difference")
    return report, not_ready


def rebuild_months(store: CoinStore, snapshots: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """Replay the snapshots into chosen months of both stored tables; safe to rerun.

    ``chosen`` holds (year, month); by default every month with a priced
    snapshot.  The extremes of every coin in those months are computed anew.
    Returns the whole monthly table afterwards.
    """
    replayed = classify_attempts(snapshots)
    if chosen is not None:
        replayed = with_month_parts(replayed).where(month_filter(months_of(chosen)))
    store.add_attempts(replayed, refresh_months=False)
    changes = store.daily.changes()
    touched = chosen if chosen is not None else changes.select("year", "month").distinct()
    store.refresh_months(touched, all_coins=True)
    store.fold()
    return store.months.read().select("coin", "year", "month", "min_price", "max_price")


# -- SQL statements of the job results (used by the checks) --------------------------------

# The stored daily table after upserting every priced snapshot (newest per key).
UPSERT_DAILY_SQL = _C + """
SELECT d.coin, d.date, d.price, d.json FROM coin_daily d
WHERE NOT EXISTS (SELECT 1 FROM priced_newest n WHERE n.coin = d.coin AND n.date = d.date)
UNION ALL
SELECT coin, date, usd, body FROM priced_newest
"""

_MERGED_DAILY = _C + """,
merged AS (
  SELECT d.coin, d.date, d.price FROM coin_daily d
  WHERE NOT EXISTS (SELECT 1 FROM priced_newest n WHERE n.coin = d.coin AND n.date = d.date)
  UNION ALL SELECT coin, date, usd FROM priced_newest),
touched AS (SELECT DISTINCT coin, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month
            FROM priced_newest),
recomputed AS (
  SELECT m.coin, CAST(year(m.date) AS INTEGER) AS year, CAST(month(m.date) AS INTEGER) AS month,
         min(m.price) AS min_price, max(m.price) AS max_price
  FROM merged m JOIN touched t ON t.coin = m.coin AND t.year = year(m.date) AND t.month = month(m.date)
  GROUP BY ALL)
"""

# The monthly table after recomputing every month a priced snapshot touches.
UPSERT_MONTHLY_SQL = _MERGED_DAILY + """
SELECT coin, year, month, min_price, max_price FROM coin_months s
WHERE NOT EXISTS (SELECT 1 FROM recomputed r WHERE r.coin = s.coin AND r.year = s.year AND r.month = s.month)
UNION ALL SELECT coin, year, month, min_price, max_price FROM recomputed
"""

# The daily table after an ingest: only snapshots of runs with load_db count.
INGEST_SQL = _C + """,
loading AS (
  SELECT * FROM (
    SELECT c.*, row_number() OVER (PARTITION BY coin, date ORDER BY fetched_at DESC, fetch_id DESC) AS _r
    FROM classified c
    WHERE outcome = 'ok' AND request_id IN (SELECT request_id FROM fetch_requests WHERE load_db))
  WHERE _r = 1)
SELECT d.coin, d.date, d.price, d.json FROM coin_daily d
WHERE NOT EXISTS (SELECT 1 FROM loading n WHERE n.coin = d.coin AND n.date = d.date)
UNION ALL SELECT coin, date, usd, body FROM loading
"""

# The monthly table after replaying every priced snapshot into the months they touch.
REBUILD_FROM_ARCHIVE_SQL = _C + """,
chosen AS (SELECT DISTINCT year(date) AS y, month(date) AS m FROM priced_newest),
merged AS (
  SELECT d.coin, d.date, d.price FROM coin_daily d
  WHERE NOT EXISTS (SELECT 1 FROM priced_newest n WHERE n.coin = d.coin AND n.date = d.date)
  UNION ALL SELECT coin, date, usd FROM priced_newest),
recomputed AS (
  SELECT coin, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         min(price) AS min_price, max(price) AS max_price
  FROM merged WHERE EXISTS (SELECT 1 FROM chosen WHERE y = year(date) AND m = month(date))
  GROUP BY ALL)
SELECT coin, year, month, min_price, max_price FROM coin_months s
WHERE NOT EXISTS (SELECT 1 FROM recomputed r WHERE r.coin = s.coin AND r.year = s.year AND r.month = s.month)
UNION ALL SELECT coin, year, month, min_price, max_price FROM recomputed
"""

_AS_OF = """(SELECT max(CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                        THEN try_strptime(day, '%Y-%m-%d')::DATE END)
            FROM coin_snapshots WHERE status = 200)"""

# Archive run for the newest requested day: newest accepted snapshot per coin.
DAILY_ARCHIVE_RUN_SQL = _C + f"""
SELECT coin, date, coin || '_' || strftime(date, '%Y-%m-%d') || '.json' AS file_name, fetch_id, body
FROM accepted_newest WHERE date = {_AS_OF}
"""

# Report for the newest requested day after refreshing its trailing 31 days.
DAILY_REPORT_SQL = _C + f""",
run AS (SELECT {_AS_OF} AS as_of),
fresh AS (SELECT n.* FROM priced_newest n, run WHERE n.date BETWEEN run.as_of - 30 AND run.as_of),
merged AS (
  SELECT d.coin, d.date, d.price FROM coin_daily d
  WHERE NOT EXISTS (SELECT 1 FROM fresh n WHERE n.coin = d.coin AND n.date = d.date)
  UNION ALL SELECT coin, date, usd FROM fresh),
ready AS (
  SELECT c.coin FROM coin_catalog c, run
  WHERE c.tracked AND EXISTS (SELECT 1 FROM merged m WHERE m.coin = c.coin AND m.date = run.as_of)),
series AS (
  SELECT * FROM (
    SELECT m.coin, m.date, m.price, row_number() OVER (PARTITION BY m.coin ORDER BY m.date DESC) AS rn
    FROM merged m, run WHERE m.date <= run.as_of AND m.coin IN (SELECT coin FROM ready))
  WHERE rn <= 30),
diffs AS (
  SELECT coin, date, price, price - lead(price) OVER (PARTITION BY coin ORDER BY date) AS difference
  FROM series)
SELECT coin, date, price, avg(difference) OVER (PARTITION BY coin) AS average_difference FROM diffs
"""


def fetch_rounds(pending: DataFrame, fetch, run_dir: str, max_rounds: int) -> tuple[DataFrame, DataFrame]:
    """Fetch pending days in rounds until each has an accepted answer or the rounds run out.

    ``fetch(pending, round_no)`` returns attempts shaped like ``coin_snapshots``
    (see :func:`coinledger.sources.fetch.service_fetcher`).  Each round's attempts
    and what is left are written before the next round, so lineage never grows
    and no request is sent twice.  Attempts are classified as they arrive and
    written with the result, so later steps parse no body again.  Returns all
    classified attempts with their ``round``, and the days that never arrived.
    """
    spark = pending.sparkSession
    schema = "fetch_id BIGINT, request_id BIGINT, coin STRING, day STRING, fetched_at TIMESTAMP, " \
             "status INT, body STRING, date DATE, outcome STRING, price DOUBLE, round INT"
    attempts = spark.createDataFrame([], schema)
    for round_no in range(1, max_rounds + 1):
        if pending.isEmpty():
            break
        (classify_attempts(fetch(pending, round_no)).withColumn("round", F.lit(round_no)).select(attempts.columns)
         .write.option("compression", CODEC).parquet(f"{run_dir}/attempts-{round_no}"))
        landed = spark.read.schema(schema).parquet(f"{run_dir}/attempts-{round_no}")
        attempts = attempts.unionByName(landed)
        arrived = accepted(landed).select("request_id", "date").distinct()
        pending.join(arrived, ["request_id", "date"], "left_anti").write.parquet(f"{run_dir}/pending-{round_no}")
        pending = spark.read.parquet(f"{run_dir}/pending-{round_no}")
    return attempts, pending


def fetch_and_load(store: CoinStore, requests: DataFrame, fetch, run_dir: str,
                   max_calls: int = 2) -> tuple[DataFrame, DataFrame]:
    """Plan each run's days, fetch them, archive the answers and load runs with ``load_db``.

    A day whose answer is not accepted is asked for again, up to ``max_calls``
    calls; each run keeps to its own ``workers``.  Returns the daily table
    afterwards and the days that never arrived (request_id, coin, date).
    ``run_dir`` is a new folder for this run.
    """
    plan = request_plan(requests).join(requests.select("request_id", "workers"), "request_id")
    attempts, failed = fetch_rounds(plan, fetch, run_dir, max_calls)
    daily = ingest(store, attempts.drop("round"), requests)
    return daily, failed.select("request_id", "coin", "date")


def backfill_until_complete(store: CoinStore, requests: DataFrame, fetch, run_dir: str,
                            max_rounds: int = 5) -> DataFrame:
    """Fetch planned days that are not stored yet, in rounds, and load runs with ``load_db``.

    Returns one row per planned day: request_id, coin, date, result (``stored``
    before the run, ``arrived`` or ``missing``), arrived_round (null unless it
    arrived) and n_attempts.
    """
    stored = (store.daily.read(payload=False).where(F.col("price").isNotNull())
              .select("coin", "date", F.lit(True).alias("stored")))
    (request_plan(requests).join(requests.select("request_id", "workers"), "request_id")
     .join(stored, ["coin", "date"], "left").write.parquet(f"{run_dir}/plan"))
    plan = requests.sparkSession.read.parquet(f"{run_dir}/plan")
    attempts, _ = fetch_rounds(plan.where("stored IS NULL").drop("stored"), fetch, run_dir, max_rounds)
    ingest(store, attempts.drop("round"), requests)
    per_day = (attempts.groupBy("request_id", "date")
               .agg(F.min(F.when(F.col("outcome").isin(*ACCEPTED), F.col("round"))).alias("arrived_round"),
                    F.count_distinct("fetch_id").alias("n_attempts")))
    result = (F.when(F.col("stored"), "stored").when(F.col("arrived_round").isNotNull(), "arrived")
              .otherwise("missing"))
    return (plan.join(per_day, ["request_id", "date"], "left")
            .select("request_id", "coin", "date", result.alias("result"), "arrived_round",
                    F.coalesce("n_attempts", F.lit(0)).alias("n_attempts")))
