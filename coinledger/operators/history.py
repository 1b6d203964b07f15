"""How stored history came about and what it lacks: price versions, the outcome of
every planned fetch, and the date ranges still to be fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinledger.plans.requests import REQUEST_PLAN_SQL, request_plan
from coinledger.sources.snapshots import (ACCEPTED_OUTCOMES, CLASSIFIED_SNAPSHOTS_SQL,
                                          classify_attempts, priced)

BACKFILL_PLAN_SQL = """
WITH run AS (SELECT max(date) AS as_of FROM coin_daily),
spans AS (
  SELECT c.coin, coalesce(c.listed_on, (SELECT min(date) FROM coin_daily d WHERE d.coin = c.coin)) AS start,
         run.as_of
  FROM coin_catalog c, run WHERE c.tracked),
days AS (
  SELECT coin, CAST(unnest(generate_series(start, as_of, INTERVAL 1 DAY)) AS DATE) AS date
  FROM spans WHERE start <= as_of),
missing AS (
  SELECT coin, date, date - CAST(row_number() OVER (PARTITION BY coin ORDER BY date) AS INTEGER) AS island
  FROM days WHERE NOT EXISTS (SELECT 1 FROM coin_daily d WHERE d.coin = days.coin AND d.date = days.date))
SELECT coin, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS n_days
FROM missing GROUP BY coin, island
"""

PRICE_VERSIONS_SQL = CLASSIFIED_SNAPSHOTS_SQL + """,
steps AS (
  SELECT coin, date, usd, fetched_at, fetch_id,
         lag(usd) OVER (PARTITION BY coin, date ORDER BY fetched_at, fetch_id) AS before
  FROM classified WHERE outcome = 'ok')
SELECT coin, date, row_number() OVER w AS version, usd AS price, fetched_at AS valid_from,
       lead(fetched_at) OVER w AS valid_to
FROM steps WHERE before IS DISTINCT FROM usd
WINDOW w AS (PARTITION BY coin, date ORDER BY fetched_at, fetch_id)
"""

FETCH_WINDOW_REPORT_SQL = CLASSIFIED_SNAPSHOTS_SQL + f""",
plan AS ({REQUEST_PLAN_SQL}),
rounds AS (
  SELECT request_id, date, status, outcome IN ('ok', 'no_market_data', 'no_usd_price') AS accepted,
         row_number() OVER (PARTITION BY request_id, date ORDER BY fetched_at, fetch_id) AS round
  FROM classified WHERE request_id IS NOT NULL AND date IS NOT NULL)
SELECT p.request_id, p.date, any_value(p.coin) AS coin, count(r.round) AS n_attempts,
       min(r.round) FILTER (r.accepted) AS first_accepted_round,
       CAST(arg_max_null(r.status, r.round) AS INTEGER) AS final_status
FROM plan p LEFT JOIN rounds r ON r.request_id = p.request_id AND r.date = p.date
GROUP BY p.request_id, p.date
"""


def backfill_plan(catalog: DataFrame, daily: DataFrame, as_of) -> DataFrame:
    """Date ranges that tracked coins lack between their listing and ``as_of``.

    A coin without a listing date is expected from its first stored day on.
    Gaps lie between neighbouring stored days; the day before the listing and
    the day after ``as_of`` stand in as neighbours at the ends, so no calendar
    is built.
    """
    day = F.lit(as_of).cast("date")
    tracked = (catalog.where(F.col("tracked") & (F.col("listed_on").isNull() | (F.col("listed_on") <= day)))
               .select("coin", "listed_on"))
    ends = tracked.select("coin", F.explode(F.array_compact(F.array(
        F.date_sub("listed_on", 1), F.date_add(day, 1)))).alias("date"))
    stored = (daily.where(F.col("date") <= day).select("coin", "date").join(tracked, "coin")
              .where(F.col("listed_on").isNull() | (F.col("date") >= F.col("listed_on")))
              .select("coin", "date"))
    following = F.lead("date").over(Window.partitionBy("coin").orderBy("date"))
    return (stored.unionByName(ends).withColumn("_next", following)
            .where(F.datediff("_next", "date") > 1)
            .select("coin", F.date_add("date", 1).alias("start_date"), F.date_sub("_next", 1).alias("end_date"),
                    (F.datediff("_next", "date") - 1).alias("n_days")))


def price_versions(snapshots: DataFrame) -> DataFrame:
    """Every price that a coin and day had, with the time span in which it was current.

    A refetch that confirms the price starts no version; a price that comes back
    after another one does.  Copies, neighbours and numbers all use one shuffle.
    """
    rows = (priced(classify_attempts(snapshots))
            .select("coin", "date", "fetch_id", "fetched_at", "price")
            .repartition("coin", "date").distinct())
    in_order = Window.partitionBy("coin", "date").orderBy("fetched_at", "fetch_id")
    return (rows.withColumn("_before", F.lag("price").over(in_order))
            .where(~F.col("price").eqNullSafe(F.col("_before")))
            .select("coin", "date", F.row_number().over(in_order).cast("long").alias("version"), "price",
                    F.col("fetched_at").alias("valid_from"),
                    F.lead("fetched_at").over(in_order).alias("valid_to")))


def fetch_window_report(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per planned day of every run: its attempts, the first accepted round and the last status."""
    attempts = (classify_attempts(snapshots.where(F.col("request_id").isNotNull()))
                .where(F.col("date").isNotNull())
                .select("request_id", "date", "fetch_id", "fetched_at", "status",
                        F.col("outcome").isin(*ACCEPTED_OUTCOMES).alias("accepted"))
                .repartition("request_id", "date").distinct())
    in_order = Window.partitionBy("request_id", "date").orderBy("fetched_at", "fetch_id")
    per_day = (attempts.withColumn("round", F.row_number().over(in_order).cast("long"))
               .groupBy("request_id", "date")
               .agg(F.count(F.lit(1)).alias("n_attempts"),
                    F.min(F.when(F.col("accepted"), F.col("round"))).alias("first_accepted_round"),
                    F.max_by("status", "round").alias("final_status")))
    return (request_plan(requests).join(per_day, ["request_id", "date"], "left")
            .select("request_id", "date", "coin",
                    F.coalesce("n_attempts", F.lit(0)).cast("long").alias("n_attempts"),
                    "first_accepted_round", "final_status"))
