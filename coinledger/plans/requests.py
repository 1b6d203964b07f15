"""Turning job arguments into fetch plans.

Each ``fetch_requests`` row holds one run's arguments: a coin, a single date or
an inclusive start-to-end range, a worker count and whether to load tables.
A single date takes precedence over a range; a reversed range plans nothing.
All of it is column arithmetic plus one ``explode(sequence(...))``, whose
output is exactly the planned days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinledger.functions.dates import api_date, iso_date, parse_date_text, utc_date

# DuckDB reading of a date text under the same rule as parse_date_text.
_DUCK_DATE = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
              "THEN try_strptime({c}, '%Y-%m-%d')::DATE END")


def duck_date(column: str) -> str:
    """DuckDB expression parsing a request date text (used by the SQL checks)."""
    return _DUCK_DATE.format(c=column)


PARSE_REQUEST_DATES_SQL = f"""
SELECT request_id, {duck_date('date')} AS date, {duck_date('start_date')} AS start_date,
       {duck_date('end_date')} AS end_date
FROM fetch_requests
"""

_PLANNED_CTE = f"""
WITH parsed AS (
  SELECT request_id, coin, date AS date_text, {duck_date('date')} AS d,
         {duck_date('start_date')} AS s, {duck_date('end_date')} AS e, start_date, end_date
  FROM fetch_requests),
planned AS (
  SELECT request_id, coin, d AS date FROM parsed
  WHERE coin IS NOT NULL AND date_text IS NOT NULL AND d IS NOT NULL
  UNION ALL
  SELECT request_id, coin, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS date
  FROM parsed
  WHERE coin IS NOT NULL AND date_text IS NULL AND s IS NOT NULL AND e IS NOT NULL AND s <= e)
"""

REQUEST_PLAN_SQL = _PLANNED_CTE + "SELECT request_id, coin, date FROM planned"

FORMAT_REQUEST_DATES_SQL = _PLANNED_CTE + """
SELECT request_id, date, strftime(date, '%d-%m-%Y') AS api_date, strftime(date, '%Y-%m-%d') AS iso_date
FROM planned
"""

REQUEST_URLS_SQL = _PLANNED_CTE + """
SELECT request_id, date, coin,
       'https://prices.example/api/v3/coins/' || coin || '/history?date=' || strftime(date, '%d-%m-%Y') AS url,
       coin || '_' || strftime(date, '%Y-%m-%d') || '.json' AS file_name
FROM planned
"""

DATE_RANGE_EXPAND_SQL = f"""
WITH parsed AS (
  SELECT request_id, date, {duck_date('start_date')} AS s, {duck_date('end_date')} AS e
  FROM fetch_requests)
SELECT request_id, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS date
FROM parsed WHERE date IS NULL AND s IS NOT NULL AND e IS NOT NULL AND s <= e
"""

DAY_ARITHMETIC_SQL = f"""
WITH parsed AS (
  SELECT request_id, {duck_date('start_date')} AS s, {duck_date('end_date')} AS e FROM fetch_requests)
SELECT request_id, CAST(e - s AS INTEGER) AS days_between,
       CAST(greatest(e - s + 1, 0) AS INTEGER) AS n_days, CAST(e - 30 AS DATE) AS trailing_start
FROM parsed WHERE s IS NOT NULL AND e IS NOT NULL
"""

RUN_DATE_SQL = f"""
SELECT request_id, CAST(timezone('UTC', submitted_at) AS DATE) AS run_date,
       coalesce({duck_date('date')}, {duck_date('end_date')},
                CAST(timezone('UTC', submitted_at) AS DATE)) AS as_of
FROM fetch_requests
"""

TRAILING_DAYS_SQL = "WITH r AS (" + RUN_DATE_SQL + """)
SELECT request_id, CAST(unnest(generate_series(as_of - 30, as_of, INTERVAL 1 DAY)) AS DATE) AS date FROM r
"""

VALIDATE_RUN_ARGUMENTS_SQL = f"""
WITH p AS (
  SELECT request_id, coin, date, start_date, end_date, {duck_date('date')} AS d,
         {duck_date('start_date')} AS s, {duck_date('end_date')} AS e FROM fetch_requests),
m AS (
  SELECT request_id, s, e,
    CASE WHEN coin IS NULL THEN 'no_coin'
         WHEN date IS NOT NULL AND d IS NOT NULL THEN 'single'
         WHEN date IS NOT NULL THEN 'bad_date'
         WHEN start_date IS NOT NULL AND end_date IS NOT NULL AND (s IS NULL OR e IS NULL) THEN 'bad_date'
         WHEN s IS NOT NULL AND e IS NOT NULL AND s > e THEN 'empty_range'
         WHEN s IS NOT NULL AND e IS NOT NULL THEN 'range'
         ELSE 'no_dates' END AS mode
  FROM p)
SELECT request_id, mode,
       CAST(CASE mode WHEN 'single' THEN 1 WHEN 'range' THEN e - s + 1 ELSE 0 END AS INTEGER) AS n_days
FROM m
"""


def parse_request_dates(requests: DataFrame) -> DataFrame:
    """Each run's date arguments parsed to dates; invalid or missing texts give null."""
    return requests.select("request_id", parse_date_text("date").alias("date"),
                           parse_date_text("start_date").alias("start_date"),
                           parse_date_text("end_date").alias("end_date"))


def _parsed(requests: DataFrame) -> DataFrame:
    return requests.select(
        "request_id", "coin", F.col("date").alias("_date_text"),
        F.col("start_date").alias("_start_text"), F.col("end_date").alias("_end_text"),
        parse_date_text("date").alias("_d"), parse_date_text("start_date").alias("_s"),
        parse_date_text("end_date").alias("_e"))


def date_range_expand(requests: DataFrame) -> DataFrame:
    """One row per day of each valid inclusive range of runs without a single date."""
    p = _parsed(requests).where(F.col("_date_text").isNull() & F.col("_s").isNotNull()
                                & F.col("_e").isNotNull() & (F.col("_s") <= F.col("_e")))
    return p.select("request_id", F.explode(F.sequence("_s", "_e")).alias("date"))


def request_plan(requests: DataFrame) -> DataFrame:
    """(request_id, coin, date) pairs to fetch; a single date takes precedence over a range."""
    p = _parsed(requests).where(F.col("coin").isNotNull())
    single = F.when(F.col("_date_text").isNotNull(),
                    F.when(F.col("_d").isNotNull(), F.array("_d")).otherwise(F.array()))
    ranged = F.when(F.col("_s").isNotNull() & F.col("_e").isNotNull() & (F.col("_s") <= F.col("_e")),
                    F.sequence("_s", "_e"))
    days = F.coalesce(single, ranged, F.array().cast("array<date>"))
    return p.select("request_id", "coin", F.explode(days).alias("date"))


def format_request_dates(requests: DataFrame) -> DataFrame:
    """Planned days written day-first for the price service and ISO for file names."""
    return request_plan(requests).select("request_id", "date", api_date("date").alias("api_date"),
                                         iso_date("date").alias("iso_date"))


def request_urls(requests: DataFrame, base: str) -> DataFrame:
    """Request address and archive file name of each planned coin and day.

    The address never carries a credential: a transport adds it when sending.
    """
    plan = request_plan(requests)
    return plan.select(
        "request_id", "date", "coin",
        F.concat(F.lit(base), F.lit("/coins/"),
                 F.col("coin"), F.lit("/history?date="), api_date("date")).alias("url"),
        archive_file_name("coin", "date").alias("file_name"))


def archive_file_name(coin, date) -> F.Column:
    """``<coin>_<yyyy-MM-dd>.json``; the coin text goes in unchanged."""
    coin = F.col(coin) if isinstance(coin, str) else coin
    return F.concat(coin, F.lit("_"), iso_date(date), F.lit(".json"))


def day_arithmetic(requests: DataFrame) -> DataFrame:
    """Length, signed days between ends and trailing-window start of each valid range."""
    p = _parsed(requests).where(F.col("_s").isNotNull() & F.col("_e").isNotNull())
    between = F.datediff("_e", "_s")
    return p.select("request_id", between.alias("days_between"),
                    F.greatest(between + 1, F.lit(0)).alias("n_days"),
                    F.date_sub("_e", 30).alias("trailing_start"))


def run_date(requests: DataFrame) -> DataFrame:
    """Each run's UTC run date and the day it fetches for (date, else end, else run date)."""
    ran = utc_date("submitted_at")
    return requests.select("request_id", ran.alias("run_date"),
                           F.coalesce(parse_date_text("date"), parse_date_text("end_date"),
                                      ran).alias("as_of"))


def trailing_range(as_of, days: int = 31):
    """The ``days`` calendar days ending on ``as_of`` (the run date and the 30 before it)."""
    end = (as_of if isinstance(as_of, F.Column) else F.lit(as_of)).cast("date")
    return F.sequence(F.date_sub(end, days - 1), end)


def trailing_days(requests: DataFrame, days: int = 31) -> DataFrame:
    """Per run, the ``days`` calendar days ending on its as_of: the window a daily refresh refetches."""
    stamped = run_date(requests)
    return stamped.select("request_id", F.explode(trailing_range(F.col("as_of"), days)).alias("date"))


def validate_run_arguments(requests: DataFrame) -> DataFrame:
    """Mode of each run (single, range, empty_range, bad_date, no_coin, no_dates) and its day count."""
    p = _parsed(requests)
    both_texts = F.col("_start_text").isNotNull() & F.col("_end_text").isNotNull()
    both_valid = F.col("_s").isNotNull() & F.col("_e").isNotNull()
    mode = (F.when(F.col("coin").isNull(), "no_coin")
            .when(F.col("_date_text").isNotNull() & F.col("_d").isNotNull(), "single")
            .when(F.col("_date_text").isNotNull(), "bad_date")
            .when(both_texts & ~both_valid, "bad_date")
            .when(both_valid & (F.col("_s") > F.col("_e")), "empty_range")
            .when(both_valid, "range")
            .otherwise("no_dates"))
    n_days = (F.when(F.col("mode") == "single", 1)
              .when(F.col("mode") == "range", F.datediff("_e", "_s") + 1).otherwise(0))
    return p.withColumn("mode", mode).select("request_id", "mode", n_days.cast("int").alias("n_days"))
