"""Recent price series, day-to-day differences and drop streaks.

``n`` counts rows, not days, so a series of the latest n rows spans gaps.  A
row's *difference* is its price minus the price of the next newer row, so a
fall gives a positive value.  Streaks, in contrast, use calendar days: a daily
drop needs a row for the day before, and a missing day ends a streak.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def _by_coin():
    return Window.partitionBy("coin").orderBy("date")


def _newest_first():
    return Window.partitionBy("coin").orderBy(F.col("date").desc())

LATEST_PRICES_SQL = """
SELECT coin, date, price FROM (
  SELECT coin, date, price, row_number() OVER (PARTITION BY coin ORDER BY date DESC) AS rn
  FROM coin_daily) WHERE rn <= 30
"""

PRICE_DIFFERENCE_SQL = """
SELECT coin, date, price, price - lead(price) OVER (PARTITION BY coin ORDER BY date) AS difference
FROM coin_daily
"""

_SERIES_CTE = """
WITH series AS (
  SELECT coin, date, price FROM (
    SELECT coin, date, price, row_number() OVER (PARTITION BY coin ORDER BY date DESC) AS rn
    FROM coin_daily) WHERE rn <= 30),
diffs AS (
  SELECT coin, date, price, price - lead(price) OVER (PARTITION BY coin ORDER BY date) AS difference
  FROM series)
"""

AVG_PRICE_DIFFERENCE_SQL = _SERIES_CTE + """
SELECT coin, avg(difference) AS average_difference FROM diffs GROUP BY coin
"""

DROP_NULL_DIFFERENCES_SQL = _SERIES_CTE + """
SELECT coin, date, price, difference FROM diffs
WHERE price IS NOT NULL AND difference IS NOT NULL
"""

_STREAKS_CTE = """
WITH marked AS (
  SELECT coin, date, price,
         lag(date) OVER w AS prev_date, lag(price) OVER w AS prev_price,
         lead(date) OVER w AS next_date, lead(price) OVER w AS next_price
  FROM coin_daily WINDOW w AS (PARTITION BY coin ORDER BY date)),
drops AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY coin ORDER BY date) AS INTEGER) AS island
  FROM marked
  WHERE prev_date = date - 1 AND price < prev_price),
streaks AS (
  SELECT coin, min(date) AS start_date, max(date) AS end_date,
         CAST(count(*) AS INTEGER) AS n_drops
  FROM drops GROUP BY coin, island),
rebounds AS (
  SELECT s.coin, s.start_date, s.end_date, s.n_drops, nx.price - e.price AS rebound
  FROM streaks s
  JOIN coin_daily e ON e.coin = s.coin AND e.date = s.end_date
  LEFT JOIN coin_daily nx ON nx.coin = s.coin AND nx.date = s.end_date + 1)
"""

DROP_STREAKS_SQL = _STREAKS_CTE + """
SELECT coin, start_date, end_date, n_drops, rebound FROM rebounds
"""

REBOUND_AFTER_STREAK_SQL = _STREAKS_CTE + """
SELECT coin, count(*) AS n_streaks, avg(rebound) AS average_rebound
FROM rebounds WHERE n_drops >= 3 AND rebound IS NOT NULL GROUP BY coin
"""


def _up_to(daily: DataFrame, as_of) -> DataFrame:
    if as_of is None:
        return daily
    return daily.where(F.col("date") <= F.lit(as_of).cast("date"))


def latest_prices(daily: DataFrame, n: int = 30, as_of=None) -> DataFrame:
    """Each coin's ``n`` newest rows (dated on or before ``as_of`` when given).

    A top-k per coin: Spark plans a partial ``WindowGroupLimit`` before the
    shuffle, so each map task sends at most ``n`` rows per coin.
    """
    narrow = _up_to(daily, as_of).select("coin", "date", "price")
    rn = F.row_number().over(_newest_first())
    return narrow.withColumn("_rn", rn).where(F.col("_rn") <= n).drop("_rn")


def price_difference(daily: DataFrame) -> DataFrame:
    """Each row's price minus the price of the coin's next newer row."""
    return daily.select("coin", "date", "price",
                        (F.col("price") - F.lead("price").over(_by_coin())).alias("difference"))


def series_differences(daily: DataFrame, n: int = 30, as_of=None) -> DataFrame:
    """The latest-``n`` series of each coin with each row's difference to the next newer row."""
    series = latest_prices(daily, n, as_of)
    return series.withColumn("difference", F.col("price") - F.lead("price").over(_by_coin()))


def avg_price_difference(daily: DataFrame, n: int = 30, as_of=None,
                         chronological: bool = False) -> DataFrame:
    """Per coin, the mean difference over its latest ``n`` rows; positive when the price fell.

    ``chronological=True`` flips the sign (newer minus older).
    """
    diffs = series_differences(daily, n, as_of)
    avg = F.avg("difference")
    return diffs.groupBy("coin").agg((-avg if chronological else avg).alias("average_difference"))


def drop_null_differences(daily: DataFrame, n: int = 30, as_of=None) -> DataFrame:
    """Series rows whose price and difference are both present."""
    return series_differences(daily, n, as_of).dropna(subset=["price", "difference"])


def drop_streaks(daily: DataFrame) -> DataFrame:
    """Every maximal run of consecutive daily drops: start, end, length and next-day rebound."""
    marked = daily.select(
        "coin", "date", "price",
        F.lag("date").over(_by_coin()).alias("_pd"), F.lag("price").over(_by_coin()).alias("_pp"),
        F.lead("date").over(_by_coin()).alias("_nd"), F.lead("price").over(_by_coin()).alias("_np"))
    drops = marked.where((F.col("_pd") == F.date_sub("date", 1)) & (F.col("price") < F.col("_pp")))
    island = F.date_sub("date", F.row_number().over(_by_coin()))
    rebound = F.when(F.col("_nd") == F.date_add("date", 1), F.col("_np") - F.col("price"))
    return (drops.withColumn("_island", island).withColumn("_rebound", rebound)
            .groupBy("coin", "_island")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                 F.count(F.lit(1)).cast("int").alias("n_drops"),
                 F.max_by("_rebound", "date").alias("rebound"))
            .drop("_island"))


def rebound_after_streak(daily: DataFrame, min_days: int = 3) -> DataFrame:
    """Per coin, the count and mean rebound of streaks of at least ``min_days`` daily drops."""
    streaks = drop_streaks(daily).where(
        (F.col("n_drops") >= min_days) & F.col("rebound").isNotNull())
    return streaks.groupBy("coin").agg(F.count(F.lit(1)).alias("n_streaks"),
                                       F.avg("rebound").alias("average_rebound"))
