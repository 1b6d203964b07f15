"""Monthly aggregates of the daily table.

All are one hash aggregation keyed by coin and month, with partial
aggregation before the shuffle; the 6.5 KB payloads are pruned at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinledger.functions.dates import month_start_timestamp

MONTHLY_AVG_PRICE_SQL = """
SELECT coin,
       CAST(date_trunc('month', date) AS TIMESTAMP) AS month,
       avg(price) AS average_price
FROM coin_daily
GROUP BY coin, date_trunc('month', date)
"""

MONTHLY_MIN_MAX_SQL = """
SELECT coin, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       min(price) AS min_price, max(price) AS max_price
FROM coin_daily
GROUP BY ALL
"""

COIN_MONTHLY_SUMMARY_SQL = """
SELECT coin, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) AS n_days, count(price) AS n_priced, avg(price) AS average_price,
       min(price) AS min_price, max(price) AS max_price
FROM coin_daily
GROUP BY ALL
"""

MONTH_BUCKET_SQL = """
SELECT coin, date, CAST(date_trunc('month', date) AS TIMESTAMP) AS month FROM coin_daily
"""

YEAR_MONTH_SQL = """
SELECT coin, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month
FROM coin_daily
"""


def month_bucket(daily: DataFrame) -> DataFrame:
    """Each row with the first instant (midnight UTC) of its calendar month."""
    return daily.select("coin", "date", month_start_timestamp("date").alias("month"))


def year_month(daily: DataFrame) -> DataFrame:
    """Each row with its calendar year and month, the key of the monthly table."""
    return daily.select("coin", "date", F.year("date").alias("year"),
                        F.month("date").alias("month"))


def monthly_avg_price(daily: DataFrame) -> DataFrame:
    """Mean of the non-null prices per coin and calendar month that has rows."""
    return (daily.groupBy("coin", F.trunc("date", "month").alias("_m"))
            .agg(F.avg("price").alias("average_price"))
            .select("coin", month_start_timestamp("_m").alias("month"), "average_price"))


def monthly_report_sorted(daily: DataFrame) -> DataFrame:
    """The monthly average report in ascending (binary) coin order, then month."""
    return monthly_avg_price(daily).orderBy("coin", "month")


def monthly_min_max(daily: DataFrame) -> DataFrame:
    """Lowest and highest non-null price per coin, year and month."""
    return (daily.groupBy("coin", F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.min("price").alias("min_price"), F.max("price").alias("max_price")))


def coin_monthly_summary(daily: DataFrame) -> DataFrame:
    """Average, minimum, maximum and day counts per coin and month, in one aggregation."""
    return (daily.groupBy("coin", F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_days"), F.count("price").alias("n_priced"),
                 F.avg("price").alias("average_price"), F.min("price").alias("min_price"),
                 F.max("price").alias("max_price")))
