"""Daily rows from snapshots, and lookups into the stored daily table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinledger.sources.snapshots import accepted, classify_attempts, distinct_attempts, priced

# The newest stored (coin, date), smallest coin on ties: default key of the lookups.
_NEWEST_KEY = "(SELECT coin, date FROM coin_daily ORDER BY date DESC, coin LIMIT 1)"

COIN_PRICES_OF_TRACKED_SQL = """
SELECT d.coin, d.date, d.price FROM coin_daily d
WHERE d.coin IN (SELECT coin FROM coin_catalog WHERE tracked)
"""

FILTER_COIN_MONTH_SQL = f"""
SELECT d.coin, d.date, d.price, d.json FROM coin_daily d, {_NEWEST_KEY} k
WHERE d.coin = k.coin AND year(d.date) = year(k.date) AND month(d.date) = month(k.date)
"""

FILTER_COIN_DATE_SQL = f"""
SELECT d.coin, d.date, d.price, d.json FROM coin_daily d, {_NEWEST_KEY} k
WHERE d.coin = k.coin AND d.date = k.date
"""

TABLE_SCAN_SQL = "SELECT coin, date, price, json FROM coin_daily"

TYPED_SNAPSHOTS_SQL = """
SELECT coin, date, json_extract_string(json, '$.id') AS payload_id,
       json_extract_string(json, '$.symbol') AS symbol, json_extract_string(json, '$.name') AS name,
       CAST(json_extract(json, '$.market_data.current_price.usd') AS DOUBLE) AS usd_price,
       CAST(json_extract(json, '$.market_data.market_cap.usd') AS DOUBLE) AS usd_market_cap,
       CAST(json_extract(json, '$.market_data.total_volume.usd') AS DOUBLE) AS usd_volume,
       CAST(json_array_length(json_keys(json, '$.market_data.current_price')) AS INTEGER) AS n_currencies
FROM coin_daily
"""

USD_MARKET_CAP_SQL = """
SELECT coin, date,
       CASE WHEN coalesce(json_valid(json), false)
            THEN CAST(json_extract_string(json, '$.market_data.market_cap.usd') AS DECIMAL(38,10)) END
         AS market_cap_usd
FROM coin_daily
"""


def daily_rows(snapshots: DataFrame) -> DataFrame:
    """Accepted snapshots as daily rows: fetch_id, coin, date, price, json.

    Coin and date come from the request, never from the body; the price is
    null when the payload carries no USD number.  One row per ``fetch_id``.
    """
    return accepted(classify_attempts(distinct_attempts(snapshots))).select(
        "fetch_id", "coin", "date", "price", F.col("body").alias("json"))


def drop_missing_price(snapshots: DataFrame) -> DataFrame:
    """Accepted snapshots that carry a USD price (zero included), one row per ``fetch_id``."""
    return priced(classify_attempts(distinct_attempts(snapshots))).select(
        "fetch_id", "coin", "date", "price", F.col("body").alias("json"))


def usd_prices(snapshots: DataFrame) -> DataFrame:
    """USD price of every status-200 attempt: fetch_id, usd_price (null when absent)."""
    from coinledger.functions.payload import usd_price
    return (snapshots.where(F.col("status") == 200)
            .select("fetch_id", usd_price("body").alias("usd_price"))
            .dropDuplicates(["fetch_id"]))


def coin_prices(daily: DataFrame, coins: Iterable[str]) -> DataFrame:
    """(coin, date, price) of the given coins, matched exactly; null prices kept."""
    return daily.where(F.col("coin").isin(list(coins))).select("coin", "date", "price")


def filter_coin_month(daily: DataFrame, coin: str, year: int, month: int) -> DataFrame:
    """Stored rows of one coin in one calendar month.

    Written as a date range so the predicate reaches the Parquet scan (and
    prunes ``year``/``month`` partitions of a partitioned table).
    """
    first = F.make_date(F.lit(year), F.lit(month), F.lit(1))
    return (daily.where((F.col("coin") == coin) & (F.col("date") >= first)
                        & (F.col("date") < F.add_months(first, 1)))
            .select("coin", "date", "price", "json"))


def filter_coin_date(daily: DataFrame, coin: str, date) -> DataFrame:
    """The stored row of one coin on one date: zero rows or one row."""
    return (daily.where((F.col("coin") == coin) & (F.col("date") == F.lit(date).cast("date")))
            .select("coin", "date", "price", "json"))


def typed_snapshots(daily: DataFrame) -> DataFrame:
    """Stored payloads decoded into typed columns.

    One row per stored row: coin, date, the payload's id, symbol and name, its
    USD price, market cap and volume, and the number of currencies it quotes.
    :func:`coinledger.functions.payload.encode_payload` writes a typed payload
    back as JSON text.
    """
    from coinledger.functions.payload import typed_payload
    typed = daily.select("coin", "date", typed_payload("json").alias("p"))
    md = F.col("p.market_data")
    return typed.select(
        "coin", "date", F.col("p.id").alias("payload_id"), F.col("p.symbol").alias("symbol"),
        F.col("p.name").alias("name"), md.current_price["usd"].alias("usd_price"),
        md.market_cap["usd"].alias("usd_market_cap"), md.total_volume["usd"].alias("usd_volume"),
        F.when(md.current_price.isNotNull(), F.size(md.current_price)).alias("n_currencies"))
