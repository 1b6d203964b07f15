"""How the market and its coins did, how often prices are revised, and prices
recovered from other currencies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinledger.functions.dates import utc_date
from coinledger.functions.payload import (MARKET_CAP_PATH, is_json_number, is_json_object,
                                          parse_body, variant_at, with_fields)
from coinledger.sources.snapshots import (CLASSIFIED_SNAPSHOTS_SQL, accepted, classify_attempts,
                                          newest_first, priced)

_NUMBERS = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')"

MARKET_INDEX_SQL = f"""
WITH rows AS (
  SELECT coin, date, CASE WHEN price > 0 THEN price END AS price,
         CASE WHEN coalesce(json_valid(json), false) AND json_type(json) = 'OBJECT'
                   AND json_type(json, '$.market_data.market_cap.usd') IN {_NUMBERS}
              THEN CAST(json_extract(json, '$.market_data.market_cap.usd') AS DOUBLE) END AS cap
  FROM coin_daily),
steps AS (
  SELECT r.date, count(p.coin) AS n_coins, coalesce(sum(p.cap * r.price / p.price) / sum(p.cap), 1) AS growth
  FROM rows r LEFT JOIN rows p ON p.coin = r.coin AND p.date = r.date - 1 AND p.price > 0 AND p.cap > 0 AND r.price > 0
  GROUP BY r.date)
SELECT date, 1000 * exp(sum(ln(growth)) OVER (ORDER BY date)) AS index_level, n_coins FROM steps
"""

PERFORMANCE_REPORT_SQL = """
WITH rows AS (SELECT coin, date, price FROM coin_daily WHERE price > 0),
lasts AS (SELECT coin, max(date) AS last_date, arg_max(price, date) AS last_price FROM rows GROUP BY coin),
changes AS (
  SELECT r.coin, r.date, (r.price - p.price) / p.price AS change,
         max(r.price) OVER (PARTITION BY r.coin ORDER BY r.date) AS peak, r.price
  FROM rows r LEFT JOIN rows p ON p.coin = r.coin AND p.date = r.date - 1)
SELECT l.coin, l.last_date, l.last_price,
       (SELECT (l.last_price - p.price) / p.price FROM rows p WHERE p.coin = l.coin AND p.date = l.last_date - 7) AS return_7d,
       (SELECT (l.last_price - p.price) / p.price FROM rows p WHERE p.coin = l.coin AND p.date = l.last_date - 30) AS return_30d,
       (SELECT (l.last_price - p.price) / p.price FROM rows p WHERE p.coin = l.coin AND p.date = l.last_date - 365) AS return_365d,
       stddev_samp(c.change) FILTER (c.date > l.last_date - 365) AS volatility,
       max((c.peak - c.price) / c.peak) AS max_drawdown
FROM lasts l JOIN changes c ON c.coin = l.coin GROUP BY l.coin, l.last_date, l.last_price
"""

REFETCH_VALUE_SQL = CLASSIFIED_SNAPSHOTS_SQL + """,
steps AS (
  SELECT CAST(CAST(fetched_at AS DATE) - date AS INTEGER) AS age_days, usd,
         lag(usd) OVER w AS before, row_number() OVER w AS n
  FROM classified WHERE outcome = 'ok' WINDOW w AS (PARTITION BY coin, date ORDER BY fetched_at, fetch_id))
SELECT age_days, count(*) AS n_refetches, count(*) FILTER (usd <> before) AS n_changed,
       avg(abs(usd - before) / abs(before)) FILTER (before <> 0) AS mean_change,
       max(abs(usd - before) / abs(before)) FILTER (before <> 0) AS max_change
FROM steps WHERE n > 1 GROUP BY age_days
"""

RECOVER_USD_PRICES_SQL = CLASSIFIED_SNAPSHOTS_SQL + f""",
bodies AS (
  SELECT coin, date, fetch_id, fetched_at, outcome, json_extract(body, '$.market_data.current_price') AS quotes
  FROM classified WHERE outcome IN ('ok', 'no_market_data', 'no_usd_price')),
entries AS (
  SELECT coin, date, fetch_id, fetched_at, unnest(json_keys(quotes)) AS currency, quotes
  FROM bodies WHERE json_type(quotes) = 'OBJECT'),
quoted AS (
  SELECT coin, date, fetch_id, fetched_at, currency,
         CAST(json_extract(quotes, '$."' || currency || '"') AS DOUBLE) AS quote
  FROM entries WHERE json_type(quotes, '$."' || currency || '"') IN {_NUMBERS}),
positive AS (SELECT * FROM quoted WHERE quote > 0),
rates AS (
  SELECT q.date, q.currency, median(q.quote / u.quote) AS rate
  FROM positive q JOIN positive u ON u.fetch_id = q.fetch_id AND u.currency = 'usd'
  WHERE q.currency <> 'usd' GROUP BY q.date, q.currency),
estimates AS (
  SELECT q.coin, q.date, q.fetch_id, q.fetched_at, median(q.quote / r.rate) AS price, count(*) AS n_currencies
  FROM positive q JOIN rates r ON r.date = q.date AND r.currency = q.currency
  WHERE NOT EXISTS (SELECT 1 FROM classified c WHERE c.outcome = 'ok' AND c.coin = q.coin AND c.date = q.date)
    AND NOT EXISTS (SELECT 1 FROM coin_daily d WHERE d.price IS NOT NULL AND d.coin = q.coin AND d.date = q.date)
  GROUP BY ALL)
SELECT coin, date, price, n_currencies, fetch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY coin, date ORDER BY fetched_at DESC, fetch_id DESC) AS n FROM estimates)
WHERE n = 1
"""


def market_index(daily: DataFrame, base: float = 1000.0) -> DataFrame:
    """One number per day for the whole market, weighted by market cap.

    The index grows by what yesterday's coins gained, each weighing its cap of
    yesterday, so a coin's arrival or end does not move it.  Caps are taken from
    the payloads before the only shuffle of coins; the running product is over
    one row per calendar day.
    """
    cap = variant_at("_v", MARKET_CAP_PATH)
    parsed = daily.select("coin", "date", "price", "json", parse_body("json").alias("_v"))
    rows = with_fields(parsed, cap=F.when(is_json_object("json", "_v") & is_json_number(cap),
                                          F.try_variant_get(cap, "$", "double"))).select("coin", "date", "price", "cap")
    by_coin = Window.partitionBy("coin").orderBy("date")
    follows = F.lag("date").over(by_coin) == F.date_sub("date", 1)
    old_price, old_cap = F.lag("price").over(by_coin), F.lag("cap").over(by_coin)
    counts = follows & (F.col("price") > 0) & (old_price > 0) & (old_cap > 0)
    steps = (rows.select("date", F.when(counts, old_cap).alias("weight"),
                         F.when(counts, old_cap * F.col("price") / old_price).alias("value"))
             .groupBy("date").agg(F.count("weight").alias("n_coins"),
                                  F.coalesce(F.sum("value") / F.sum("weight"), F.lit(1.0)).alias("growth")))
    return steps.select("date", (F.lit(base) * F.exp(F.sum(F.log("growth")).over(Window.orderBy("date"))))
                        .alias("index_level"), "n_coins")


def performance_report(daily: DataFrame, as_of=None) -> DataFrame:
    """Returns, volatility and worst fall of every coin up to ``as_of`` (by default all rows).

    Returns look exactly 7, 30 and 365 days back and are null without a price on
    that day.  Volatility is over the changes of the last 365 days.
    """
    rows = daily.where("price > 0").select("coin", "date", "price")
    if as_of is not None:
        rows = rows.where(F.col("date") <= F.lit(as_of).cast("date"))
    by_coin = Window.partitionBy("coin").orderBy("date")
    previous = F.when(F.lag("date").over(by_coin) == F.date_sub("date", 1), F.lag("price").over(by_coin))
    peak = F.max("price").over(by_coin)
    whole = Window.partitionBy("coin")
    steps = rows.select("coin", "date", "price", F.max("date").over(whole).alias("last_date"),
                        ((F.col("price") - previous) / previous).alias("change"),
                        ((peak - F.col("price")) / peak).alias("fall"))
    age = F.datediff("last_date", "date")
    last = F.max(F.when(age == 0, F.col("price")))

    def gained(days: int) -> Column:
        before = F.max(F.when(age == days, F.col("price")))
        return ((last - before) / before).alias(f"return_{days}d")

    return steps.groupBy("coin", "last_date").agg(
        last.alias("last_price"), gained(7), gained(30), gained(365),
        F.stddev_samp(F.when(age < 365, F.col("change"))).alias("volatility"), F.max("fall").alias("max_drawdown"))


def refetch_value(snapshots: DataFrame) -> DataFrame:
    """How often and how much a day's price changes when it is fetched again, by the day's age."""
    rows = (priced(classify_attempts(snapshots)).select("coin", "date", "fetch_id", "fetched_at", "price")
            .repartition("coin", "date").distinct())
    in_order = Window.partitionBy("coin", "date").orderBy("fetched_at", "fetch_id")
    before = F.col("before")
    change = F.abs(F.col("price") - before) / F.nullif(F.abs(before), F.lit(0.0))
    return (rows.select("price", F.lag("price").over(in_order).alias("before"),
                        F.datediff(utc_date("fetched_at"), "date").alias("age_days"))
            .where(before.isNotNull()).groupBy("age_days")
            .agg(F.count(F.lit(1)).alias("n_refetches"), F.count_if(F.col("price") != before).alias("n_changed"),
                 F.avg(change).alias("mean_change"), F.max(change).alias("max_change")))


def recover_usd_prices(snapshots: DataFrame, daily: DataFrame) -> DataFrame:
    """USD prices of coin-days without one, estimated from their quotes in other currencies.

    A day's rate of a currency is the median over the day's snapshots that quote
    both it and USD.  The newest snapshot of a lost coin-day that quotes a
    currency with a rate gives the estimate, the median over those currencies.
    """
    fields = "map<string,variant>"
    attempts = accepted(classify_attempts(snapshots))
    parsed = attempts.select("coin", "date", "fetch_id", "fetched_at", parse_body("body").alias("_v"))
    quotes = (parsed.select("coin", "date", "fetch_id", "fetched_at",
                            F.explode(F.try_variant_get("_v", "$.market_data.current_price", fields))
                            .alias("currency", "value"))
              .select("coin", "date", "fetch_id", "fetched_at", "currency",
                      F.when(is_json_number("value"), F.try_variant_get("value", "$", "double")).alias("quote"))
              .where("quote > 0"))
    per_fetch = (quotes.groupBy("coin", "date", "fetch_id", "fetched_at")
                 .agg(F.map_from_entries(F.collect_set(F.struct("currency", "quote"))).alias("quotes")))
    usd = F.try_element_at("quotes", F.lit("usd"))
    rates = (per_fetch.where(usd.isNotNull()).select("date", usd.alias("usd"), F.explode("quotes").alias("currency", "quote"))
             .where("currency <> 'usd'").groupBy("date", "currency")
             .agg(F.median(F.col("quote") / F.col("usd")).alias("rate")))
    known = priced(attempts).select("coin", "date").unionByName(
        daily.where("price IS NOT NULL").select("coin", "date"))
    lost = per_fetch.join(known, ["coin", "date"], "left_anti")
    newest = Window.partitionBy("coin", "date").orderBy(*newest_first())
    return (lost.select("coin", "date", "fetch_id", "fetched_at", F.explode("quotes").alias("currency", "quote"))
            .join(rates, ["date", "currency"]).groupBy("coin", "date", "fetch_id", "fetched_at")
            .agg(F.median(F.col("quote") / F.col("rate")).alias("price"), F.count(F.lit(1)).alias("n_currencies"))
            .withColumn("_rank", F.row_number().over(newest)).where("_rank = 1")
            .select("coin", "date", "price", "n_currencies", "fetch_id"))
