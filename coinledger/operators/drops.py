"""Price drops and the change after them.

A row is a *drop* when its price is strictly below the price of the coin's
previous stored row, however many days earlier; ties, a coin's first row and
a null price on either side are not drops.  ``drop_group`` is the running
count of drops, so group 0 is everything before the first drop and each later
group is one drop plus the non-drops after it.

The increase after drops pairs every row of group g with every row of group
g - 1 and averages ``a.price - b.price``.  The pairs are never built in the
production path: with ``n`` the count and ``s`` the sum of non-null prices of a
group, the sum over pairs is ``n[g-1] * s[g] - n[g] * s[g-1]`` and their count
``n[g] * n[g-1]``, so the whole query is one shuffle by coin with per-group
partial sums.  A flat-priced coin, the worst case for the pairwise join
(quadratic in its group size), costs the same as any other coin here.
The pairwise form stays available as :func:`adjacent_group_join`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinledger.functions.payload import checked_market_cap, market_cap_parts

def _by_coin():
    return Window.partitionBy("coin").orderBy("date")


def _running():
    return _by_coin().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _by_group():
    return Window.partitionBy("coin").orderBy("drop_group")

DROP_GROUP_SQL = """
WITH flagged AS (
  SELECT coin, date, price,
         CASE WHEN price < lag(price) OVER (PARTITION BY coin ORDER BY date) THEN 1 ELSE 0 END AS is_drop
  FROM coin_daily)
SELECT coin, date, price, CAST(is_drop AS INTEGER) AS is_drop,
       CAST(sum(is_drop) OVER (PARTITION BY coin ORDER BY date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS drop_group
FROM flagged
"""

PREVIOUS_PRICE_SQL = """
SELECT coin, date, price, lag(price) OVER (PARTITION BY coin ORDER BY date) AS previous_price
FROM coin_daily
"""

DROP_FLAG_SQL = """
SELECT coin, date, price,
       CAST(CASE WHEN price < lag(price) OVER (PARTITION BY coin ORDER BY date) THEN 1 ELSE 0 END AS INTEGER) AS is_drop
FROM coin_daily
"""

_GROUPS_CTE = """
WITH flagged AS (
  SELECT coin, date, price, json,
         CASE WHEN price < lag(price) OVER (PARTITION BY coin ORDER BY date) THEN 1 ELSE 0 END AS is_drop
  FROM coin_daily),
grouped AS (
  SELECT coin, date, price, json,
         sum(is_drop) OVER (PARTITION BY coin ORDER BY date
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS drop_group
  FROM flagged)
"""

ADJACENT_GROUP_JOIN_SQL = _GROUPS_CTE + """
SELECT a.coin, a.date AS a_date, b.date AS b_date, a.price AS a_price, b.price AS b_price,
       CAST(a.drop_group AS BIGINT) AS drop_group
FROM grouped a JOIN grouped b ON a.coin = b.coin AND a.drop_group = b.drop_group + 1
"""

AVG_INCREASE_SQL = _GROUPS_CTE + """
SELECT a.coin, avg(a.price - b.price) AS average_increase
FROM grouped a JOIN grouped b ON a.coin = b.coin AND a.drop_group = b.drop_group + 1
GROUP BY a.coin
"""

MAX_MARKET_CAP_SQL = _GROUPS_CTE + """
SELECT coin,
       CAST(max(CAST(json_extract_string(json, '$.market_data.market_cap.usd') AS DECIMAL(38,10)))
            FILTER (WHERE drop_group >= 1) AS DECIMAL(38,10)) AS market_cap_usd
FROM grouped
GROUP BY coin
HAVING max(drop_group) >= 1
"""

INCREASE_AFTER_DROP_SQL = _GROUPS_CTE + """
SELECT a.coin, avg(a.price - b.price) AS average_increase,
       CAST(max(CAST(json_extract_string(a.json, '$.market_data.market_cap.usd') AS DECIMAL(38,10)))
            AS DECIMAL(38,10)) AS market_cap_usd
FROM grouped a JOIN grouped b ON a.coin = b.coin AND a.drop_group = b.drop_group + 1
GROUP BY a.coin
"""


def previous_price(daily: DataFrame) -> DataFrame:
    """Each row with the price of the coin's previous stored row (null for the first)."""
    return daily.select("coin", "date", "price",
                        F.lag("price").over(_by_coin()).alias("previous_price"))


def _flag(df: DataFrame) -> DataFrame:
    is_drop = F.when(F.col("price") < F.lag("price").over(_by_coin()), 1).otherwise(0)
    return df.withColumn("is_drop", is_drop.cast("int"))


def drop_flag(daily: DataFrame) -> DataFrame:
    """Each row with ``is_drop``: 1 when strictly below the previous row's price."""
    return _flag(daily.select("coin", "date", "price")).select("coin", "date", "price", "is_drop")


def with_drop_groups(df: DataFrame) -> DataFrame:
    """Add ``is_drop`` and ``drop_group`` (running drop count) to per-coin rows."""
    flagged = _flag(df)
    return flagged.withColumn("drop_group", F.sum("is_drop").over(_running()).cast("long"))


def drop_group(daily: DataFrame) -> DataFrame:
    """Each row numbered by the count of drops so far for its coin."""
    return with_drop_groups(daily.select("coin", "date", "price")).select(
        "coin", "date", "price", "is_drop", "drop_group")


def adjacent_group_join(daily: DataFrame) -> DataFrame:
    """Every pair of rows (a, b) of a coin with a in group g and b in group g - 1.

    This materialises ``n[g] * n[g-1]`` pairs per group and is kept for
    inspection and as the check of :func:`increase_after_drop`; aggregates
    should use the join-free form.
    """
    g = with_drop_groups(daily.select("coin", "date", "price")).select(
        "coin", "date", "price", "drop_group")
    a = g.alias("a")
    b = g.alias("b")
    return (a.join(b, (F.col("a.coin") == F.col("b.coin"))
                   & (F.col("a.drop_group") == F.col("b.drop_group") + 1), "inner")
            .select(F.col("a.coin").alias("coin"), F.col("a.date").alias("a_date"),
                    F.col("b.date").alias("b_date"), F.col("a.price").alias("a_price"),
                    F.col("b.price").alias("b_price"), F.col("a.drop_group").alias("drop_group")))


def _cap_after_drop():
    """Market caps from the first drop on; an invalid one counts as an error only there."""
    return F.when(F.col("drop_group") >= 1, checked_market_cap("market_cap", "invalid_cap"))


def _group_sums(daily: DataFrame, with_market_cap: bool) -> DataFrame:
    cols = ["coin", "date", "price"]
    if with_market_cap:
        value, invalid = market_cap_parts("json")
        cols += [value.alias("market_cap"), invalid.alias("invalid_cap")]
    narrow = daily.select(*cols)
    grouped = with_drop_groups(narrow)
    aggs = [F.count("price").alias("n"), F.sum("price").alias("s")]
    if with_market_cap:
        aggs.append(F.max(_cap_after_drop()).alias("cap"))
    per_group = grouped.groupBy("coin", "drop_group").agg(*aggs)
    prev_n = F.lag("n").over(_by_group())
    prev_s = F.lag("s").over(_by_group())
    return (per_group
            .withColumn("pairs", F.col("n") * prev_n)
            .withColumn("pair_sum", F.col("s") * prev_n - F.col("n") * prev_s))


def _finish(per_group: DataFrame, with_increase: bool, with_market_cap: bool) -> DataFrame:
    later = per_group.where(F.col("drop_group") >= 1)
    aggs = []
    if with_increase:
        aggs.append(F.try_divide(F.sum(F.when(F.col("pairs") > 0, F.col("pair_sum"))),
                                 F.sum("pairs").cast("double")).alias("average_increase"))
    if with_market_cap:
        aggs.append(F.max("cap").cast("decimal(38,10)").alias("market_cap_usd"))
    return later.groupBy("coin").agg(*aggs)


def avg_increase(daily: DataFrame) -> DataFrame:
    """Per coin with a drop, the mean ``a.price - b.price`` over adjacent-group pairs."""
    return _finish(_group_sums(daily, with_market_cap=False), True, False)


def max_market_cap(daily: DataFrame) -> DataFrame:
    """Per coin with a drop, the highest USD market cap from the first drop on."""
    value, invalid = market_cap_parts("json")
    narrow = daily.select("coin", "date", "price", value.alias("market_cap"), invalid.alias("invalid_cap"))
    grouped = with_drop_groups(narrow)
    return (grouped.groupBy("coin")
            .agg(F.max(_cap_after_drop())
                 .cast("decimal(38,10)").alias("market_cap_usd"),
                 F.max("drop_group").alias("_g"))
            .where(F.col("_g") >= 1).drop("_g"))


def increase_after_drop(daily: DataFrame) -> DataFrame:
    """(coin, average_increase, market_cap_usd) for each coin with at least one drop.

    The market cap is extracted before the window, so payloads never enter the
    shuffle; the plan has a single exchange, on ``coin``.
    """
    return _finish(_group_sums(daily, with_market_cap=True), True, True)
