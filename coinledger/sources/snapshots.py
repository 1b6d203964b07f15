"""Validation and selection of fetched snapshots.

Every fetch attempt is one ``coin_snapshots`` row.  Attempts are classified by
the first problem found, in this order::

    bad_date        the requested day is not a valid year-month-day text
    timeout         no status (the request timed out)
    http_error      a status other than 200
    bad_json        no body, or a body that is not exactly one JSON object
    no_market_data  market_data missing or null
    no_usd_price    market_data.current_price.usd missing, null or not a number
    ok              priced

An attempt is *accepted* when it passes the first four checks and *priced*
when it is ``ok``.  Copies of an attempt share its ``fetch_id`` and classify
identically, so selections that keep the newest attempt per coin and day need
no separate de-duplication; outputs keyed by ``fetch_id`` de-duplicate on the
narrowest projection possible.

The body is parsed once per row, on the executors, before any shuffle; the
derived columns reuse that parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinledger.functions.dates import parse_date_text
from coinledger.functions.payload import (PRICE_PATH, is_json_number, is_json_object,
                                          is_missing_or_null, parse_body,
                                          variant_at, with_fields)
from coinledger.sources.copies import keep_first, with_place

ACCEPTED_OUTCOMES = ("ok", "no_market_data", "no_usd_price")
REJECT_REASONS = ("bad_date", "timeout", "http_error", "bad_json")


def classify_attempts(snapshots: DataFrame, parse_all_bodies: bool = False) -> DataFrame:
    """Add ``date``, ``outcome``, ``price`` and ``id_mismatch`` to each attempt.

    Bodies are parsed only for status 200 unless ``parse_all_bodies`` is set
    (needed only for ``id_mismatch`` on error bodies).
    """
    status = F.col("status")
    parse_cond = F.col("body").isNotNull() if parse_all_bodies else (status == 200)
    # A repeated key is still one JSON object; sessions built elsewhere may reject it.
    snapshots.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = (snapshots.withColumn("date", parse_date_text("day"))
              .withColumn("_v", F.when(parse_cond, parse_body("body"))))
    date = F.col("date")
    is_obj = is_json_object("body", "_v")
    market_data = variant_at("_v", "$.market_data")
    usd = variant_at("_v", PRICE_PATH)
    body_id = variant_at("_v", "$.id")
    outcome = (F.when(date.isNull(), "bad_date")
               .when(status.isNull(), "timeout")
               .when(status != 200, "http_error")
               .when(~is_obj, "bad_json")
               .when(is_missing_or_null(market_data), "no_market_data")
               .when(~is_json_number(usd), "no_usd_price")
               .otherwise("ok"))
    price = F.when(date.isNotNull() & (status == 200) & is_obj & is_json_number(usd),
                   F.try_variant_get(usd, "$", "double"))
    id_is_text = F.coalesce(F.schema_of_variant(body_id) == F.lit("STRING"), F.lit(False))
    id_mismatch = F.when(is_obj & id_is_text,
                         F.try_variant_get(body_id, "$", "string") != F.col("coin"))
    return with_fields(parsed, outcome=outcome, price=price,
                       id_mismatch=id_mismatch).drop("_v")


def accepted(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("outcome").isin(*ACCEPTED_OUTCOMES))


def priced(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("outcome") == "ok")


def newest_first() -> list[Column]:
    """Order of revisions: latest ``fetched_at`` first, ties to the higher ``fetch_id``."""
    return [F.col("fetched_at").desc_nulls_last(), F.col("fetch_id").desc_nulls_last()]


def newest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the newest revision per key.

    ``row_number() == 1`` lets Spark insert a partial ``WindowGroupLimit`` before
    the shuffle, so at most one row per key and map task crosses the network
    even for a coin refetched every day.
    """
    w = Window.partitionBy(*keys).orderBy(*newest_first())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def distinct_attempts(snapshots: DataFrame) -> DataFrame:
    """Each attempt once, whatever copies its table holds, before any body is parsed."""
    return keep_first(with_place(snapshots), ["fetch_id"])


def _duck_date(column: str) -> str:
    return (f"CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN try_strptime({column}, '%Y-%m-%d')::DATE END")


# DuckDB statement of the attempt classification above, as a CTE named
# ``classified`` over the view ``coin_snapshots`` (used by the SQL checks).
CLASSIFIED_SNAPSHOTS_SQL = f"""
WITH snap AS (SELECT DISTINCT * FROM coin_snapshots),
c0 AS (
  SELECT *, {_duck_date('day')} AS date,
         coalesce(json_valid(body), false) AS _valid
  FROM snap),
c1 AS (
  SELECT *, CASE WHEN _valid THEN json_type(body) END AS _t,
         CASE WHEN _valid THEN json_type(body, '$.market_data') END AS _mdt,
         CASE WHEN _valid THEN json_type(body, '$.market_data.current_price.usd') END AS _ut,
         CASE WHEN _valid THEN json_type(body, '$.id') END AS _idt
  FROM c0),
classified AS (
  SELECT fetch_id, request_id, coin, day, fetched_at, status, body, date,
         CASE WHEN date IS NULL THEN 'bad_date'
              WHEN status IS NULL THEN 'timeout'
              WHEN status <> 200 THEN 'http_error'
              WHEN coalesce(_t, '') <> 'OBJECT' THEN 'bad_json'
              WHEN _mdt IS NULL OR _mdt = 'NULL' THEN 'no_market_data'
              WHEN coalesce(_ut, '') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN 'no_usd_price'
              ELSE 'ok' END AS outcome,
         CASE WHEN status = 200 AND coalesce(_ut, '') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract(body, '$.market_data.current_price.usd') AS DOUBLE) END AS usd,
         CASE WHEN coalesce(_t, '') = 'OBJECT' AND _idt = 'VARCHAR'
              THEN json_extract_string(body, '$.id') <> coin END AS id_mismatch
  FROM c1),
priced_newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY coin, date ORDER BY fetched_at DESC, fetch_id DESC) AS _rn
    FROM classified WHERE outcome = 'ok') WHERE _rn = 1),
accepted_newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY coin, date ORDER BY fetched_at DESC, fetch_id DESC) AS _rn
    FROM classified WHERE outcome IN ('ok', 'no_market_data', 'no_usd_price')) WHERE _rn = 1)
"""

SNAPSHOT_VALIDATION_SQL = CLASSIFIED_SNAPSHOTS_SQL + """
SELECT fetch_id, coin, date, status, outcome, id_mismatch FROM classified
"""

QUARANTINE_FAILURES_SQL = CLASSIFIED_SNAPSHOTS_SQL + """
SELECT fetch_id, coin, day, status, outcome AS reason FROM classified
WHERE outcome IN ('bad_date', 'timeout', 'http_error', 'bad_json')
"""

STREAM_QUARANTINE_SQL = CLASSIFIED_SNAPSHOTS_SQL + """
SELECT fetch_id, coin, day, status, outcome AS reason FROM classified WHERE outcome <> 'ok'
"""

DAILY_ROWS_SQL = CLASSIFIED_SNAPSHOTS_SQL + """
SELECT fetch_id, coin, date, CASE WHEN outcome = 'ok' THEN usd END AS price, body AS json
FROM classified WHERE outcome IN ('ok', 'no_market_data', 'no_usd_price')
"""

DROP_MISSING_PRICE_SQL = CLASSIFIED_SNAPSHOTS_SQL + """
SELECT fetch_id, coin, date, usd AS price, body AS json FROM classified WHERE outcome = 'ok'
"""

USD_PRICE_SQL = CLASSIFIED_SNAPSHOTS_SQL + """
SELECT fetch_id, usd AS usd_price FROM classified WHERE status = 200
"""

NEWEST_REVISION_SQL = CLASSIFIED_SNAPSHOTS_SQL + """
SELECT n.coin, n.date, n.fetch_id, n.fetched_at, n.usd AS price, c.n_priced
FROM priced_newest n JOIN (
  SELECT coin, date, count(DISTINCT fetch_id) AS n_priced FROM classified
  WHERE outcome = 'ok' GROUP BY coin, date) c ON c.coin = n.coin AND c.date = n.date
"""

STREAM_INGEST_SQL = CLASSIFIED_SNAPSHOTS_SQL + """
SELECT coin, date, usd AS price, body AS json FROM priced_newest
"""

STREAM_ARCHIVE_SQL = CLASSIFIED_SNAPSHOTS_SQL + """
SELECT fetch_id, coin, date, fetched_at, body FROM classified
WHERE outcome IN ('ok', 'no_market_data', 'no_usd_price')
"""

RAW_ARCHIVE_WRITE_SQL = CLASSIFIED_SNAPSHOTS_SQL + """
SELECT coin, date, coin || '_' || strftime(date, '%Y-%m-%d') || '.json' AS file_name, fetch_id, body
FROM accepted_newest
"""

PRICE_CORRECTIONS_SQL = CLASSIFIED_SNAPSHOTS_SQL + """
SELECT d.coin, d.date, d.price AS stored_price, n.usd AS new_price, n.fetch_id
FROM coin_daily d JOIN priced_newest n ON n.coin = d.coin AND n.date = d.date
WHERE d.price IS NULL OR d.price <> n.usd
"""

RAW_ARCHIVE_SCAN_SQL = f"""
SELECT DISTINCT fetch_id, coin, {_duck_date('day')} AS date, body AS json
FROM coin_snapshots WHERE status = 200 AND {_duck_date('day')} IS NOT NULL
"""
