"""Declared schemas of the stored tables and the raw inputs.

Tables are always read with these schemas; nothing is inferred, because the
payload drifts over time and inference would scan the data.
"""

SNAPSHOTS = ("fetch_id BIGINT, request_id BIGINT, coin STRING, day STRING, "
             "fetched_at TIMESTAMP, status INT, body STRING")
REQUESTS = ("request_id BIGINT, submitted_at TIMESTAMP, trigger STRING, coin STRING, "
            "date STRING, start_date STRING, end_date STRING, workers INT, load_db BOOLEAN")
CATALOG = ("coin STRING, symbol STRING, name STRING, listed_on DATE, tracked BOOLEAN, "
           "added_at TIMESTAMP")
DAILY = "coin STRING, date DATE, price DOUBLE, json STRING"
MONTHS = "coin STRING, year INT, month INT, min_price DOUBLE, max_price DOUBLE"

DAILY_COLUMNS = ["coin", "date", "price", "json"]
MONTH_COLUMNS = ["coin", "year", "month", "min_price", "max_price"]

TABLE_SCHEMAS = {
    "coin_snapshots": SNAPSHOTS,
    "fetch_requests": REQUESTS,
    "coin_catalog": CATALOG,
    "coin_daily": DAILY,
    "coin_months": MONTHS,
}
