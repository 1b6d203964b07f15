"""Lookups into snapshot payloads.

A payload is one JSON object per coin and day (about 6.5 KB) whose shape drifts
over time, so its schema is never inferred.  Only two paths carry meaning for
the tables: ``market_data.current_price.usd`` (the stored price) and
``market_data.market_cap.usd`` (read by the drop analysis).

Validation parses the whole body once into a VARIANT with ``try_parse_json``;
a truncated or non-JSON body gives null there, which lenient path readers such
as ``get_json_object`` would not notice.  The price must be a JSON number:
integer, decimal and exponent forms count, zero is a price, a quoted string
is not.  The market cap is read with ``from_json`` into ``decimal(38,10)``,
which takes the number's own text (exponent form included) exactly instead of
passing it through a double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRICE_PATH = "$.market_data.current_price.usd"
MARKET_CAP_PATH = "$.market_data.market_cap.usd"

END_MARK = "~end~"

# Variant type names that stand for JSON numbers.
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"

# Typed view of a whole snapshot payload; maps are keyed by currency or locale code.
PAYLOAD_SCHEMA = (
    "id STRING, symbol STRING, name STRING, localization MAP<STRING, STRING>, "
    "image STRUCT<thumb: STRING, small: STRING>, "
    "market_data STRUCT<current_price: MAP<STRING, DOUBLE>, market_cap: MAP<STRING, DOUBLE>, "
    "total_volume: MAP<STRING, DOUBLE>>, "
    "community_data STRUCT<facebook_likes: BIGINT, twitter_followers: BIGINT, "
    "reddit_average_posts_48h: DOUBLE, reddit_average_comments_48h: DOUBLE, "
    "reddit_subscribers: BIGINT, reddit_accounts_active_48h: STRING>, "
    "developer_data STRUCT<forks: BIGINT, stars: BIGINT, subscribers: BIGINT, "
    "total_issues: BIGINT, closed_issues: BIGINT, pull_requests_merged: BIGINT, "
    "pull_request_contributors: BIGINT, "
    "code_additions_deletions_4_weeks: STRUCT<additions: BIGINT, deletions: BIGINT>, "
    "commit_count_4_weeks: BIGINT>, "
    "public_interest_stats STRUCT<alexa_rank: BIGINT, bing_matches: BIGINT>")

MARKET_CAP_SCHEMA = "struct<market_data: struct<market_cap: struct<usd: decimal(38,10)>>>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_fields(df: DataFrame, **fields: Column) -> DataFrame:
    """Add columns computed from a parsed payload, evaluating the parse once per row.

    Filters on derived columns would otherwise be pushed below the projection
    and inline the whole-body parse into every predicate.  Producing the
    fields through a one-element ``inline`` keeps them above that point: the
    parse runs once in the projection underneath, and predicates on the
    fields are evaluated after it.  Predicates on the raw columns are still
    pushed to the scan.
    """
    record = F.array(F.struct(*[c.alias(name) for name, c in fields.items()]))
    return df.select("*", F.inline(record))


def parse_body(body) -> Column:
    """The body as a VARIANT, or null when it is not exactly one JSON value.

    The parser stops after the first value and ignores what follows.  So the
    body is parsed as the first element of an array that ends in a marker, and
    counts only if the marker is the second and last element.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), _col(body), F.lit(f',"{END_MARK}"]')))

    def alone(v: Column) -> Column:
        ends = (F.try_variant_get(v, "$[1]", "string") == F.lit(END_MARK)) \
            & F.try_variant_get(v, "$[2]", "variant").isNull()
        return F.when(ends, F.try_variant_get(v, "$[0]", "variant"))

    return F.element_at(F.transform(F.array(listed), alone), 1)  # parses once


def is_json_object(body, variant) -> Column:
    """True when the body is exactly one JSON object (not an array or scalar)."""
    return F.coalesce(
        _col(variant).isNotNull() & _col(body).rlike(r"^\s*\{"), F.lit(False))


def variant_at(variant, path: str) -> Column:
    """The value at a JSON path as a VARIANT; SQL null when the path is absent."""
    return F.try_variant_get(_col(variant), path, "variant")


def is_json_number(value) -> Column:
    """True when a VARIANT value holds a JSON number."""
    return F.coalesce(F.schema_of_variant(_col(value)).rlike(_NUMBER_TYPES), F.lit(False))


def is_missing_or_null(value) -> Column:
    """True when a VARIANT value is absent or JSON null."""
    value = _col(value)
    return value.isNull() | F.is_variant_null(value)


def usd_price_from_variant(variant) -> Column:
    """``market_data.current_price.usd`` as a double when it is a JSON number."""
    usd = variant_at(variant, PRICE_PATH)
    return F.when(is_json_number(usd), F.try_variant_get(usd, "$", "double"))


def usd_price(body) -> Column:
    """USD price of a payload text; null for invalid JSON or a non-number."""
    def price(v: Column) -> Column:
        return F.when(is_json_object(body, v), usd_price_from_variant(v))

    return F.element_at(F.transform(F.array(parse_body(body)), price), 1)  # parses once


def market_cap_parts(json) -> tuple[Column, Column]:
    """The USD market cap as an exact ``decimal(38,10)``, and its text if it is not a number.

    Both are null when the payload, ``market_data`` or ``usd`` is missing or null.
    """
    json = _col(json)
    exact = F.from_json(json, MARKET_CAP_SCHEMA).getField("market_data") \
        .getField("market_cap").getField("usd")
    raw = F.get_json_object(json, MARKET_CAP_PATH)
    quoted = F.coalesce(F.get_json_object(json, "$.market_data.market_cap").rlike(r'"usd"\s*:\s*"'),
                        F.lit(False))
    invalid = raw.isNotNull() & (quoted | (raw != F.lit("null")) & raw.try_cast("decimal(38,10)").isNull())
    return F.when(~quoted, exact), F.when(invalid, raw)


def checked_market_cap(value, invalid) -> Column:
    """The market cap, or an error if it is present but not a number."""
    return F.when(_col(invalid).isNull(), _col(value)).otherwise(
        F.raise_error(F.concat(F.lit("market_data.market_cap.usd is not a number: "), _col(invalid)))
        .cast("decimal(38,10)"))


def usd_market_cap(json) -> Column:
    """``market_data.market_cap.usd`` as an exact ``decimal(38,10)``; an error for a non-number."""
    return checked_market_cap(*market_cap_parts(json))


def typed_payload(json) -> Column:
    """The whole payload decoded with :data:`PAYLOAD_SCHEMA` (null for invalid JSON).

    The schema is declared, never inferred, because payloads drift; keys the
    schema does not name are ignored and missing ones are null.
    """
    return F.from_json(_col(json), PAYLOAD_SCHEMA)


def encode_payload(typed) -> Column:
    """A typed payload written back as compact JSON text."""
    return F.to_json(_col(typed))
