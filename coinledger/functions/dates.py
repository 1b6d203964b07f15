"""Date text parsing, formatting and day arithmetic as Spark column expressions.

Request arguments and snapshot days arrive as text.  A date text is valid when
it reads year-month-day with a four-digit year and a one- or two-digit month
and day, separated by hyphens with nothing else around them, and names a real
calendar day: ``2024-1-5`` is 2024-01-05, ``2024-02-30`` and ``2024/01/05`` are
invalid.  Everything here is a built-in expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an acceptable date text: 4-digit year, 1-2 digit month and day.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_text(c) -> Column:
    """The date named by a year-month-day text, or null when it is not valid."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT_PATTERN), F.try_to_date(c, "yyyy-M-d"))


def is_valid_date_text(c) -> Column:
    """True when the text parses with :func:`parse_date_text`; false for null."""
    return F.coalesce(parse_date_text(c).isNotNull(), F.lit(False))


def api_date(c) -> Column:
    """Day-first text ``dd-MM-yyyy`` used by the price service."""
    return F.date_format(_col(c), "dd-MM-yyyy")


def iso_date(c) -> Column:
    """ISO text ``yyyy-MM-dd`` used in archive file names."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def month_start_timestamp(d) -> Column:
    """Midnight UTC on the first day of the date's month, as a timestamp."""
    first = F.trunc(_col(d), "month")
    return F.timestamp_micros(F.unix_date(first).cast("long") * F.lit(MICROS_PER_DAY))


def month_start_date(d) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(_col(d), "month")
