"""Strict parsing of the exported date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid date is year-month-day: four-digit year, one- or two-digit month and day, nothing around.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
UNPADDED_PATTERN = r"^[0-9]{4}-([0-9]-[0-9]{1,2}|[0-9]{2}-[0-9])$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_date_text(c: str | Column) -> Column:
    """True when the text has the year-month-day shape (calendar validity is checked by parsing)."""
    return _col(c).rlike(DATE_TEXT_PATTERN)


def parse_date(c: str | Column) -> Column:
    """Date of a year-month-day text; NULL for missing, malformed or impossible dates."""
    c = _col(c)
    return F.when(is_date_text(c), F.try_to_date(c, "yyyy-M-d"))


def is_invalid_date(c: str | Column) -> Column:
    """True for text that is present but is not a valid date."""
    c = _col(c)
    return c.isNotNull() & parse_date(c).isNull()


def is_unpadded_date(c: str | Column) -> Column:
    """True for a valid date whose month or day has one digit."""
    c = _col(c)
    return parse_date(c).isNotNull() & c.rlike(UNPADDED_PATTERN)


def utc_day(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_day(ts), "month")
