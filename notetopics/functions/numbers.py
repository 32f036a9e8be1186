"""Column functions that turn text into numbers, dates and times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and decimal digits, with surrounding spaces or tabs.
DECIMAL_INTEGER = r"^[ \t]*[+-]?[0-9]+[ \t]*\z"

DATE_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
TIMESTAMP_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_long(text: Column | str) -> Column:
    """A signed 64-bit decimal integer, or NULL if the text is not one.

    Values out of the 64-bit range, decimals and exponents are not valid.
    """
    c = _col(text)
    return F.when(c.rlike(DECIMAL_INTEGER), c.try_cast("bigint"))


def parse_date(text: Column | str) -> Column:
    """A date from ``YYYY-MM-DD``, or NULL if empty or not a real date."""
    c = _col(text)
    parts = [F.regexp_extract(c, DATE_TEXT, i).cast("int") for i in (1, 2, 3)]
    return F.when(c.rlike(DATE_TEXT), F.try_make_timestamp_ntz(
        *parts, F.lit(0), F.lit(0), F.lit(0)).cast("date"))


def parse_timestamp_ntz(text: Column | str) -> Column:
    """A wall-clock timestamp from ``YYYY-MM-DD HH:MM:SS``, no time-zone shift.

    NULL if empty or not a real date and time.
    """
    c = _col(text)
    parts = [F.regexp_extract(c, TIMESTAMP_TEXT, i).cast("int") for i in range(1, 7)]
    return F.when(c.rlike(TIMESTAMP_TEXT), F.try_make_timestamp_ntz(*parts))
