"""Tolerant parsing of raw text columns.

Raw tables arrive as text. Parsing never fails a job: anything malformed becomes
null, so one bad value cannot break a batch or change a column type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT_TYPE = DecimalType(18, 2)

# Accepted text forms: a day written exactly yyyy-MM-dd, and an amount written as an
# optional minus, digits and optionally a point with one or two digits.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"

# White space trimmed from both ends of free text: space, tab, line feed, carriage
# return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str) -> Column:
    """Date from text exactly yyyy-MM-dd naming a real day, else null."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def parse_amount(c: Column | str) -> Column:
    """decimal(18,2) from text like -12, 12.5 or 12.50, else null."""
    c = _col(c)
    return F.when(c.rlike(AMOUNT_PATTERN), c.try_cast(AMOUNT_TYPE))


def clean_text(c: Column | str) -> Column:
    """Text trimmed of white space at both ends; empty after trimming gives null."""
    t = F.btrim(_col(c), F.lit(WHITE_SPACE))
    return F.when(t != "", t)


def email_key(c: Column | str) -> Column:
    """Matching key of an email: trimmed and lower-cased; blank or null gives null."""
    return F.lower(clean_text(c))


def utc_day(ts: Column | str) -> Column:
    """Calendar day (UTC) of a timestamp, independent of the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))


def month_label(d: Column | str) -> Column:
    """Month of a date as yyyy-MM."""
    return F.date_format(_col(d), "yyyy-MM")


def month_index(d: Column | str) -> Column:
    """Months since year 0 (year * 12 + month - 1), for whole-month differences."""
    d = _col(d)
    return F.year(d) * 12 + F.month(d) - 1
