"""Parsing and arithmetic for timezone-naive timestamps. Results are independent of the session time zone."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.rules import DATE_FORMATS
from orderlake.schemas import TIMESTAMP

# Years are limited to 1678-2261, the full years that fit in a nanosecond timestamp, so that all downstream tools can
# read them. Sentinel dates such as 9999-12-31 are out of range.
_DATE_FORMAT_PATTERNS = {
    "yyyy": r"(?<year>2[01]\d\d|1[7-9]\d\d|167[89]|16[89]\d|22[0-5]\d|226[01])",
    "MM": r"(?<month>\d\d)",
    "M": r"(?<month>\d\d?)",
    "dd": r"(?<day>\d\d)",
    "d": r"(?<day>\d\d?)",
    "HH:mm:ss": r"(?<time>\d\d:\d\d:\d\d)",
    "HH:mm": r"(?<time>\d\d:\d\d)",
}
_SECONDS_PER_DAY = 86_400


def parse_date(text: Column, layouts: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date using the first format in ``layouts`` that matches the entire string.

    Unmatched strings, padded strings and invalid dates return null. A format consists of ``yyyy``, ``MM`` or ``M``,
    ``dd`` or ``d``, optionally ``HH:mm:ss`` or ``HH:mm``, and literal separators.
    """
    return F.coalesce(
        *[_to_iso_format(text, date_format) for date_format in layouts]
    ).try_cast(TIMESTAMP)


def _to_iso_format(text: Column, date_format: str) -> Column:
    tokens = re.split(f"({'|'.join(_DATE_FORMAT_PATTERNS)})", date_format)
    pattern = (
        r"\A"
        + "".join(
            _DATE_FORMAT_PATTERNS.get(token, re.escape(token)) for token in tokens
        )
        + r"\z"
    )
    if re.fullmatch("yyyy-MM?-dd?([ T]HH:mm(:ss)?)?", date_format):
        return F.when(text.rlike(pattern), text)
    template = "${year}-${month}-${day}" + (" ${time}" if "HH" in date_format else "")
    return F.when(text.rlike(pattern), F.regexp_replace(text, pattern, template))


def elapsed_days(end: Column, start: Column) -> Column:
    """Return the number of 24-hour days from ``start`` to ``end``, rounded down: -22 hours gives -1."""
    return F.floor((end - start).cast("long") / _SECONDS_PER_DAY)


def to_calendar_date(moment: Column) -> Column:
    """Cast a timestamp to a date."""
    return moment.cast("date")


def date_key(moment: Column) -> Column:
    """Return the date as a ``yyyyMMdd`` integer key."""
    return (
        F.year(moment) * 10_000 + F.month(moment) * 100 + F.dayofmonth(moment)
    ).cast("long")


def month_key(moment: Column) -> Column:
    """Return the month as a ``yyyy-MM`` string."""
    return F.concat(
        F.year(moment).cast("string"),
        F.lit("-"),
        F.lpad(F.month(moment).cast("string"), 2, "0"),
    )


def month_index(moment: Column) -> Column:
    """Return the number of months since January of year 0, so that consecutive months differ by one."""
    return F.year(moment) * 12 + F.month(moment) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month for a ``month_index`` value."""
    return F.make_date(F.floor(index / 12).cast("int"), index % 12 + 1, F.lit(1))


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a timezone-naive timestamp in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), F.lit("1970-01-01").cast(TIMESTAMP)
    )
