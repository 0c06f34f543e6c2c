"""Timestamp parsing and calendar parts.

Parsing goes through a strict regular expression and a cast of the ISO form
rather than a datetime pattern: the result is a wall-clock timestamp that does
not depend on the session time zone, impossible dates (30 February, hour 24)
give null, and one-digit fields are refused.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored trip times: MM-dd-yyyy HH:mm, zero padded, 24-hour clock.
TRIP_TIME_PATTERN = r"^(\d{2})-(\d{2})-(\d{4}) (\d{2}):(\d{2})\z"
# Add-trip form times: yyyy-MM-ddTHH:mm.
FORM_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})\z"


#: What counts as outer white space of typed text.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def trim_space(c) -> Column:
    """Text without outer white space; ``trim`` alone removes spaces only."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parse(c: Column, pattern: str, iso: Column) -> Column:
    """Guard with one anchored regex, then cast the text in ISO order; impossible times give null.

    The cast takes a fraction of the time of building the timestamp from its fields, which
    matters because Catalyst may inline the parse into several pushed-down predicates.
    """
    return F.when(c.rlike(pattern), iso.try_cast("timestamp_ntz"))


def parse_trip_timestamp(c) -> Column:
    """Text in the exact form ``MM-dd-yyyy HH:mm`` to TIMESTAMP_NTZ, else null."""
    c = _col(c)
    return _parse(c, TRIP_TIME_PATTERN, F.concat(F.substring(c, 7, 4), F.lit("-"), F.substring(c, 1, 5), F.substring(c, 11, 6)))


def parse_form_timestamp(c) -> Column:
    """Text in the exact form ``yyyy-MM-ddTHH:mm`` to TIMESTAMP_NTZ, else null."""
    return _parse(_col(c), FORM_TIME_PATTERN, _col(c))


def minutes_between(start, end) -> Column:
    """``end - start`` in fractional minutes; negative when end is earlier."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(60_000_000.0)


def weekday(c) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(_col(c))


def day_name(c) -> Column:
    """English full weekday name (Monday ... Sunday)."""
    return F.date_format(_col(c), "EEEE")


def month_name(c) -> Column:
    """English full month name (January ... December)."""
    return F.date_format(_col(c), "MMMM")


def monday_week_of_year(c) -> Column:
    """Monday-first week number of the year; days before the first Monday are week 0."""
    ts = _col(c)
    return F.floor((F.dayofyear(ts) + F.lit(6) - F.weekday(ts)) / F.lit(7)).cast("int")
