"""Parsing of datetime text found in raw files.

Raw exports carry datetimes as text, with junk mixed in.  Every parser here
is total: text that does not have the expected shape, or names a date or time
that does not exist, gives NULL instead of raising, so one bad row never stops
a job.  Text without a zone is read as UTC, whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes accepted by the parsers below.
ISO_TEXT_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?\z"
MONTH_FIRST_SHAPE = r"^\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}\z"
MONTH_FIRST_PATTERN = "MM-dd-yyyy HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_datetime_text(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with optional fractional seconds, else NULL.

    Impossible dates (30 February, hour 24) and any other layout give NULL.
    """
    c = _col(c)
    # The explicit zone makes the text a UTC time whatever the session time zone.
    micros = F.regexp_replace(c, r"(\.\d{6})\d+", "$1")
    return F.when(c.rlike(ISO_TEXT_SHAPE), F.concat(micros, F.lit("Z")).try_cast("timestamp"))


def year_of_datetime_text(c) -> Column:
    """The year written in a datetime text that ``parse_datetime_text`` accepts, whatever the session time zone, else NULL."""
    return F.when(parse_datetime_text(c).isNotNull(), F.substring(_col(c), 1, 4).cast("int"))


def date_of_month_first_text(c) -> Column:
    """The date written in a text that ``parse_month_first_text`` accepts, whatever the session time zone, else NULL."""
    return F.when(parse_month_first_text(c).isNotNull(), F.to_date(F.substring(_col(c), 1, 10), "MM-dd-yyyy"))


def parse_month_first_text(c) -> Column:
    """Strict ``MM-dd-yyyy HH:mm:ss`` (two-digit fields, a real calendar time), else NULL."""
    c = _col(c)
    utc_text = F.concat(c, F.lit(" +0000"))
    return F.when(c.rlike(MONTH_FIRST_SHAPE), F.try_to_timestamp(utc_text, F.lit(MONTH_FIRST_PATTERN + " Z")))


def minutes_between(start, end) -> Column:
    """Minutes from ``start`` to ``end`` timestamps, on whole epoch seconds.

    Fractions of a second are dropped before subtracting; the result may be
    negative and is NULL when either side is NULL.
    """
    return (F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))) / F.lit(60.0)


def format_month_first(c) -> Column:
    """Timestamp as month-first text ``MM-dd-yyyy HH:mm:ss`` in UTC (the feed's event-time layout), whatever the session time zone."""
    c = _col(c)
    return F.when(c.isNotNull(), F.to_csv(F.struct(c), {"timestampFormat": MONTH_FIRST_PATTERN, "timeZone": "UTC"}))


def day_of(c) -> Column:
    """A timestamp's day in UTC, whatever the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(_col(c)) / 86400).cast("int"))


def month_of(c) -> Column:
    """First day of a timestamp's month in UTC, whatever the session time zone."""
    return F.trunc(day_of(c), "month")
