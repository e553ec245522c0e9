"""Time parsing and local-time arithmetic as plain column expressions.

Log times are text such as ``2024-01-22 08:30:00 +0900``. They are parsed once into an instant;
local calendar fields are then derived from epoch seconds shifted by the company's UTC offset,
so results do not depend on the Spark session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from worklens import config

# Log time text: date, time and a numeric UTC offset.
LOG_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} [+-]\d{4}$"
LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss Z"
SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_log_time(c) -> Column:
    """Instant named by a log time text, NULL when the text is blank, 'null' or malformed."""
    c = _col(c)
    return F.when(c.rlike(LOG_TIME_PATTERN), F.try_to_timestamp(c, F.lit(LOG_TIME_FORMAT)))


def wall_clock_seconds(c) -> Column:
    """Seconds of a ``yyyy-MM-dd HH:mm:ss`` wall-clock reading (first 19 characters, ``T`` allowed).

    Fractions and offsets after the seconds are ignored; both readings of a difference are
    taken on the same clock, so the difference is an exact number of seconds.
    """
    c = _col(c)
    text = F.translate(F.substring(c, 1, 19), "T", " ")
    ok = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    return F.when(ok, F.unix_seconds(F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(LOG_TIME_FORMAT))))


def local_seconds(instant, offset_seconds: int = config.LOCAL_UTC_OFFSET_SECONDS) -> Column:
    """Epoch seconds of the local wall clock (instant shifted by the UTC offset)."""
    return F.unix_seconds(_col(instant)) + F.lit(offset_seconds)


def local_date(local_secs) -> Column:
    return F.date_from_unix_date(F.floor(_col(local_secs) / SECONDS_PER_DAY).cast("int"))


def seconds_of_day(local_secs) -> Column:
    return F.pmod(_col(local_secs), F.lit(SECONDS_PER_DAY))


def local_hour(local_secs) -> Column:
    return F.floor(seconds_of_day(local_secs) / 3600).cast("int")


def weekday_name(date_col) -> Column:
    """English weekday name (Monday..Sunday) of a DATE column."""
    return F.date_format(_col(date_col), "EEEE")


def hms(seconds) -> Column:
    """Whole seconds since midnight written ``HH:mm:ss``."""
    s = _col(seconds).cast("long")
    return F.format_string("%02d:%02d:%02d", (s / 3600).cast("long"), ((s % 3600) / 60).cast("long"), s % 60)


def local_time_text(instant, offset_seconds: int = config.LOCAL_UTC_OFFSET_SECONDS,
                    offset_text: str = config.LOCAL_UTC_OFFSET_TEXT) -> Column:
    """An instant written as a log time text ``yyyy-MM-dd HH:mm:ss +0900`` in local time."""
    ls = local_seconds(instant, offset_seconds)
    return F.concat(F.date_format(local_date(ls), "yyyy-MM-dd"), F.lit(" "), hms(seconds_of_day(ls)),
                    F.lit(" " + offset_text))
