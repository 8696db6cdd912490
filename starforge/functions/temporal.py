"""Date and time expressions for crash timestamps.

Dates arrive as ``yyyy-MM-dd`` (anything from ``T`` on is ignored) or ``M/d/yyyy``; times as
``H:mm`` or ``H:mm:ss``. The parts are extracted by pattern and combined with
``try_make_timestamp_ntz``, so impossible dates give null, nothing is shifted by a session time
zone, and lenient casts (a blank time becoming midnight) cannot happen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions.text import scrub_missing, strip_text

ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(T.*)?$"
US_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
CLOCK = r"^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$"

# Full English day names indexed by Spark's dayofweek (1 = Sunday ... 7 = Saturday).
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def _int(text: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(text, pattern, group).try_cast("int")


def _stripped(c: Column | str, stripped: bool) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c if stripped else strip_text(scrub_missing(c))


def crash_date_parts(c: Column | str, stripped: bool = False) -> tuple[Column, Column, Column]:
    """(year, month, day) integers of a date cell, each null when the text has no date shape."""
    s = _stripped(c, stripped)
    iso = s.rlike(ISO_DATE)
    us = s.rlike(US_DATE)
    year = F.when(iso, _int(s, ISO_DATE, 1)).when(us, _int(s, US_DATE, 3))
    month = F.when(iso, _int(s, ISO_DATE, 2)).when(us, _int(s, US_DATE, 1))
    day = F.when(iso, _int(s, ISO_DATE, 3)).when(us, _int(s, US_DATE, 2))
    return year, month, day


def crash_time_parts(c: Column | str, stripped: bool = False) -> tuple[Column, Column, Column]:
    """(hour, minute, second) of a clock-time cell, all null unless the time is valid."""
    s = _stripped(c, stripped)
    h = _int(s, CLOCK, 1)
    m = _int(s, CLOCK, 2)
    sec = F.coalesce(F.when(F.regexp_extract(s, CLOCK, 4) != "", _int(s, CLOCK, 4)), F.lit(0))
    ok = s.rlike(CLOCK) & (h <= 23) & (m <= 59) & (sec <= 59)
    return F.when(ok, h), F.when(ok, m), F.when(ok, sec)


def crash_date_valid(c: Column | str, stripped: bool = False) -> Column:
    """True when the date cell names a real calendar date."""
    y, mo, d = crash_date_parts(c, stripped)
    return F.try_make_timestamp_ntz(y, mo, d, F.lit(0), F.lit(0), F.lit(0)).isNotNull()


def crash_timestamp(date_col: Column | str, time_col: Column | str, stripped: bool = False) -> Column:
    """Wall-clock ``timestamp_ntz`` of a date and a time cell; null if either is invalid."""
    y, mo, d = crash_date_parts(date_col, stripped)
    h, mi, s = crash_time_parts(time_col, stripped)
    return F.try_make_timestamp_ntz(y, mo, d, h, mi, s)


def weekday_name(d: Column | str) -> Column:
    """Full English day name of a date or timestamp, independent of locale and zone."""
    d = F.col(d) if isinstance(d, str) else d
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return F.when(d.isNotNull(), F.element_at(names, F.dayofweek(d)))


def clock_time(ts: Column | str) -> Column:
    """``HH:mm:ss`` text of a timestamp's time of day."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.concat_ws(":", *[F.lpad(part(ts).cast("string"), 2, "0") for part in (F.hour, F.minute, F.second)])
