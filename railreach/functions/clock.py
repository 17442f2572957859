"""Dates, arrive-by times and timetable clocks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from railreach.functions.text import trim_outer

_DATE = r"^\d{4}-\d{1,2}-\d{1,2}$"
_TIME = r"^(\d{1,2}):(\d{1,2})$"
_CLOCK = r"^(\d+):(\d{1,2}):(\d{1,2})$"


def parse_request_date(col: Column) -> Column:
    """'yyyy-M-d' (month and day may be unpadded) after trimming; anything else, or a non-date, is null."""
    text = trim_outer(col)
    return F.when(text.rlike(_DATE), F.to_date(F.try_to_timestamp(text, F.lit("yyyy-M-d"))))


def parse_request_time(col: Column) -> Column:
    """Minutes after midnight of an 'H:m' arrive-by time (hour 0-23, minute 0-59); null when invalid."""
    text = trim_outer(col)
    ok = text.rlike(_TIME)
    hour = F.regexp_extract(text, _TIME, 1).cast("int")
    minute = F.regexp_extract(text, _TIME, 2).cast("int")
    return F.when(ok & (hour <= 23) & (minute <= 59), hour * 60 + minute)


def clock_minutes(col: Column) -> Column:
    """Minutes after service-day midnight of an 'H:MM:SS' clock; hours may pass 23. Null if untimed."""
    text = trim_outer(col)
    ok = text.rlike(_CLOCK)
    hours = F.regexp_extract(text, _CLOCK, 1).cast("double")
    minutes = F.regexp_extract(text, _CLOCK, 2).cast("double")
    seconds = F.regexp_extract(text, _CLOCK, 3).cast("double")
    return F.when(ok, hours * 60.0 + minutes + seconds / 60.0)


def wall_clock_label(col: Column) -> Column:
    """'HH:MM' as a clock on the wall shows it: a train that left before midnight has a time of the evening before."""
    return minutes_label(F.pmod(F.floor(col).cast("long"), F.lit(1440)))


def minutes_label(col: Column) -> Column:
    """'HH:MM' of the whole minutes of a minutes-after-midnight value; hours past 23 are kept (25:10)."""
    whole = F.floor(col).cast("long")
    return F.when(col.isNotNull(), F.format_string("%02d:%02d", F.floor(whole / 60).cast("long"), F.pmod(whole, F.lit(60))))
