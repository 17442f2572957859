"""Local-time helpers that do not depend on the session time zone.

Everything is computed on epoch seconds: ``from_utc_timestamp`` gives the zone's offset at an instant
whatever the session zone is, and TIMESTAMP_NTZ values carry a wall clock without any zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _ntz_epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_offset_seconds(epoch: Column, zone: str) -> Column:
    """Offset of ``zone`` from UTC, in seconds, in force at the instant ``epoch``."""
    instant = F.timestamp_seconds(epoch)
    return F.unix_seconds(F.from_utc_timestamp(instant, zone)) - F.unix_seconds(instant)


def local_wall(epoch: Column, zone: str) -> Column:
    """Wall clock of ``zone`` at ``epoch`` as TIMESTAMP_NTZ."""
    return F.timestamp_add("SECOND", epoch + utc_offset_seconds(epoch, zone), _ntz_epoch())


def local_date(epoch: Column, zone: str) -> Column:
    """Calendar date of ``zone`` at the instant ``epoch``."""
    return F.to_date(local_wall(epoch, zone))


def local_text_with_offset(epoch: Column, zone: str) -> Column:
    """'yyyy-MM-dd HH:mm:ss-04:00' style text: the local wall clock plus the offset in force."""
    offset_min = (utc_offset_seconds(epoch, zone) / 60).cast("long")
    sign = F.when(offset_min < 0, F.lit("-")).otherwise(F.lit("+"))
    magnitude = F.abs(offset_min)
    offset = F.format_string("%s%02d:%02d", sign, (magnitude / 60).cast("long"), F.pmod(magnitude, F.lit(60)))
    return F.concat(F.date_format(local_wall(epoch, zone), "yyyy-MM-dd HH:mm:ss"), offset)


def local_noon_epoch(date: Column, zone: str) -> Column:
    """Epoch seconds of 12:00 local time in ``zone`` on ``date``."""
    noon_as_utc_wall = F.timestamp_seconds(F.unix_date(date).cast("long") * 86400 + 12 * 3600)
    return F.unix_seconds(F.to_utc_timestamp(noon_as_utc_wall, zone))
