"""Column expressions shared by the jobs. All are built-in Spark expressions (no Python UDFs)."""

from railreach.functions.clock import clock_minutes, minutes_label, parse_request_date, parse_request_time, \
    wall_clock_label
from railreach.functions.numeric import METRES_PER_MILE, round_like_python
from railreach.functions.text import address_key, trim_outer
from railreach.functions.zone import local_date, local_noon_epoch, local_text_with_offset, local_wall, utc_offset_seconds

__all__ = [
    "METRES_PER_MILE", "address_key", "clock_minutes", "local_date", "local_noon_epoch", "local_text_with_offset",
    "local_wall", "minutes_label", "parse_request_date", "parse_request_time", "round_like_python", "trim_outer",
    "wall_clock_label",
    "utc_offset_seconds",
]
