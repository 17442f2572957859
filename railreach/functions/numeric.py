"""Units and report rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Metres per mile used for reported driving distances.
METRES_PER_MILE = 1609.34


def round_like_python(col: Column, places: int) -> Column:
    """Round to ``places`` decimals on the exact binary value, halves to even, as Python's ``round``.

    ``format_number`` rounds the exact double (so 0.15 -> 0.1, 0.25 -> 0.2), unlike ``round``/``bround``
    which first re-read the value as a short decimal. The grouping commas are removed before the cast back.
    Only values near the middle between two results need that text; for others a whole number divided by a
    power of ten is the same double, and much faster.
    """
    power = 10.0 ** places
    whole = F.rint(col * power)
    clear = (F.abs(whole) < 1e9) & (F.abs(col * power - whole) < 0.4999)
    return F.when(clear, whole / power).otherwise(F.regexp_replace(F.format_number(col, places), ",", "").cast("double"))
