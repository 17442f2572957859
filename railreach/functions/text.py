"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OUTER_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"


def trim_outer(col: Column) -> Column:
    """Remove leading and trailing white space (any Unicode space, not only blanks)."""
    return F.regexp_replace(col, _OUTER_SPACE, "")


def address_key(col: Column) -> Column:
    """Normalised address: trimmed, lower-cased, inner white-space runs as one blank; null when empty."""
    key = F.lower(F.regexp_replace(trim_outer(col), _INNER_SPACE, " "))
    return F.when(key != "", key)
