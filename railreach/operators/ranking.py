"""Per-group ranking and top-k.

``row_number`` is filtered directly when a k is given, so Spark plans a ``WindowGroupLimit`` that
drops rows before the sort-based window instead of ranking every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, partition_cols: list[str], order_cols: list[Column], k: int | None = None,
                name: str = "rank") -> DataFrame:
    """Add ``name`` = position from 0 within each partition; keep only positions below ``k`` if given."""
    w = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    out = df.withColumn("_rn", F.row_number().over(w))
    if k is not None:
        out = out.where(F.col("_rn") <= k)
    return out.withColumn(name, (F.col("_rn") - 1).cast("int")).drop("_rn")
