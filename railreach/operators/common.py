"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_within(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows; otherwise leave the join
    strategy to the planner (shuffle join). The count runs on the small side only."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def terminal_filter(df: DataFrame, stop_col: str, terminal_ids) -> DataFrame:
    """Rows of ``df`` whose ``stop_col`` is a terminal id (a list of strings, or a DataFrame with ``stop_id``)."""
    if isinstance(terminal_ids, DataFrame):
        ids = terminal_ids.select(F.col("stop_id").alias(stop_col)).distinct()
        return df.join(ids, stop_col, "left_semi")
    return df.where(F.col(stop_col).isin(list(terminal_ids)))


def with_terminal_flag(df: DataFrame, stop_col: str, terminal_ids, name: str = "is_terminal") -> DataFrame:
    """Add a boolean ``name``: ``stop_col`` is a terminal id (list of strings, or DataFrame with ``stop_id``)."""
    if isinstance(terminal_ids, DataFrame):
        ids = terminal_ids.select(F.col("stop_id").alias(stop_col), F.lit(True).alias(name)).distinct()
        return df.join(ids, stop_col, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))
    return df.withColumn(name, F.coalesce(F.col(stop_col).isin(list(terminal_ids)), F.lit(False)))


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small intermediate once and cut its lineage (reliable checkpoint in the shared folder).

    Used for tables that several parts of a plan read and size-check, so each reader does not recompute
    the whole chain behind them.
    """
    from railreach.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
