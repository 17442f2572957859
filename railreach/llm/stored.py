"""Intermediate tables as Parquet in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from railreach.session import run_folder


def store(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` and read it back: computed once, compressed, and safe from lost executors."""
    path = run_folder(table.sparkSession, name)
    table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
