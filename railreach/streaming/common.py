"""Shared stream plumbing: file-source readers and the run loop."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from railreach.sources.sinks import is_folder

# Files per micro-batch: bounds each batch (and what it writes) when a large backlog is waiting.
DEFAULT_FILES_PER_TRIGGER = 1000


def file_stream(spark: SparkSession, source_dir: str, schema: StructType, glob: str = "*.parquet",
                max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Parquet files landing in ``source_dir`` (matching ``glob``) as a stream, oldest files first."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def table_files(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """Where a stream finds the files of the table ``{root}/{name}.parquet``: their folder, and a pattern for their names.

    A table is one file, or a folder that part files land in.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    return (path, "*") if is_folder(spark, path) else (root, f"{name}.parquet")


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  name: str | None = None) -> None:
    """Process everything available now in micro-batches, then stop; progress is kept in ``checkpoint``.

    Started again with the same checkpoint, the query resumes after the last committed batch and replays
    an uncommitted one, which the handlers make harmless.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
