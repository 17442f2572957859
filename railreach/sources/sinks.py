"""Writers: ranking CSV reports, per-snapshot outputs, and partition-scoped upserts of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railreach.operators.realtime import PREDICTION_COLUMNS, newest_per_identity

# Header row, RFC 4180 quoting ('"' quotes, inner quotes doubled); nulls are empty fields and empty
# strings are written as "" so that they read back as empty strings, not nulls. Outer blanks of text are
# kept (the CSV writer trims them unless told not to), since station names may end in a blank.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Reading back: an unquoted empty field is null and a quoted "" is the empty string. The reader maps a
# field equal to ``nullValue`` to null after it has turned quoted "" into ``emptyValue``, so ``nullValue``
# is set to a marker that never occurs in text; unquoted empty fields are handed over as that marker.
CSV_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "\u0000<null>\u0000",
                    "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def stage_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (a folder of this run under the shared checkpoint folder) and read
    it back, so several outputs of one job share one computation of it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_csv_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report written with ``CSV_OPTIONS`` back with its declared schema."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def write_partitions(df: DataFrame, path: str, partition_col: str, fmt: str = "parquet", options=None) -> None:
    """Write ``df`` in folders by ``partition_col``, replacing those it has rows for and no others."""
    writer = (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col)
              .options(**(options or {})))
    writer.format(fmt).save(path)


def write_by_snapshot(df: DataFrame, path: str, fmt: str = "parquet", order_within: list[str] | None = None,
                      options: dict | None = None) -> None:
    """Write ``df`` partitioned by snapshot_id, replacing only the snapshots present in ``df``.

    Each snapshot is written by one task, as one file; its result is bounded by stops x lines. With ``order_within`` its rows
    are in that order.
    """
    df = df.repartition("snapshot_id")
    if order_within:
        df = df.sortWithinPartitions("snapshot_id", *order_within)
    write_partitions(df, path, "snapshot_id", fmt, options)


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def has_file(spark: SparkSession, path: str) -> bool:
    """True when there is a file or folder at ``path``, in whatever store it names."""
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when there is a folder at ``path``."""
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def mark(spark: SparkSession, path: str) -> None:
    """Leave an empty file at ``path``."""
    fs, hadoop_path = _file_system(spark, path)
    fs.create(hadoop_path).close()


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable table (a folder with data files or partitions)."""
    fs, hadoop_path = _file_system(spark, path)
    if not fs.exists(hadoop_path):
        return False
    return any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(hadoop_path))


def upsert_predictions(spark: SparkSession, table_path: str, rows: DataFrame) -> None:
    """Merge prediction rows into the stored current-predictions table: newest feed wins per identity.

    The table is partitioned by service date, with one partition for all rows without one, so null and empty dates are
    merged like any other and come back as they were. Only the service dates present in ``rows`` are read, merged
    and rewritten (dynamic partition overwrite), so each merge costs the touched dates, not the whole
    table. Older rows never replace newer ones, and merging the same rows again changes nothing. The merged
    rows are checkpointed to the shared checkpoint folder first, so the rewrite never reads the partitions it
    replaces.
    """
    service_day = F.concat(F.lit("day-"), F.coalesce("start_date", F.lit("")))
    rows = newest_per_identity(rows.select(*PREDICTION_COLUMNS))
    if table_exists(spark, table_path):
        days = rows.select(service_day.alias("service_day")).distinct()
        stored = _stored_predictions(spark, table_path).join(days, "service_day", "left_semi")
        rows = newest_per_identity(stored.select(*PREDICTION_COLUMNS).unionByName(rows))
    merged = rows.withColumn("service_day", service_day).checkpoint(eager=True)
    write_partitions(merged, table_path, "service_day")


PREDICTION_SCHEMA = (
    "start_date string, trip_id string, stop_sequence int, stop_id string, route_id string, predicted_arrival bigint, "
    "predicted_departure bigint, feed_timestamp bigint, snapshot_id string, service_day string")


def _stored_predictions(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(PREDICTION_SCHEMA).parquet(table_path)


def read_predictions(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored current-predictions table (partition column typed by schema, never inferred)."""
    return _stored_predictions(spark, table_path).select(*PREDICTION_COLUMNS)

