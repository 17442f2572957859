"""Streams over realtime snapshot files: stop-update ingest, live travel times, current predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railreach import DEFAULT_TERMINAL_IDS
from railreach.operators import realtime as rt
from railreach.plans.live import LIVE_COLUMNS, rank_live
from railreach.sources.sinks import read_predictions, table_exists, upsert_predictions, write_by_snapshot
from railreach.streaming.common import DEFAULT_FILES_PER_TRIGGER, file_stream, run_available

UPDATE_KEY = ["snapshot_id", "entity_id", "update_pos"]
STORED_UPDATE_COLUMNS = [*rt.UPDATE_COLUMNS, "start_date"]
STORED_UPDATE_SCHEMA = (
    "snapshot_id string, feed_timestamp bigint, entity_id string, update_pos int, trip_id string, route_id string, "
    "stop_sequence int, stop_id string, predicted_arrival bigint, predicted_departure bigint, start_date string")
LIVE_SCHEMA = (
    "snapshot_id string, rank int, Origin_Stop_ID string, Line string, Departure_Time timestamp, "
    "Arrival_GCT timestamp, Live_Travel_Min double")


def append_new_updates(spark: SparkSession, entities: DataFrame, updates_path: str) -> DataFrame:
    """Flatten a batch of entities and append only updates whose key is not stored yet.

    Returns the batch's distinct snapshot ids as a DataFrame (never collected). The stored table is
    partitioned by snapshot_id, and the duplicate check is a semi-join on those ids, so dynamic partition
    pruning reads only the partitions of the batch's snapshots.
    """
    snapshots = entities.select("snapshot_id").distinct()
    new = rt.flatten_updates(entities).select(*STORED_UPDATE_COLUMNS)
    if table_exists(spark, updates_path):
        stored = spark.read.schema(STORED_UPDATE_SCHEMA).parquet(updates_path).join(
            snapshots, "snapshot_id", "left_semi").select(*UPDATE_KEY)
        new = new.join(stored, UPDATE_KEY, "left_anti")
    # One file per snapshot, not one from every task.
    new.repartition("snapshot_id").write.mode("append").partitionBy("snapshot_id").parquet(updates_path)
    return snapshots


def read_updates(spark: SparkSession, updates_path: str) -> DataFrame:
    """The stored stop-updates table (partition column typed by schema, never inferred)."""
    return spark.read.schema(STORED_UPDATE_SCHEMA).parquet(updates_path).select(*rt.UPDATE_COLUMNS)


def stop_updates_stream_ingest(spark: SparkSession, source_dir: str, updates_path: str, checkpoint: str,
                               glob: str = "*.parquet", max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Flatten entity files into the stored stop-updates table as they land; returns the stored table."""
    stream = file_stream(spark, source_dir, _schema_of(spark, source_dir, glob), glob, max_files_per_trigger)

    def handle(batch: DataFrame, epoch: int) -> None:
        if not batch.isEmpty():
            append_new_updates(spark, batch, updates_path)

    run_available(stream, handle, checkpoint)
    return read_updates(spark, updates_path)


def live_travel_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, glob: str = "*.parquet",
                       terminal_ids=DEFAULT_TERMINAL_IDS, max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Live travel times per snapshot as entity files land; each touched snapshot's output is replaced."""
    updates_path, result_path = f"{out_dir}/stop_updates", f"{out_dir}/live_travel_times"
    stream = file_stream(spark, source_dir, _schema_of(spark, source_dir, glob), glob, max_files_per_trigger)

    def handle(batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        snapshots = append_new_updates(spark, batch, updates_path)
        touched = read_updates(spark, updates_path).join(snapshots, "snapshot_id", "left_semi")
        live = rank_live(rt.live_travel_summary(touched, terminal_ids))
        write_by_snapshot(live, result_path)

    run_available(stream, handle, checkpoint)
    if not table_exists(spark, result_path):
        return spark.createDataFrame([], LIVE_SCHEMA)
    return spark.read.schema(LIVE_SCHEMA).parquet(result_path).select(*LIVE_COLUMNS)


def latest_predictions_stream(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                              glob: str = "*.parquet", max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Current per-trip, per-stop predictions as entity files land; a late, older feed never overwrites."""
    stream = file_stream(spark, source_dir, _schema_of(spark, source_dir, glob), glob, max_files_per_trigger)

    def handle(batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        rows = rt.latest_stop_predictions(rt.flatten_updates(batch))
        upsert_predictions(spark, table_path, rows)

    run_available(stream, handle, checkpoint)
    return read_predictions(spark, table_path)


def _schema_of(spark: SparkSession, source_dir: str, glob: str):
    return spark.read.option("pathGlobFilter", glob).parquet(source_dir).schema

