"""Stored drive legs and addresses, kept current as router and geocoder replies land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railreach.sources import replies
from railreach.sources.merged_table import MergedTable
from railreach.streaming.common import DEFAULT_FILES_PER_TRIGGER, file_stream, run_available


def stored_legs(spark: SparkSession, out_dir: str) -> MergedTable:
    """The current drive legs under ``out_dir``."""
    return MergedTable(spark, f"{out_dir}/drive_legs", replies.LEG_SCHEMA, replies.LEG_KEYS, replies.newest_legs)


def stored_gazetteer(spark: SparkSession, out_dir: str) -> MergedTable:
    """The known addresses under ``out_dir``."""
    return MergedTable(spark, f"{out_dir}/gazetteer", replies.PLACE_SCHEMA, ["address_key"], replies.newest_places)


def route_cache_stream(spark: SparkSession, source_dir: str, out_dir: str, route_glob: str = "*.parquet",
                       geocode_glob: str = "*.parquet", max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
                       geocode_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Merge new replies of ``source_dir`` into the stored tables under ``out_dir``; returns (drive legs, gazetteer).

    Geocoder replies are read from ``geocode_dir`` if they land in a folder of their own.
    Called again with the same ``out_dir``, it reads only files that came since. The jobs that rank stations take the two
    tables in place of the replies, so these are parsed once.
    """
    legs, places = stored_legs(spark, out_dir), stored_gazetteer(spark, out_dir)
    for name, folder, glob, table, usable in (
            ("route", source_dir, route_glob, legs, replies.usable_legs),
            ("geocode", geocode_dir or source_dir, geocode_glob, places, replies.usable_places)):
        schema = spark.read.option("pathGlobFilter", glob).parquet(folder).schema
        table.settle()

        def handle(batch: DataFrame, epoch: int, table=table, usable=usable) -> None:
            rows = usable(batch)
            if not rows.isEmpty():
                table.merge(rows)

        run_available(file_stream(spark, folder, schema, glob, max_files_per_trigger), handle, f"{out_dir}/checkpoint/{name}")
    return legs.read(), places.read()


def stacked(legs: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Both tables as one, with a text for the place that a row is about."""
    drive = legs.select(F.lit("drive").alias("kind"), replies.leg_text().alias("place"), "distance_m", "duration_s", "requested_at")
    found = gazetteer.select(F.lit("geocode").alias("kind"), F.col("address_key").alias("place"), "lat_e6", "lon_e6", "requested_at")
    return drive.unionByName(found, allowMissingColumns=True).select(
        "kind", "place", "distance_m", "duration_s", "lat_e6", "lon_e6", "requested_at")
