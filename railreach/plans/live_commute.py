"""Commute ranking with live trains: drive minutes plus the ride that realtime predictions gave when the request came in."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railreach import DEFAULT_TERMINAL_IDS
from railreach.functions import round_like_python
from railreach.operators.common import materialize
from railreach.operators.requests import request_deadline
from railreach.plans.commute import DEST_KEYS, ORIGIN_KEYS, request_origins
from railreach.plans.live import live_travel_times, snapshot_feed_times
from railreach.plans.schedule import ROWS_PER_SHARE, drives_by_place, located_stops

LIVE_COMMUTE_COLUMNS = [
    "request_id", "rank", "snapshot_id", "Origin_Stop_ID", "Station", "Line", "Drive_Min", "Drive_Km", "Live_Travel_Min",
    "Total_Travel_Min",
]


def half_seconds(instant) -> F.Column:
    """An instant as a whole number of half seconds, rounded up.

    Fine enough to compare distances to whole seconds: an instant is nearer to the first of two seconds a and b, or as near,
    just when this number is at most a + b.
    """
    return F.ceil(F.unix_micros(instant) / 500_000).cast("long")


def nearest_snapshots(moments: DataFrame, snapshots: DataFrame) -> DataFrame:
    """For each moment (``at``, in half seconds) the snapshot with the nearest feed time, before or after.

    ``snapshots`` has snapshot_id and feed_time (epoch seconds). Ties go to the earlier feed time, then the smaller id. Both
    sides are reduced to distinct times and sorted by hour, so a task sees at most 10,800 rows; what lies beyond an hour comes
    from one row for each hour.
    """
    feeds = snapshots.groupBy("feed_time").agg(F.min("snapshot_id").alias("snapshot_id"))
    feeds = feeds.select((F.col("feed_time") * 2).alias("at"), F.struct("feed_time", "snapshot_id").alias("feed"))
    asked = moments.select("at").distinct().withColumn("feed", F.lit(None).cast(feeds.schema["feed"].dataType))
    line = materialize(feeds.union(asked).withColumn("hour", F.floor(F.col("at") / 7200)))
    hours = line.groupBy("hour").agg(F.min("feed").alias("first"), F.max("feed").alias("last"))
    hour = Window.orderBy("hour")
    hours = hours.select("hour", F.last("last", True).over(hour.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
                         F.first("first", True).over(hour.rowsBetween(1, Window.unboundedFollowing)).alias("later"))
    within = Window.partitionBy("hour").orderBy("at", F.col("feed").isNull())
    placed = line.select("*", F.last("feed", True).over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("before"),
                         F.first("feed", True).over(within.rowsBetween(0, Window.unboundedFollowing)).alias("after"))
    both = placed.where("feed IS NULL").join(hours, "hour").select(
        "at", F.coalesce("before", "earlier").alias("before"), F.coalesce("after", "later").alias("after"))
    near = F.col("after").isNull() | (F.col("at") <= F.col("before.feed_time") + F.col("after.feed_time"))
    return both.select("at", F.when(near, F.col("before")).otherwise(F.col("after")).alias("feed")).select("at", "feed.snapshot_id")


def best_commute_live(requests: DataFrame, rt_entities: DataFrame, stops: DataFrame, gazetteer: DataFrame, legs: DataFrame,
                      terminal_ids=DEFAULT_TERMINAL_IDS) -> DataFrame:
    """Stations ranked by drive plus live ride for each valid request, from the snapshot nearest to its submission.

    Only snapshots with live travel times count. Requests with one origin and snapshot are ranked within one row,
    which becomes one row per request and station only at the end.
    """
    live = materialize(live_travel_times(rt_entities, terminal_ids))
    usable = snapshot_feed_times(rt_entities).join(live.select("snapshot_id").distinct(), "snapshot_id", "left_semi")
    origins = request_origins(request_deadline(requests), gazetteer, require_valid_time=True)
    moments = requests.select("request_id", half_seconds(F.col("submitted_at")).alias("at")).distinct()
    asked = materialize(origins.select("request_id", *ORIGIN_KEYS).join(moments, "request_id"))
    nearest = nearest_snapshots(asked, usable.withColumnRenamed("feed_timestamp", "feed_time"))
    asked = materialize(asked.join(nearest, "at").drop("at"))

    places = located_stops(stops).withColumn("place", F.dense_rank().over(Window.orderBy(*DEST_KEYS)))
    named = places.join(stops.select("stop_id", F.col("stop_name").alias("Station")), "stop_id")
    rides = live.join(F.broadcast(named), F.col("Origin_Stop_ID") == F.col("stop_id"))
    ride = F.struct("place", "Origin_Stop_ID", "Station", "Line", "Live_Travel_Min")
    # A snapshot that many requests use is dealt to several tasks, each with a copy of its rides.
    shares = asked.groupBy("snapshot_id").agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_SHARE).cast("int").alias("shares"))
    tasks, keys = max(1, math.ceil(asked.count() / ROWS_PER_SHARE)), ["snapshot_id", "share"]
    lists = rides.groupBy("snapshot_id").agg(F.collect_list(ride).alias("rides")).join(shares, "snapshot_id").select(
        "snapshot_id", "rides", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"))
    drives = drives_by_place(asked, legs, places).select(
        *ORIGIN_KEYS, F.transform("drives", lambda d: F.when(
            d.isNotNull(), F.struct(d["duration_s"], d["Drive_Min"], d["Drive_Km"]))).alias("drives"))
    groups = asked.groupBy(*ORIGIN_KEYS, "snapshot_id").agg(F.collect_list("request_id").alias("requests"))
    dealt = groups.join(shares, "snapshot_id").withColumn("share", F.pmod(F.xxhash64(*ORIGIN_KEYS), "shares").cast("int"))
    rows = dealt.drop("shares").join(drives, ORIGIN_KEYS).repartition(tasks, *keys).hint("merge").join(
        lists.repartition(tasks, *keys), keys)

    def option(r: Column) -> Column:
        drive = F.get("drives", r["place"] - 1)
        return F.when(drive.isNotNull(), F.struct(
            round_like_python(drive["duration_s"] / 60.0 + r["Live_Travel_Min"], 1).alias("Total_Travel_Min"),
            r["Station"].isNull().alias("no_Station"), r["Station"].alias("Station"), r["Origin_Stop_ID"].alias("Origin_Stop_ID"),
            r["Line"].isNull().alias("no_Line"), r["Line"].alias("Line"), drive["Drive_Min"].alias("Drive_Min"),
            drive["Drive_Km"].alias("Drive_Km"), r["Live_Travel_Min"].alias("Live_Travel_Min")))

    ranked = F.sort_array(F.array_compact(F.transform("rides", option)))
    return rows.select("requests", "snapshot_id", ranked.alias("ranked")).select(
        F.explode("requests").alias("request_id"), "snapshot_id", "ranked").select(
        "request_id", "snapshot_id", F.posexplode("ranked").alias("rank", "option")).select(
        *(c if c in ("request_id", "rank", "snapshot_id") else f"option.{c}" for c in LIVE_COMMUTE_COLUMNS))
