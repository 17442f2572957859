"""Live predictions compared with the timetable: terminal delays per trip and line, and extra ride minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railreach import DEFAULT_TERMINAL_IDS, LOCAL_ZONE
from railreach.functions import local_date, local_noon_epoch
from railreach.operators import realtime as rt
from railreach.operators.calendar import services_running
from railreach.operators.common import broadcast_within, terminal_filter
from railreach.operators.timetable import scheduled_legs, timetable_calls_clean
from railreach.plans.live import live_travel_times, snapshot_feed_times
from railreach.plans.updates import distinct_updates, lower_median, newest_per_call

MAX_BROADCAST_SERVICE_DAYS = 2_000_000


def _service_date(start_date):
    return F.to_date(F.try_to_timestamp(start_date, F.lit("yyyyMMdd")))


def live_vs_scheduled_delay(rt_entities: DataFrame, stop_times: DataFrame, trips: DataFrame,
                            terminal_ids=DEFAULT_TERMINAL_IDS) -> DataFrame:
    """Each trip's current predicted terminal time against its timetable time on that service date.

    The scheduled instant is local noon of the service date minus 12 hours plus the clock, so clocks
    past 24:00 fall on the next calendar day and daylight-saving days come out right. Predictions without a service date have
    no timetable time and are left out.
    """
    current = rt.latest_stop_predictions(rt.flatten_updates(rt_entities))
    # The last terminal call of a trip on either side; feeds may number stops in a way of their own.
    predicted = terminal_filter(current, "stop_id", terminal_ids).withColumn(
        "predicted_epoch", F.coalesce("predicted_arrival", "predicted_departure")).where("predicted_epoch is not null").groupBy(
        "start_date", "trip_id").agg(F.max_by("predicted_epoch", F.struct("stop_sequence", "predicted_epoch")).alias("predicted_epoch"))
    calls = terminal_filter(timetable_calls_clean(stop_times, trips), "stop_id", terminal_ids).groupBy("trip_id").agg(
        F.max_by(F.struct("route_id", "arrival_min"), F.struct("stop_sequence", "arrival_min")).alias("call"))
    both = predicted.join(calls, "trip_id").select("start_date", "trip_id", "predicted_epoch", "call.*")
    rows = both.withColumn("scheduled_epoch", scheduled_epoch(F.col("start_date"), F.col("arrival_min"))).where("scheduled_epoch IS NOT NULL")
    return rows.select("start_date", "trip_id", "route_id", "scheduled_epoch", "predicted_epoch",
                       ((F.col("predicted_epoch") - F.col("scheduled_epoch")) / 60.0).alias("delay_min"))


def scheduled_epoch(start_date, minutes):
    """The instant of a timetable clock, in minutes after service-day midnight: local noon minus 12 hours plus the clock."""
    return local_noon_epoch(_service_date(start_date), LOCAL_ZONE) - 12 * 3600 + F.round(minutes * 60).cast("long")


def segment_delay_gain(rt_updates: DataFrame, stop_times: DataFrame, trips: DataFrame, routes: DataFrame) -> DataFrame:
    """The delay that trains gain between one timetable call and the next, per route and pair of stops.

    A call's actual time is that of its newest update, if this was made after the train came: the arrival, or the departure
    where there is none. A run counts if both ends of the segment have one on the same service date.
    """
    calls = timetable_calls_clean(stop_times, trips).select("trip_id", "route_id", "stop_sequence", "stop_id", "arrival_min", "departure_min")
    timed = distinct_updates(rt_updates).withColumn("time", F.coalesce("arrival_time", "departure_time")).where("time IS NOT NULL")
    seen = newest_per_call(timed, "feed_timestamp", "time", F.col("arrival_time").isNotNull().alias("arrived")).where("feed_timestamp >= time")
    planned = F.when(F.col("arrived"), F.col("arrival_min")).otherwise(F.col("departure_min"))
    # All calls of a trip, with its dates side by side: the next call of a date's run must be the next one of the timetable.
    after = Window.partitionBy("trip_id").orderBy("stop_sequence")
    segments = calls.select("*", F.lead("stop_sequence").over(after).alias("next_sequence"), F.lead("stop_id").over(after).alias("to_stop_id"))
    delays = seen.join(segments, ["trip_id", "stop_sequence"]).withColumn("delay", F.col("time") - scheduled_epoch(F.col("start_date"), planned))
    delays = delays.where("delay IS NOT NULL")
    run = Window.partitionBy("start_date", "trip_id").orderBy("stop_sequence")
    gains = delays.select(
        "route_id", F.col("stop_id").alias("from_stop_id"), "to_stop_id", "next_sequence",
        F.lead("stop_sequence").over(run).alias("seen_sequence"), (F.lead("delay").over(run) - F.col("delay")).alias("gain"))
    lines = routes.select("route_id", F.col("route_long_name").alias("Line"))
    return gains.where("seen_sequence = next_sequence").groupBy("route_id", "from_stop_id", "to_stop_id").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("gain").alias("mean_gain_s"), lower_median("gain").alias("median_gain_s"),
        F.max("gain").alias("max_gain_s")).join(lines, "route_id", "left").select(
        "route_id", "from_stop_id", "to_stop_id", "Line", "runs", "mean_gain_s", "median_gain_s", "max_gain_s")


def line_delay_daily(delays: DataFrame, routes: DataFrame, on_time_min: float = 5.0) -> DataFrame:
    """Terminal punctuality per service date and line: trips, on-time count, mean and worst delay."""
    daily = delays.groupBy("start_date", "route_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("delay_min") <= on_time_min, 1)).alias("on_time"),
        F.avg("delay_min").alias("mean_delay_min"), F.max("delay_min").alias("max_delay_min"))
    lines = routes.select("route_id", F.col("route_long_name").alias("Line"))
    return daily.join(lines, "route_id", "left").select(
        "start_date", "route_id", "Line", "trips", "on_time", "mean_delay_min", "max_delay_min")


def live_vs_scheduled_travel(rt_entities: DataFrame, stop_times: DataFrame, trips: DataFrame, calendar: DataFrame,
                             calendar_dates: DataFrame, terminal_ids=DEFAULT_TERMINAL_IDS) -> DataFrame:
    """Live minutes to the terminal against the fastest timetable ride from the same stop and line that day."""
    live = live_travel_times(rt_entities, terminal_ids)
    feed_day = snapshot_feed_times(rt_entities).select(
        "snapshot_id", local_date(F.col("feed_timestamp"), LOCAL_ZONE).alias("service_date"))
    live = live.join(feed_day, "snapshot_id")
    # Days come from the snapshots' feed times (cheap), not from the live rows, so the size check of the
    # running services does not compute the live summary a second time.
    days = feed_day.select("service_date").distinct()
    running = broadcast_within(services_running(days, calendar, calendar_dates).select("service_date", "service_id"),
                               MAX_BROADCAST_SERVICE_DAYS)
    legs = scheduled_legs(timetable_calls_clean(stop_times, trips), terminal_ids)
    fastest_per_pattern = legs.groupBy("service_id", "origin_stop_id", "route_id").agg(
        F.min("travel_min").alias("travel_min"))
    fastest = fastest_per_pattern.join(running, "service_id").groupBy(
        "service_date", F.col("origin_stop_id").alias("Origin_Stop_ID"), F.col("route_id").alias("Line")).agg(
        F.min("travel_min").alias("scheduled_min"))
    joined = live.join(fastest, ["service_date", "Origin_Stop_ID", "Line"])
    return joined.select("snapshot_id", "Origin_Stop_ID", "Line", "service_date", "Live_Travel_Min", "scheduled_min",
                         (F.col("Live_Travel_Min") - F.col("scheduled_min")).alias("extra_min"))
