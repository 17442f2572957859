"""Live jobs over stored realtime snapshots: minutes to the terminal, run checks and feed lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railreach import DEFAULT_TERMINAL_IDS, LOCAL_ZONE
from railreach.functions import local_wall
from railreach.operators import realtime as rt
from railreach.operators.common import terminal_filter
from railreach.operators.ranking import rank_within
from railreach.plans.updates import lower_median

LIVE_COLUMNS = ["snapshot_id", "rank", "Origin_Stop_ID", "Line", "Departure_Time", "Arrival_GCT", "Live_Travel_Min"]


def rank_live(summary: DataFrame, k: int | None = None) -> DataFrame:
    """Rank per snapshot by live minutes, ties by origin stop then line; times become instants."""
    named = summary.select(
        "snapshot_id", F.col("stop_id").alias("Origin_Stop_ID"), F.col("route_id").alias("Line"),
        F.timestamp_seconds("origin_epoch").alias("Departure_Time"),
        F.timestamp_seconds("terminal_epoch").alias("Arrival_GCT"), "Live_Travel_Min")
    order = [F.col(c).asc_nulls_last() for c in ("Live_Travel_Min", "Origin_Stop_ID", "Line")]
    return rank_within(named, ["snapshot_id"], order, k).select(*LIVE_COLUMNS)


def live_travel_times(rt_entities: DataFrame, terminal_ids=DEFAULT_TERMINAL_IDS, missing_arrival: str = "departure",
                      k: int | None = None) -> DataFrame:
    """Fastest live minutes from each stop and line to the terminal, ranked within each snapshot.

    ``missing_arrival="zero"`` reads an unset arrival as epoch 0, for parity with files produced that way.
    """
    updates = rt.stop_updates_flatten(rt_entities)
    return rank_live(rt.live_travel_summary(updates, terminal_ids, missing_arrival), k)


def live_travel_rejects(rt_entities: DataFrame, terminal_ids=DEFAULT_TERMINAL_IDS) -> DataFrame:
    """Snapshots that cannot give live times: 'empty' (no timed update) or 'no_terminal' (no terminal arrival)."""
    snapshots = rt_entities.select("snapshot_id").distinct()
    timed = rt.timed_updates(rt.stop_updates_flatten(rt_entities))
    with_time = timed.select("snapshot_id").distinct().withColumn("_timed", F.lit(True))
    with_terminal = terminal_filter(timed, "stop_id", terminal_ids).select("snapshot_id").distinct().withColumn(
        "_terminal", F.lit(True))
    checked = snapshots.join(with_time, "snapshot_id", "left").join(with_terminal, "snapshot_id", "left")
    reason = F.when(F.col("_timed").isNull(), "empty").when(F.col("_terminal").isNull(), "no_terminal")
    return checked.select("snapshot_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def snapshot_feed_times(rt_entities: DataFrame) -> DataFrame:
    """Each snapshot's feed time. Where its rows disagree, the least counts: later ones come from copies sent again."""
    return rt_entities.groupBy("snapshot_id").agg(F.min("feed_timestamp").alias("feed_timestamp"))


def live_travel_by_hour(live: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Live minutes per origin stop, line and local clock hour of the departure: least, median, mean and greatest.

    When clocks go back, the repeated hour is one group, as a clock on the wall shows it.
    """
    hour = F.hour(local_wall(F.unix_seconds("Departure_Time"), zone)).alias("hour")
    return live.groupBy("Origin_Stop_ID", "Line", hour).agg(
        F.count(F.lit(1)).alias("snapshots"), F.min("Live_Travel_Min").alias("min_min"),
        lower_median("Live_Travel_Min").alias("median_min"), F.avg("Live_Travel_Min").alias("mean_min"),
        F.max("Live_Travel_Min").alias("max_min"))


def live_travel_quantiles(live: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per origin stop and line over all snapshots: row count, exact minimum, approximate median and p90."""
    q = F.percentile_approx("Live_Travel_Min", [0.5, 0.9], accuracy)
    agg = live.groupBy("Origin_Stop_ID", "Line").agg(
        F.count(F.lit(1)).alias("snapshots"), F.min("Live_Travel_Min").alias("min_min"), q.alias("q"))
    return agg.select("Origin_Stop_ID", "Line", "snapshots", "min_min", F.col("q")[0].alias("p50_min"),
                      F.col("q")[1].alias("p90_min"))


def _lag_seconds(first_received, feed_timestamp):
    return F.floor((F.unix_micros(first_received) - feed_timestamp * 1_000_000) / 1_000_000).cast("long")


def feed_counts(rt_entities: DataFrame, terminal_ids=DEFAULT_TERMINAL_IDS) -> DataFrame:
    """Run checks per snapshot: entities, trip updates, stop updates, timed updates, terminal arrivals, lag."""
    per_snapshot = rt_entities.groupBy("snapshot_id").agg(
        F.min("feed_timestamp").alias("feed_timestamp"),
        F.countDistinct("entity_id").alias("entities"),
        F.countDistinct(F.when(F.col("trip_update").isNotNull(), F.col("entity_id"))).alias("trip_updates"),
        F.min("received_at").alias("_first"),
    )
    updates = rt.stop_updates_flatten(rt_entities)
    timed = F.col("predicted_arrival").isNotNull() | F.col("predicted_departure").isNotNull()
    terminal = F.col("stop_id").isin(list(terminal_ids)) if not isinstance(terminal_ids, DataFrame) else None
    if terminal is None:
        updates = updates.join(terminal_ids.select("stop_id", F.lit(True).alias("_t")).distinct(), "stop_id", "left")
        terminal = F.col("_t").isNotNull()
    update_counts = updates.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("stop_updates"),
        F.count(F.when(timed, 1)).alias("timed_updates"),
        F.count(F.when(timed & terminal, 1)).alias("terminal_arrivals"),
    )
    out = per_snapshot.join(update_counts, "snapshot_id", "left")
    return out.select(
        "snapshot_id", "feed_timestamp", "entities", "trip_updates",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("stop_updates", "timed_updates", "terminal_arrivals")],
        _lag_seconds(F.col("_first"), F.col("feed_timestamp")).alias("lag_s"),
    )


def late_snapshot_report(rt_entities: DataFrame, allowed_lag_s: int = 3600) -> DataFrame:
    """Snapshots that landed more than ``allowed_lag_s`` after their feed time, or were delivered twice."""
    per_entity = rt_entities.groupBy("snapshot_id", "entity_id").agg(F.count(F.lit(1)).alias("n"))
    deliveries = per_entity.groupBy("snapshot_id").agg(F.max("n").alias("deliveries"))
    times = rt_entities.groupBy("snapshot_id").agg(
        F.min("feed_timestamp").alias("feed_timestamp"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))
    out = times.join(deliveries, "snapshot_id")
    late = F.unix_micros("first_received") - F.col("feed_timestamp") * 1_000_000 > allowed_lag_s * 1_000_000
    return out.where(late | (F.col("deliveries") > 1)).select(
        "snapshot_id", "feed_timestamp", "first_received", "last_received",
        _lag_seconds(F.col("first_received"), F.col("feed_timestamp")).alias("lag_s"), "deliveries")


def terminal_stop_ids(stops: DataFrame, rt_entities: DataFrame, text: str = "Central Union Terminal") -> DataFrame:
    """Stop ids standing for the terminal: realtime ids containing ``text`` (case-sensitive), or stops whose
    name equals ``text`` ignoring case and outer blanks."""
    by_id = (rt.stop_updates_flatten(rt_entities).select("stop_id").where(F.instr(F.col("stop_id"), text) > 0)
             .distinct().withColumn("by_id", F.lit(True)))
    wanted = text.strip().lower()
    by_name = (stops.where(F.lower(F.trim(F.col("stop_name"))) == F.lit(wanted)).select("stop_id").distinct()
               .withColumn("by_name", F.lit(True)))
    both = by_id.join(by_name, "stop_id", "full")
    return both.select("stop_id", F.coalesce("by_id", F.lit(False)).alias("by_id"),
                       F.coalesce("by_name", F.lit(False)).alias("by_name"))


def realtime_unknown_trips(rt_entities: DataFrame, trips: DataFrame) -> DataFrame:
    """Per snapshot, realtime trip ids absent from the timetable, with update count and smallest route."""
    updates = rt.stop_updates_flatten(rt_entities)
    unknown = updates.join(trips.select("trip_id"), "trip_id", "left_anti")
    return unknown.groupBy("snapshot_id", "trip_id").agg(
        F.min("route_id").alias("route_id"), F.count(F.lit(1)).alias("updates")).select(
        "snapshot_id", "trip_id", "route_id", "updates")
