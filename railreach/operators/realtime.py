"""Realtime snapshots: flattening to stop updates, terminal arrivals and live minutes to the terminal."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railreach.operators.common import terminal_filter, with_terminal_flag

UPDATE_COLUMNS = [
    "snapshot_id", "feed_timestamp", "entity_id", "update_pos", "trip_id", "route_id", "stop_sequence", "stop_id",
    "predicted_arrival", "predicted_departure",
]


def _set_time(event: str):
    """Epoch seconds of a stop-time event, null when the event is missing or its time is 0 (unset)."""
    t = F.col(f"u.{event}.time")
    return F.when(t != 0, t)


def flatten_updates(rt_entities: DataFrame) -> DataFrame:
    """One row per (snapshot, entity, position in its update list), with the trip's start_date.

    Entities without a trip update give no rows. Copies of an entity within a snapshot, and snapshots
    delivered twice, are identical, so one copy per (snapshot_id, entity_id) is kept before exploding.
    """
    entities = (
        rt_entities.where(F.col("trip_update").isNotNull())
        .select("snapshot_id", "feed_timestamp", "entity_id", "trip_update")
        .dropDuplicates(["snapshot_id", "entity_id"])
    )
    exploded = entities.select(
        "snapshot_id", "feed_timestamp", "entity_id",
        F.col("trip_update.trip.trip_id").alias("trip_id"),
        F.col("trip_update.trip.route_id").alias("route_id"),
        F.col("trip_update.trip.start_date").alias("start_date"),
        F.posexplode("trip_update.stop_time_update").alias("update_pos", "u"),
    )
    return exploded.select(
        "snapshot_id", "feed_timestamp", "entity_id", F.col("update_pos").cast("int").alias("update_pos"),
        "trip_id", "route_id", "start_date",
        F.col("u.stop_sequence").alias("stop_sequence"), F.col("u.stop_id").alias("stop_id"),
        _set_time("arrival").alias("predicted_arrival"), _set_time("departure").alias("predicted_departure"),
    )


def stop_updates_flatten(rt_entities: DataFrame) -> DataFrame:
    """Predicted stop updates, one row per (snapshot_id, entity_id, update_pos); untimed updates are kept."""
    return flatten_updates(rt_entities).select(*UPDATE_COLUMNS)


def update_time(missing_arrival: str = "departure"):
    """The time an update stands for.

    ``"departure"``: the arrival, else the departure (both ignoring unset values).
    ``"zero"``: the arrival with an unset arrival read as epoch 0 (parity with files that read it so).
    """
    if missing_arrival == "zero":
        return F.coalesce(F.col("predicted_arrival"), F.lit(0).cast("long"))
    if missing_arrival == "departure":
        return F.coalesce(F.col("predicted_arrival"), F.col("predicted_departure"))
    raise ValueError(f"unknown missing_arrival rule: {missing_arrival}")


def timed_updates(updates: DataFrame, missing_arrival: str = "departure") -> DataFrame:
    """Updates with a time (column ``t``); those with neither arrival nor departure are dropped."""
    has_time = F.col("predicted_arrival").isNotNull() | F.col("predicted_departure").isNotNull()
    return updates.where(has_time).withColumn("t", update_time(missing_arrival))


def destination_arrivals(updates: DataFrame, terminal_ids) -> DataFrame:
    """Each trip's distinct predicted terminal times per snapshot; route is the smallest as text."""
    timed = terminal_filter(timed_updates(updates), "stop_id", terminal_ids)
    return timed.groupBy("snapshot_id", "trip_id", F.col("t").alias("arrival_epoch")).agg(
        F.min("route_id").alias("route_id")).select("snapshot_id", "trip_id", "route_id", "arrival_epoch")


def live_travel_summary(updates: DataFrame, terminal_ids, missing_arrival: str = "departure") -> DataFrame:
    """Least live minutes to the terminal per (snapshot, origin stop, route), unranked.

    Each update is paired with the terminal arrivals of its snapshot and trip that come strictly later.
    Only the earliest such arrival matters for every minimum taken, so it is found with a range window
    rather than by emitting all pairs: ordered by time descending, the frame from the start up to one second
    before the current time holds exactly the later updates, and a frame that only grows is aggregated in one
    incremental pass. A trip with many terminal rows, or the pool of updates with an empty trip id, costs a
    sort instead of a quadratic join. The three minima may come from different trips.
    """
    timed = with_terminal_flag(timed_updates(updates, missing_arrival), "stop_id", terminal_ids)
    timed = timed.withColumn("terminal_t", F.when(F.col("is_terminal"), F.col("t")))
    later = (Window.partitionBy("snapshot_id", "trip_id").orderBy(F.col("t").desc())
             .rangeBetween(Window.unboundedPreceding, -1))
    paired = timed.withColumn("next_terminal", F.min("terminal_t").over(later)).where(F.col("next_terminal").isNotNull())
    return paired.groupBy("snapshot_id", "stop_id", "route_id").agg(
        F.min("t").alias("origin_epoch"),
        F.min("next_terminal").alias("terminal_epoch"),
        F.min((F.col("next_terminal") - F.col("t")) / 60.0).alias("Live_Travel_Min"),
    )


def latest_stop_predictions(updates: DataFrame) -> DataFrame:
    """Current prediction per (start_date, trip_id, stop_sequence): newest feed wins, then larger snapshot_id.

    Needs ``flatten_updates`` output (with start_date). Only updates with a non-empty trip id and a time.
    """
    usable = updates.where(
        F.col("trip_id").isNotNull() & (F.col("trip_id") != "")
        & (F.col("predicted_arrival").isNotNull() | F.col("predicted_departure").isNotNull()))
    return newest_per_identity(usable)


PREDICTION_COLUMNS = [
    "start_date", "trip_id", "stop_sequence", "stop_id", "route_id", "predicted_arrival", "predicted_departure",
    "feed_timestamp", "snapshot_id",
]
IDENTITY = ["start_date", "trip_id", "stop_sequence"]


def newest_per_identity(rows: DataFrame) -> DataFrame:
    """Keep, per identity, the row with the greatest (feed_timestamp, snapshot_id). Order-independent and
    idempotent, so it serves both as the batch job and as the merge of a stored table with new rows."""
    value = F.struct(*[c for c in PREDICTION_COLUMNS if c not in IDENTITY])
    best = rows.groupBy(*IDENTITY).agg(F.max_by(value, F.struct("feed_timestamp", "snapshot_id")).alias("v"))
    return best.select(*IDENTITY, *[F.col(f"v.{c}").alias(c) for c in PREDICTION_COLUMNS if c not in IDENTITY]).select(
        *PREDICTION_COLUMNS)
