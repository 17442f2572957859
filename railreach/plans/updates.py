"""Reports from the log of call predictions: how far predictions miss, and how long trains stand at a stop.

An update is one prediction for a call, which is a trip's stop on one service date. Updates sent twice count once, and the
order in which they arrive doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CALL = ["start_date", "trip_id", "stop_sequence"]


def lower_median(column: str) -> F.Column:
    """The exact median, the lower of the two middle values of an even number.

    Values are counted in every task first, so a group sends each distinct value once, however many rows it has.
    """
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {column})")


def distinct_updates(rt_updates: DataFrame) -> DataFrame:
    """Updates of known trips; a time of 0 means that it isn't set, and becomes null."""
    times = {c: F.when(F.col(c) != 0, F.col(c)) for c in ("arrival_time", "departure_time")}
    return rt_updates.where("trip_id <> ''").withColumns(times).dropDuplicates(["update_id"])


def newest_per_call(updates: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of each call's newest update, by feed_timestamp and then update_id."""
    newest = F.max_by(F.struct(*columns), F.struct("feed_timestamp", "update_id")).alias("newest")
    return updates.groupBy(*CALL).agg(newest).select(*CALL, "newest.*")


def prediction_accuracy(rt_updates: DataFrame, step_min: int = 10) -> DataFrame:
    """How far arrival predictions miss, per line and by how long before the arrival they were made.

    A call's actual arrival is that of its newest update, if this was made after the train came. Earlier updates are measured
    against it, in seconds; below 0 means that the train came later than predicted.
    """
    updates = distinct_updates(rt_updates).where("arrival_time IS NOT NULL")
    arrived = newest_per_call(updates, "feed_timestamp", "arrival_time").where("feed_timestamp >= arrival_time")
    made = updates.select(*CALL, "route_id", F.col("feed_timestamp").alias("made_at"), F.col("arrival_time").alias("predicted"))
    early = made.join(arrived, CALL).where("made_at < arrival_time")
    errors = early.select(
        F.col("route_id").alias("Line"), (F.col("predicted") - F.col("arrival_time")).alias("error"),
        (F.floor((F.col("arrival_time") - F.col("made_at")) / (60 * step_min)) * step_min).cast("int").alias("lead_from_min"))
    return errors.groupBy("Line", "lead_from_min").agg(
        F.count(F.lit(1)).alias("predictions"), F.avg("error").alias("mean_error_s"),
        F.avg(F.abs("error")).alias("mean_abs_error_s"), F.max(F.abs("error")).alias("max_abs_error_s"))


def stop_dwell_live(rt_updates: DataFrame) -> DataFrame:
    """Seconds that trains stand at each stop, per line, from the newest update of each call that states both times."""
    whole = distinct_updates(rt_updates).where("departure_time >= arrival_time")
    calls = newest_per_call(whole, "stop_id", "route_id", "arrival_time", "departure_time").select(
        "stop_id", F.col("route_id").alias("Line"), (F.col("departure_time") - F.col("arrival_time")).alias("dwell"))
    return calls.groupBy("stop_id", "Line").agg(
        F.count(F.lit(1)).alias("calls"), F.avg("dwell").alias("mean_dwell_s"), lower_median("dwell").alias("median_dwell_s"),
        F.max("dwell").alias("max_dwell_s"))
