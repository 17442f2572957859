"""What changes in a static feed from one download to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def timetable_changes(feeds: DataFrame) -> DataFrame:
    """Trips added, removed or changed between successive downloads of each feed, from the rows of ``read_feeds``.

    A trip changed if its routes and services or its calls differ as sets; the order of rows, repeated rows and the order of
    columns don't matter. ``calls`` and ``previous_calls`` count its distinct calls, 0 where the trip is absent.
    """
    in_order = W.partitionBy("feed_id").orderBy("fetched_at", "archive_id")
    accepted = feeds.where("member = 'feed'").select("feed_id", "archive_id", "fetched_at").distinct()
    pairs = accepted.select("feed_id", "archive_id", F.lag("archive_id").over(in_order).alias("previous_archive_id"))
    pairs = pairs.where("previous_archive_id is not null")

    runs = F.when(F.col("member") == "trips", F.struct("route_id", "service_id"))
    calls = F.when(F.col("member") == "stop_times", F.struct("stop_sequence", "stop_id", "arrival_time", "departure_time"))
    trips = feeds.where("member in ('trips', 'stop_times') and trip_id is not null").groupBy("archive_id", "trip_id").agg(
        F.sort_array(F.collect_set(runs)).alias("runs"), F.sort_array(F.collect_set(calls)).alias("calls"),
    ).where(F.size("runs") > 0)

    newer = pairs.join(trips, "archive_id").select("archive_id", "trip_id", F.struct("runs", "calls").alias("new"))
    older = pairs.select("archive_id", "previous_archive_id").join(trips.withColumnRenamed("archive_id", "previous_archive_id"), "previous_archive_id")
    older = older.select("archive_id", "trip_id", F.struct("runs", "calls").alias("old"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    differing = newer.join(older, ["archive_id", "trip_id"], "full_outer").where(~F.col("new").eqNullSafe(F.col("old")))
    return differing.join(pairs, "archive_id").select(
        "archive_id", "trip_id", "feed_id", "previous_archive_id", change.alias("change"),
        _count("new").alias("calls"), _count("old").alias("previous_calls"),
    )


def _count(side: str):
    return F.when(F.col(side).isNull(), 0).otherwise(F.size(f"{side}.calls")).cast("long")
