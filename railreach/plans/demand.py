"""Demand analytics over commute requests: popular addresses, volume by deadline, geocode coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railreach import LOCAL_ZONE
from railreach.functions import address_key, local_date
from railreach.operators.requests import request_deadline
from railreach.sources.replies import geocode_gazetteer


def _requests_with_key(requests: DataFrame) -> DataFrame:
    one = requests.select("request_id", "address", "submitted_at").distinct()
    return one.select("request_id", "submitted_at", address_key(F.col("address")).alias("address_key")).where(
        F.col("address_key").isNotNull())


def address_demand_top_k(requests: DataFrame, k: int = 20) -> DataFrame:
    """The k address keys with most requests (ties by key), ranked from 0.

    Counting is a partial-then-final hash aggregation, so a hot address is pre-counted on every
    executor; the top-k is a bounded ``TakeOrderedAndProject`` and only k rows reach the final ranking.
    """
    counts = _requests_with_key(requests).groupBy("address_key").agg(F.count(F.lit(1)).alias("requests"))
    top = counts.orderBy(F.col("requests").desc(), F.col("address_key").asc()).limit(k)
    w = Window.orderBy(F.col("requests").desc(), F.col("address_key").asc())
    return top.select((F.row_number().over(w) - 1).cast("int").alias("rank"), "address_key", "requests")


def request_volume_by_deadline(requests: DataFrame) -> DataFrame:
    """Valid requests per target date and arrive-by hour, with distinct address keys."""
    valid = request_deadline(requests).where(F.col("reason").isNull())
    return valid.groupBy("target_date", F.floor(F.col("deadline_min") / 60).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("address_key").alias("distinct_addresses"))


def approx_distinct_addresses_daily(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per New York submission day: exact request count and a HyperLogLog++ estimate of distinct addresses.

    ``approx_count_distinct`` merges fixed-size sketches map-side, so no day's keys are gathered in one task.
    """
    keyed = _requests_with_key(requests).withColumn(
        "submit_date", local_date(F.unix_seconds("submitted_at"), LOCAL_ZONE))
    return keyed.groupBy("submit_date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("address_key", rsd).alias("distinct_addresses"))


def request_rejects_daily(rejects: DataFrame, requests: DataFrame) -> DataFrame:
    """Rejected requests per New York submission day and reason, with their share of all requests of that day."""
    days = requests.select("request_id", local_date(F.unix_seconds("submitted_at"), LOCAL_ZONE).alias("submit_date")).distinct()
    marked = days.join(rejects, "request_id", "left").groupBy("submit_date", "reason").agg(F.count(F.lit(1)).alias("rejects"))
    # One row for each day and reason is left, and one for the requests without a reason.
    total = F.sum("rejects").over(Window.partitionBy("submit_date"))
    return marked.withColumn("requests", total).where("reason IS NOT NULL").select(
        "submit_date", "reason", "rejects", "requests", (F.col("rejects") / F.col("requests")).alias("share"))


def geocode_coverage(requests: DataFrame, geocode_responses: DataFrame) -> DataFrame:
    """Per address key: requests, whether it is geocoded, reply attempts and the latest reply's status."""
    demand = _requests_with_key(requests).groupBy("address_key").agg(F.count(F.lit(1)).alias("requests"))
    geocoded = geocode_gazetteer(geocode_responses).select("address_key", F.lit(True).alias("geocoded"))
    attempts = geocode_responses.select(address_key(F.col("address")).alias("address_key"), "requested_at", "status") \
        .where(F.col("address_key").isNotNull()).groupBy("address_key").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("status", F.struct("requested_at", "status")).alias("last_status"))
    out = demand.join(geocoded, "address_key", "left").join(attempts, "address_key", "left")
    return out.select("address_key", "requests", F.coalesce("geocoded", F.lit(False)).alias("geocoded"),
                      F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "last_status")
