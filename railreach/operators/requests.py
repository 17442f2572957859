"""Commute requests: parsing of the arrive-by date and time, and the rejects list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railreach.functions import address_key, parse_request_date, parse_request_time

REJECT_REASONS = ("no_address", "bad_date", "bad_time", "no_geocode")


class RejectedRequestsError(RuntimeError):
    """Raised in strict mode when at least one request cannot be answered."""


def request_deadline(requests: DataFrame) -> DataFrame:
    """One row per request_id with address key, date, deadline and reason.

    Resent requests are exact copies, so ``distinct`` (a hash aggregation on the row) removes them.
    """
    one = requests.select("request_id", "address", "target_date", "target_time").distinct()
    date = parse_request_date(F.col("target_date"))
    deadline = parse_request_time(F.col("target_time"))
    return one.select(
        "request_id",
        address_key(F.col("address")).alias("address_key"),
        date.alias("target_date"),
        deadline.alias("deadline_min"),
        F.when(date.isNull(), "bad_date").when(deadline.isNull(), "bad_time").alias("reason"),
    )


def request_rejects(deadlines: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Every request that cannot be answered, with the first failing reason (address, date, time, geocode)."""
    keys = gazetteer.select("address_key", F.lit(True).alias("_geocoded"))
    checked = deadlines.join(keys, "address_key", "left")
    reason = (
        F.when(F.col("address_key").isNull(), "no_address")
        .when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("_geocoded").isNull(), "no_geocode")
    )
    return checked.select("request_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def raise_if_rejected(rejects: DataFrame) -> None:
    """Strict mode: fail the run when any request was rejected."""
    first = rejects.limit(1).collect()
    if first:
        raise RejectedRequestsError(f"requests were rejected, e.g. {first[0]['request_id']} ({first[0]['reason']})")
