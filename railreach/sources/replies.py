"""Stored geocoder and router replies turned into lookup tables, plus a quarantine of unusable ones.

Bodies are parsed once with ``try_parse_json`` into a VARIANT, so a cut-off or non-JSON body is null
instead of failing the job, and fields are read with ``try_variant_get``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railreach.functions import address_key

#: How the parser names whole and decimal numbers.
NUMERIC_KINDS = "^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"
LEG_KEYS = ["origin_lat_e6", "origin_lon_e6", "dest_lat_e6", "dest_lon_e6"]
LEG_SCHEMA = (
    "origin_lat_e6 bigint, origin_lon_e6 bigint, dest_lat_e6 bigint, dest_lon_e6 bigint, distance_m double, duration_s double, "
    "requested_at timestamp")
PLACE_SCHEMA = "address_key string, lat double, lon double, lat_e6 bigint, lon_e6 bigint, requested_at timestamp"


def leg_text():
    """An origin and destination as 'lat,lon;lat,lon' in micro-degrees."""
    return F.format_string("%d,%d;%d,%d", *LEG_KEYS)


def _micro_degrees(text):
    """Whole micro-degrees of decimal text, halves away from zero, computed in exact decimal arithmetic."""
    return (F.round(text.try_cast("decimal(38,18)"), 6) * F.lit(1000000)).cast("bigint")


def parse_geocode_replies(responses: DataFrame) -> DataFrame:
    """One row per reply with its address key, first-candidate coordinates and a reject reason (or null)."""
    doc = F.try_parse_json("body")
    first = F.try_variant_get(doc, "$[0]", "variant")
    lat_text = F.try_variant_get(first, "$.lat", "string")
    lon_text = F.try_variant_get(first, "$.lon", "string")
    parsed = responses.select(
        "address", "requested_at", "status",
        address_key(F.col("address")).alias("address_key"),
        doc.alias("doc"),
        F.try_variant_get(doc, "$", "array<variant>").alias("candidates"),
        lat_text.try_cast("double").alias("lat"),
        lon_text.try_cast("double").alias("lon"),
        _micro_degrees(lat_text).alias("lat_e6"),
        _micro_degrees(lon_text).alias("lon_e6"),
    )
    reason = (
        F.when(F.col("status") != 200, "http_error")
        .when(F.col("doc").isNull() | F.expr("is_variant_null(doc)"), "bad_json")
        .when(F.coalesce(F.size("candidates"), F.lit(0)) == 0, "no_result")
        .when(F.col("lat").isNull() | F.col("lon").isNull() | F.col("lat_e6").isNull() | F.col("lon_e6").isNull(), "bad_value")
    )
    return parsed.withColumn("reason", reason).drop("doc", "candidates")


def parse_route_replies(responses: DataFrame) -> DataFrame:
    """One row per router reply with the first route's metres and seconds and a reject reason (or null)."""
    doc = F.try_parse_json("body")
    parsed = responses.select(
        *LEG_KEYS, "requested_at", "status",
        doc.alias("doc"),
        F.try_variant_get(doc, "$.routes", "array<variant>").alias("routes"),
        F.try_variant_get(doc, "$.routes[0].distance", "double").alias("distance_m"),
        F.try_variant_get(doc, "$.routes[0].duration", "double").alias("duration_s"),
        F.schema_of_variant(F.try_variant_get(doc, "$.routes[0].distance", "variant")).alias("distance_kind"),
        F.schema_of_variant(F.try_variant_get(doc, "$.routes[0].duration", "variant")).alias("duration_kind"),
    )
    # Numbers in quotes and true or false could be read as numbers too, but routers send them only in broken replies.
    numbers = F.col("distance_kind").rlike(NUMERIC_KINDS) & F.col("duration_kind").rlike(NUMERIC_KINDS)
    reason = (
        F.when(F.col("status") >= 400, "http_error")
        .when(F.col("doc").isNull() | F.expr("is_variant_null(doc)"), "bad_json")
        .when(F.coalesce(F.size("routes"), F.lit(0)) == 0, "no_result")
        .when(F.col("distance_m").isNull() | F.col("duration_s").isNull() | ~numbers, "bad_value")
    )
    return parsed.withColumn("reason", reason).drop("doc", "routes", "distance_kind", "duration_kind")


def usable_places(responses: DataFrame) -> DataFrame:
    """Geocoder replies that give an address its coordinates."""
    return parse_geocode_replies(responses).where(F.col("reason").isNull() & F.col("address_key").isNotNull())


def geocode_gazetteer(responses: DataFrame) -> DataFrame:
    """One current coordinate pair per address key, from its latest usable reply."""
    return newest_places(usable_places(responses))


def newest_places(usable: DataFrame) -> DataFrame:
    """The latest row per address key.

    Ties on ``requested_at`` go to the larger lat, then the larger lon. ``max_by`` over a struct keeps it a
    single hash aggregation with a map-side partial step, so a hot address does not gather its rows in
    one task.
    """
    order = F.struct("requested_at", "lat", "lon")
    value = F.struct("lat", "lon", "lat_e6", "lon_e6", "requested_at")
    latest = usable.groupBy("address_key").agg(F.max_by(value, order).alias("v"))
    return latest.select("address_key", "v.lat", "v.lon", "v.lat_e6", "v.lon_e6", "v.requested_at")


def usable_legs(responses: DataFrame) -> DataFrame:
    """Router replies that give a distance and a duration."""
    return parse_route_replies(responses).where(F.col("reason").isNull())


def drive_legs_latest(responses: DataFrame) -> DataFrame:
    """One current driving distance and duration per origin and destination (latest usable reply)."""
    return newest_legs(usable_legs(responses))


def newest_legs(usable: DataFrame) -> DataFrame:
    """The latest row per origin and destination; ties on ``requested_at`` go to the smaller distance, then duration."""
    order = F.struct(F.col("requested_at"), (-F.col("distance_m")).alias("neg_distance"), (-F.col("duration_s")).alias("neg_duration"))
    value = F.struct("distance_m", "duration_s", "requested_at")
    latest = usable.groupBy(*LEG_KEYS).agg(F.max_by(value, order).alias("v"))
    return latest.select(*LEG_KEYS, "v.distance_m", "v.duration_s", "v.requested_at")


def response_rejects(geocode_responses: DataFrame, route_responses: DataFrame) -> DataFrame:
    """Every unusable reply row with its source, key and first failing reason; repeated rows stay repeated."""
    geo = (
        parse_geocode_replies(geocode_responses)
        .where(F.col("reason").isNotNull())
        .select(F.lit("geocode").alias("source"), F.col("address").alias("reply_key"), "requested_at", "status", "reason")
    )
    route = (
        parse_route_replies(route_responses)
        .where(F.col("reason").isNotNull())
        .select(
            F.lit("route").alias("source"),
            leg_text().alias("reply_key"),
            "requested_at", "status", "reason",
        )
    )
    return geo.unionByName(route)

