"""Commute rankings: nearest stations by driving distance, and best station by drive plus train time.

Plan shape (both rankings): requests are reduced to distinct origins first. Each origin meets its drive
legs by an equi-join on the origin's micro-degree key, and the legs meet the station side (a small,
size-checked broadcast) on the destination key. The ranking window runs once per distinct origin, not once
per request, and only then is the ranked list joined back to the requests that share the origin. That last
join carries the hot-address skew (a few addresses account for many requests); adaptive execution splits
the skewed request partitions while the per-origin list is replicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railreach.functions import METRES_PER_MILE, round_like_python
from railreach.operators.common import broadcast_within, materialize
from railreach.operators.ranking import rank_within
from railreach.operators.requests import request_deadline
from railreach.operators.stations import station_name_match, station_name_match_exact_first
from railreach.sources.replies import LEG_KEYS
from railreach.sources.train_times import train_times_load

ORIGIN_KEYS = ["origin_lat_e6", "origin_lon_e6"]
DEST_KEYS = ["dest_lat_e6", "dest_lon_e6"]
# Stations (or located train rows) per feed; the station side of the legs join is broadcast up to this.
MAX_BROADCAST_STATIONS = 500_000

NEAREST_COLUMNS = ["request_id", "rank", "Station", "Line", "Distance_mi", "Duration_min"]
COMMUTE_COLUMNS = [
    "request_id", "rank", "Station", "Line", "Drive_Min", "Drive_Km", "Train_Travel_Min", "Scheduled_Departure",
    "Scheduled_Arrival", "Total_Travel_Min",
]


def micro_degrees(col) -> F.Column:
    """Whole micro-degrees of a coordinate in degrees."""
    return F.round(col * 1_000_000).cast("bigint")


def request_origins(deadlines: DataFrame, gazetteer: DataFrame, require_valid_time: bool) -> DataFrame:
    """Requests with their origin key, date and deadline, for requests whose address resolves; optionally only valid date and time."""
    req = deadlines.where(F.col("address_key").isNotNull())
    if require_valid_time:
        req = req.where(F.col("reason").isNull())
    geo = gazetteer.select("address_key", F.col("lat_e6").alias("origin_lat_e6"), F.col("lon_e6").alias("origin_lon_e6"))
    return req.join(geo, "address_key").select("request_id", "address_key", "target_date", "deadline_min", *ORIGIN_KEYS)


def _origin_legs(origins: DataFrame, legs: DataFrame) -> DataFrame:
    distinct_origins = origins.select(*ORIGIN_KEYS).distinct()
    return legs.select(*LEG_KEYS, "distance_m", "duration_s").join(distinct_origins, ORIGIN_KEYS, "left_semi")


def _expand_to_requests(origins: DataFrame, per_origin: DataFrame, columns: list[str]) -> DataFrame:
    return origins.select("request_id", *ORIGIN_KEYS).join(per_origin, ORIGIN_KEYS).select(*columns)


def searchable_stations(catalog: DataFrame) -> DataFrame:
    """Complete catalog rows keyed by destination micro-degrees."""
    return catalog.where("complete").select(
        F.col("stop_name").alias("Station"), "Line",
        micro_degrees(F.col("stop_lat")).alias("dest_lat_e6"), micro_degrees(F.col("stop_lon")).alias("dest_lon_e6"))


def nearest_per_origin(origins: DataFrame, legs: DataFrame, catalog: DataFrame, k: int | None = None) -> DataFrame:
    """Stations ranked by driving distance for each distinct origin (rank from 0)."""
    # The catalog aggregates every timetable call; materializing its small result lets the size check and
    # the join read it instead of aggregating the calls twice.
    stations = broadcast_within(materialize(searchable_stations(catalog)), MAX_BROADCAST_STATIONS)
    rows = _origin_legs(origins, legs).join(stations, DEST_KEYS).select(
        *ORIGIN_KEYS, "Station", "Line",
        round_like_python(F.col("distance_m") / METRES_PER_MILE, 2).alias("Distance_mi"),
        round_like_python(F.col("duration_s") / 60.0, 1).alias("Duration_min"),
    )
    order = [F.col(c).asc_nulls_last() for c in ("Distance_mi", "Station", "Line", "Duration_min")]
    return rank_within(rows, ORIGIN_KEYS, order, k)


def nearest_stations(requests: DataFrame, gazetteer: DataFrame, legs: DataFrame, catalog: DataFrame,
                     k: int | None = None) -> DataFrame:
    """Per request, served stations ranked by driving distance from its geocoded address."""
    return _expand_to_requests(*nearest_by_origin(requests, gazetteer, legs, catalog, k), NEAREST_COLUMNS)


def nearest_by_origin(requests: DataFrame, gazetteer: DataFrame, legs: DataFrame, catalog: DataFrame,
                      k: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Requests with their origins, and each origin's served stations ranked by driving distance.

    Every request with a resolvable address counts, whatever its date and time.
    """
    origins = request_origins(request_deadline(requests), gazetteer, require_valid_time=False)
    return origins, nearest_per_origin(origins, legs, catalog, k)


def nearest_station_by_line(requests: DataFrame, gazetteer: DataFrame, legs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per request and line, the nearest station on that line (request-wide rank kept)."""
    origins = request_origins(request_deadline(requests), gazetteer, require_valid_time=False)
    ranked = nearest_per_origin(origins, legs, catalog)
    best = ranked.groupBy(*ORIGIN_KEYS, "Line").agg(
        F.min_by(F.struct("rank", "Station", "Distance_mi", "Duration_min"), F.col("rank")).alias("b"))
    per_origin = best.select(*ORIGIN_KEYS, "Line", "b.rank", "b.Station", "b.Distance_mi", "b.Duration_min")
    return _expand_to_requests(origins, per_origin,
                               ["request_id", "Line", "rank", "Station", "Distance_mi", "Duration_min"])


def located_train_rows(train_times: DataFrame, stops: DataFrame, match: str = "regex") -> DataFrame:
    """Distinct train rows with their matched stop's coordinates; unlocated names drop their rows.

    Names are matched once per distinct name, then joined back, so k rows of one name stay k rows.
    """
    trains = train_times_load(train_times).distinct()
    matcher = {"regex": station_name_match, "exact_first": station_name_match_exact_first}[match]
    located = matcher(trains, stops).where(F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull())
    return trains.join(located.select("stop_name", "stop_lat", "stop_lon"), "stop_name").select(
        F.col("stop_name").alias("Station"), "Line", "Train_Travel_Min", "Scheduled_Departure", "Scheduled_Arrival",
        micro_degrees(F.col("stop_lat")).alias("dest_lat_e6"), micro_degrees(F.col("stop_lon")).alias("dest_lon_e6"))


COMMUTE_ORDER = ("Total_Travel_Min", "Station", "Line", "Drive_Min", "Train_Travel_Min", "Scheduled_Departure",
                 "Scheduled_Arrival", "Drive_Km")


def commute_rows(origin_legs: DataFrame, trains: DataFrame, join_keys: list[str],
                 keep: list[str] = ORIGIN_KEYS) -> DataFrame:
    """Drive plus train rows for legs joined to train rows on ``join_keys`` (report rounding applied).

    ``keep`` are the grouping columns carried through (the origin key, plus date and deadline when the
    trains depend on them).
    """
    rows = origin_legs.join(trains, join_keys)
    drive_min = F.col("duration_s") / 60.0
    return rows.select(
        *keep,
        "Station", "Line",
        round_like_python(drive_min, 1).alias("Drive_Min"),
        round_like_python(F.col("distance_m") / 1000.0, 1).alias("Drive_Km"),
        "Train_Travel_Min", "Scheduled_Departure", "Scheduled_Arrival",
        round_like_python(drive_min + F.col("Train_Travel_Min"), 1).alias("Total_Travel_Min"),
    )


def best_commute_per_origin(origins: DataFrame, legs: DataFrame, trains: DataFrame, k: int | None = None) -> DataFrame:
    """Located train rows ranked by total minutes for each distinct origin."""
    trains = broadcast_within(trains, MAX_BROADCAST_STATIONS)
    rows = commute_rows(_origin_legs(origins, legs), trains, DEST_KEYS)
    order = [F.col(c).asc_nulls_last() for c in COMMUTE_ORDER]
    return rank_within(rows, ORIGIN_KEYS, order, k)


def best_commute(requests: DataFrame, train_times: DataFrame, stops: DataFrame, gazetteer: DataFrame,
                 legs: DataFrame, k: int | None = None, match: str = "regex") -> DataFrame:
    """Per valid request, located train rows ranked by drive minutes plus train minutes."""
    return _expand_to_requests(*commute_by_origin(requests, train_times, stops, gazetteer, legs, k, match), COMMUTE_COLUMNS)


def commute_by_origin(requests: DataFrame, train_times: DataFrame, stops: DataFrame, gazetteer: DataFrame, legs: DataFrame,
                      k: int | None = None, match: str = "regex") -> tuple[DataFrame, DataFrame]:
    """Valid requests with their origins, and each origin's located train rows ranked by drive minutes plus train minutes.

    A request is valid when its address resolves and its date and time parse. ``match`` picks regex
    (first hit in stop order) or literal exact-first name matching. ``k`` keeps the top k per origin.
    """
    origins = request_origins(request_deadline(requests), gazetteer, require_valid_time=True)
    return origins, best_commute_per_origin(origins, legs, located_train_rows(train_times, stops, match), k)


def best_option(requests: DataFrame, train_times: DataFrame, stops: DataFrame, gazetteer: DataFrame,
                legs: DataFrame, match: str = "regex") -> DataFrame:
    """The recommended (rank 0) row per valid request with at least one ranked station."""
    top = best_commute(requests, train_times, stops, gazetteer, legs, k=1, match=match)
    return top.drop("rank")


def station_choice_counts(requests: DataFrame, train_times: DataFrame, stops: DataFrame, gazetteer: DataFrame,
                          legs: DataFrame) -> DataFrame:
    """How many requests each (Station, Line) serves best, with distinct addresses and mean total minutes."""
    best = best_option(requests, train_times, stops, gazetteer, legs)
    keys = request_deadline(requests).select("request_id", "address_key")
    return best.join(keys, "request_id").groupBy("Station", "Line").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("address_key").alias("distinct_addresses"),
        F.avg("Total_Travel_Min").alias("mean_total_min"),
    )


def drive_time_quantiles_by_station(nearest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th/50th/90th percentile of driving minutes per (Station, Line) over nearest-station rows.

    ``percentile_approx`` keeps a mergeable sketch per group, so each group is combined map-side and a
    popular station never gathers its values in one task.
    """
    q = F.percentile_approx("Duration_min", [0.1, 0.5, 0.9], accuracy)
    agg = nearest.groupBy("Station", "Line").agg(F.count(F.lit(1)).alias("requests"), q.alias("q"))
    return agg.select("Station", "Line", "requests", F.col("q")[0].alias("p10_min"), F.col("q")[1].alias("p50_min"),
                      F.col("q")[2].alias("p90_min"))


def _e6_text(col) -> F.Column:
    """Decimal degrees with six places from whole micro-degrees, exactly (no float formatting)."""
    mag = F.abs(col)
    sign = F.when(col < 0, F.lit("-")).otherwise(F.lit(""))
    return F.format_string("%s%d.%06d", sign, F.floor(mag / 1_000_000).cast("long"), F.pmod(mag, F.lit(1_000_000)))


def route_request_worklist(requests: DataFrame, gazetteer: DataFrame, legs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Origin and station pairs that requests need but that have no usable drive leg yet.

    Every geocoded origin needs every searchable station. Each origin's stored destinations are taken off the list of all
    stations (some thousands, held once per task), so only pairs that are missing become rows.
    """
    origins = request_origins(request_deadline(requests), gazetteer, require_valid_time=False)
    per_origin = origins.groupBy(*ORIGIN_KEYS).agg(F.countDistinct("request_id").alias("request_count"))
    place = F.concat_ws(",", *DEST_KEYS)
    every = searchable_stations(catalog).select(F.array_sort(F.collect_set(place))).scalar()
    known = legs.groupBy(*ORIGIN_KEYS).agg(F.collect_set(place).alias("known"))
    missing = F.array_except(every, F.coalesce("known", F.array().cast("array<string>")))
    rows = per_origin.join(known, ORIGIN_KEYS, "left").select(*ORIGIN_KEYS, "request_count", F.explode(missing).alias("place"))
    rows = rows.withColumns({key: F.split("place", ",")[i].cast("long") for i, key in enumerate(DEST_KEYS)})
    path = F.concat_ws(";", F.concat_ws(",", _e6_text(F.col("origin_lon_e6")), _e6_text(F.col("origin_lat_e6"))),
                       F.concat_ws(",", _e6_text(F.col("dest_lon_e6")), _e6_text(F.col("dest_lat_e6"))))
    return rows.select(*LEG_KEYS, path.alias("path"), "request_count")
