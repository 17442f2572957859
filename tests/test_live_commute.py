"""The nearest snapshot of a request, snapshots that state two feed times, and predictions without a service date."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from railreach import jobs
from railreach.plans.delays import live_vs_scheduled_delay
from railreach.plans.live import feed_counts
from railreach.plans.live_commute import half_seconds, nearest_snapshots
from railreach.sources.replies import parse_route_replies

ENTITY = (
    "snapshot_id string, feed_timestamp bigint, received_at timestamp, entity_id string, trip_update struct<trip: struct<trip_id: "
    "string, route_id: string, start_date: string>, stop_time_update: array<struct<stop_sequence: int, stop_id: string, arrival: "
    "struct<time: bigint, delay: int>, departure: struct<time: bigint, delay: int>>>>")


def test_nearest_snapshot_matches_a_plain_search(spark):
    rng = random.Random(4)
    feeds = [(f"s{i}", rng.choice([0, 100, 7200, 7201, 90_000]) + rng.randint(0, 40)) for i in range(60)]
    micros = [rng.choice([-5, 20, 3600, 7199, 7210, 50_000, 200_000]) * 1_000_000 + rng.randint(0, 40) * 500_000 + rng.choice([0, 0, 1, -1]) for _ in range(300)]
    moments = spark.createDataFrame([(m,) for m in micros], "us long").select("us", half_seconds(F.timestamp_micros("us")).alias("at"))
    near = nearest_snapshots(moments, spark.createDataFrame(feeds, "snapshot_id string, feed_time long"))
    got = {(r.us, r.snapshot_id) for r in moments.join(near, "at").collect()}
    assert got == {(m, min(feeds, key=lambda f: (abs(m - f[1] * 1_000_000), f[1], f[0]))[0]) for m in micros}
    assert nearest_snapshots(moments, spark.createDataFrame([], "snapshot_id string, feed_time long")).where("snapshot_id IS NOT NULL").count() == 0


def _entity(snapshot, feed, entity, start_date):
    call = [(1, "1", (1_772_460_000, 0), None)]
    return snapshot, feed, dt.datetime(2026, 3, 2, 14), entity, (("t1", "2", start_date), call)


def test_feed_time_is_the_least_of_a_snapshot(spark):
    rows = spark.createDataFrame([_entity("a", 1_772_450_000, "e1", "20260302"), _entity("a", 1_772_950_000, "e2", "20260302")], ENTITY)
    assert feed_counts(rows).first().feed_timestamp == 1_772_450_000


def test_predictions_without_a_service_date_have_no_delay(spark):
    rows = spark.createDataFrame([_entity("a", 1, "e1", None), _entity("a", 1, "e2", ""), _entity("a", 1, "e3", "20260302")], ENTITY)
    calls = spark.createDataFrame([("t1", 1, "1", "8:00:00", "8:00:00")], "trip_id string, stop_sequence int, stop_id string, arrival_time string, departure_time string")
    trips = spark.createDataFrame([("t1", "2", "wk")], "trip_id string, route_id string, service_id string")
    assert [r.start_date for r in live_vs_scheduled_delay(rows, calls, trips).collect()] == ["20260302"]


def test_router_replies_need_numbers(spark):
    # Broken replies made up for the test.
    bodies = ['{"routes": [{"distance": %s, "duration": 60}]}' % value for value in ("true", '"12"', "null", "12", "12.5", "1e3")]
    rows = [(0, 0, 0, 0, dt.datetime(2026, 3, 2), 200, body) for body in bodies]
    replies = spark.createDataFrame(rows, "origin_lat_e6 long, origin_lon_e6 long, dest_lat_e6 long, dest_lon_e6 long, requested_at timestamp, status int, body string")
    assert sorted(map(str, (r.distance_m if r.reason is None else r.reason for r in parse_route_replies(replies).collect()))) == sorted(
        ["bad_value", "bad_value", "bad_value", "12.0", "12.5", "1000.0"])


def test_live_rows_per_station_are_made_last(spark, data_root, capsys):
    jobs.best_commute_live(spark, str(data_root / "sf0.001")).explain()
    after, found, _ = capsys.readouterr().out.partition("Generate posexplode")
    assert found and "Exchange" not in after and "Window" not in after
