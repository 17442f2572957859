"""Stored geocoder and router replies: which reply is current, and which are quarantined and why."""

from __future__ import annotations

import datetime as dt

from railreach.sources.replies import drive_legs_latest, geocode_gazetteer, response_rejects

T0 = dt.datetime(2026, 3, 1, 8, 0, 0)


def _t(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def _geocode(spark):
    # Made-up addresses and replies, including deliberately broken bodies.
    rows = [
        ("1 Elm Rd", _t(0), 200, '[{"lat": "40.1000000", "lon": "-73.2000000"}]'),
        ("1 ELM  rd ", _t(5), 200, '[{"lat": "40.1500000", "lon": "-73.2500000"}, {"lat": "1", "lon": "2"}]'),
        ("1 elm rd", _t(9), 500, '{"error": "server"}'),
        ("1 elm rd", _t(10), 200, '[{"lat": "40.9'),
        ("2 Ash Ave", _t(0), 200, "[]"),
        ("3 Fir Ct", _t(1), 200, '[{"lat": "41.0000005", "lon": "-72.0000005"}]'),
        ("3 Fir Ct", _t(1), 200, '[{"lat": "41.0000004", "lon": "-72.0000001"}]'),
        ("4 Oak Ln", _t(2), 429, "rate limited"),
        ("5 Bay St", _t(3), 200, '[{"lat": "north", "lon": "-72.1"}]'),
    ]
    return spark.createDataFrame(rows, "address string, requested_at timestamp, status int, body string")


def test_gazetteer_keeps_latest_usable_reply_per_key(spark):
    got = {r["address_key"]: r for r in geocode_gazetteer(_geocode(spark)).collect()}
    assert sorted(got) == ["1 elm rd", "3 fir ct"]
    elm = got["1 elm rd"]
    assert (elm["lat"], elm["lon"], elm["lat_e6"], elm["lon_e6"]) == (40.15, -73.25, 40150000, -73250000)
    assert elm["requested_at"] == _t(5)
    fir = got["3 fir ct"]
    # Equal request times: the larger latitude wins; micro-degrees round halves away from zero.
    assert (fir["lat_e6"], fir["lon_e6"]) == (41000001, -72000001)


def test_rejects_name_the_first_failing_reason(spark):
    routes = spark.createDataFrame([], "origin_lat_e6 bigint, origin_lon_e6 bigint, dest_lat_e6 bigint, "
                                      "dest_lon_e6 bigint, requested_at timestamp, status int, body string")
    got = sorted((r["reply_key"], r["reason"]) for r in response_rejects(_geocode(spark), routes).collect())
    assert got == [("1 elm rd", "bad_json"), ("1 elm rd", "http_error"), ("2 Ash Ave", "no_result"),
                   ("4 Oak Ln", "http_error"), ("5 Bay St", "bad_value")]


def test_drive_legs_latest_usable_first_route(spark):
    # Made-up router replies for two origin and destination pairs.
    a, b = (1, 2, 3, 4), (1, 2, 5, 6)
    rows = [
        (*a, _t(0), 200, '{"code": "Ok", "routes": [{"distance": 1000.0, "duration": 60.0}]}'),
        (*a, _t(5), 200, '{"code": "Ok", "routes": [{"distance": 1200.0, "duration": 70.0}, {"distance": 1.0, "duration": 1.0}]}'),
        (*a, _t(9), 429, '{"message": "Too Many Requests"}'),
        (*a, _t(10), 200, '{"code": "NoRoute", "routes": []}'),
        (*a, _t(11), 200, None),
        (*a, _t(12), 200, '{"code": "Ok", "routes": [{"distance": 99'),
        (*b, _t(1), 200, '{"code": "Ok", "routes": [{"distance": 500.0, "duration": 30.0}]}'),
        (*b, _t(1), 200, '{"code": "Ok", "routes": [{"distance": 400.0, "duration": 35.0}]}'),
        (*b, _t(2), 400, '{"code": "InvalidQuery"}'),
    ]
    df = spark.createDataFrame(rows, "origin_lat_e6 bigint, origin_lon_e6 bigint, dest_lat_e6 bigint, "
                                     "dest_lon_e6 bigint, requested_at timestamp, status int, body string")
    got = {(r[0], r[1], r[2], r[3]): (r["distance_m"], r["duration_s"]) for r in drive_legs_latest(df).collect()}
    assert got == {a: (1200.0, 70.0), b: (400.0, 35.0)}


def test_values_that_only_look_like_numbers_are_rejected(spark):
    # Made-up replies: a coordinate without a finite value, and figures sent as text.
    geocode = spark.createDataFrame(
        [("1 Elm Rd", _t(0), 200, '[{"lat": "40.1", "lon": "-73.2"}]'), ("1 Elm Rd", _t(5), 200, '[{"lat": "Infinity", "lon": "1"}]')],
        "address string, requested_at timestamp, status int, body string")
    assert [r["lat_e6"] for r in geocode_gazetteer(geocode).collect()] == [40100000]
    body = '{"routes": [{"distance": %s, "duration": %s}]}'
    legs = spark.createDataFrame(
        [(1, 2, 3, 4, _t(0), 200, body % ("12.5", "60")), (1, 2, 3, 4, _t(5), 200, body % ('"9.5"', "50")), (5, 6, 7, 8, _t(0), 200, body % ("9", '"50"'))],
        "origin_lat_e6 long, origin_lon_e6 long, dest_lat_e6 long, dest_lon_e6 long, requested_at timestamp, status int, body string")
    assert [r["distance_m"] for r in drive_legs_latest(legs).collect()] == [12.5]
    assert {r["reason"] for r in response_rejects(geocode, legs).collect()} == {"bad_value"}
