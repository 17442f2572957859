"""Names located at stops: plain names through the index, patterns against all stops, broken patterns nowhere."""

from __future__ import annotations

import re

from railreach.operators.stations import station_name_match, station_name_match_exact_first

STOPS = ["North Fox Park", "Fox Park (East)", "fox park", None, "St. Clair's", "Kıſlip", "Ab", "Élan Vital", "A+B", ""]
NAMES = ["Fox Park", "FOX PARK", "Oak (", "St. C", "StxC", "kislip", "ab", "A", "élan", "Fox Park (East)", "[", "A+B", "", " ", "Park$", None]


def test_names_match_like_a_loop_over_all_stops(spark):
    stops = spark.createDataFrame([(i, f"s{i}", name, 1.0, 2.0) for i, name in enumerate(STOPS)],
                                  "stop_pos long, stop_id string, stop_name string, stop_lat double, stop_lon double")
    trains = spark.createDataFrame([(name,) for name in NAMES], "stop_name string")

    def by_pattern(name):
        try:
            return next((f"s{i}" for i, stop in enumerate(STOPS) if stop is not None and re.search(name, stop, re.I)), None)
        except re.error:
            return None

    def literally(name):
        held = [(stop.lower() != name.lower(), i) for i, stop in enumerate(STOPS) if stop is not None and name.lower() in stop.lower()]
        return f"s{min(held)[1]}" if held else None

    names = {name for name in NAMES if name is not None}
    assert {(r.stop_name, r.stop_id) for r in station_name_match(trains, stops).collect()} == {(n, by_pattern(n)) for n in names}
    assert {(r.stop_name, r.stop_id) for r in station_name_match_exact_first(trains, stops).collect()} == {(n, literally(n)) for n in names}
