"""Terminal delays: the timetable instant is built from New York local noon of the service date."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

import pytest

from railreach import jobs

NEW_YORK = ZoneInfo("America/New_York")


def _scheduled_epoch(start_date: str, arrival_min: float) -> int:
    day = dt.datetime.strptime(start_date, "%Y%m%d")
    noon = day.replace(hour=12, tzinfo=NEW_YORK)
    return int(noon.timestamp()) - 12 * 3600 + round(arrival_min * 60)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delay_against_local_noon_rule(spark, data_root, folder):
    root = str(data_root / folder)
    current = jobs.latest_stop_predictions(spark, root).where("stop_id = '1'").collect()
    calls = {}
    for r in jobs.timetable_calls_clean(spark, root).where("stop_id = '1'").collect():
        if r["trip_id"] not in calls or r["stop_sequence"] > calls[r["trip_id"]]["stop_sequence"]:
            calls[r["trip_id"]] = r
    want = {}
    for p in current:
        call = calls.get(p["trip_id"])
        predicted = p["predicted_arrival"] if p["predicted_arrival"] is not None else p["predicted_departure"]
        if call is None or predicted is None or p["start_date"] is None:
            continue
        key = (p["start_date"], p["trip_id"])
        if key not in want or p["stop_sequence"] > want[key][0]:
            want[key] = (p["stop_sequence"], call["route_id"], _scheduled_epoch(p["start_date"], call["arrival_min"]),
                         predicted)
    got = {(r["start_date"], r["trip_id"]): r for r in jobs.live_vs_scheduled_delay(spark, root).collect()}
    assert got.keys() == want.keys()
    for key, (_, route, scheduled, predicted) in want.items():
        r = got[key]
        assert (r["route_id"], r["scheduled_epoch"], r["predicted_epoch"]) == (route, scheduled, predicted)
        assert r["delay_min"] == pytest.approx((predicted - scheduled) / 60.0, abs=1e-9)
