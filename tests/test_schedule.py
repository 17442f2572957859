"""Timetable jobs checked against a direct reading of the feed: running services and last train by a deadline."""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd
import pytest

from railreach import jobs

WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]
CLOCK = re.compile(r"^(\d+):(\d{1,2}):(\d{1,2})$")


def _ymd(text):
    return dt.datetime.strptime(text, "%Y%m%d").date()


def _running(calendar: pd.DataFrame, exceptions: pd.DataFrame, day: dt.date) -> set[str]:
    weekday = WEEKDAYS[day.weekday()]
    weekly = {r.service_id for r in calendar.itertuples()
              if getattr(r, weekday) == 1 and _ymd(r.start_date) <= day <= _ymd(r.end_date)}
    on_day = exceptions[exceptions["date"] == day.strftime("%Y%m%d")]
    added = set(on_day.loc[on_day["exception_type"] == 1, "service_id"])
    removed = set(on_day.loc[on_day["exception_type"] == 2, "service_id"])
    return (weekly | added) - removed


def _minutes(text):
    m = CLOCK.match(text.strip()) if isinstance(text, str) else None
    return None if m is None else int(m[1]) * 60 + int(m[2]) + int(m[3]) / 60.0


def _legs(root) -> pd.DataFrame:
    st = pd.read_parquet(root / "stop_times.parquet").drop_duplicates(["trip_id", "stop_sequence"])
    trips = pd.read_parquet(root / "trips.parquet")[["trip_id", "route_id", "service_id"]]
    st = st.merge(trips, on="trip_id")
    st["arr"] = st["arrival_time"].map(_minutes)
    st["dep"] = st["departure_time"].map(_minutes)
    st = st[st["arr"].notna() & st["dep"].notna()]
    term = st[st["stop_id"] == "1"][["trip_id", "stop_sequence", "arr"]].rename(
        columns={"stop_sequence": "t_seq", "arr": "t_arr"})
    legs = st.merge(term, on="trip_id")
    legs = legs[legs["stop_sequence"] < legs["t_seq"]]
    return legs[["trip_id", "route_id", "service_id", "stop_id", "dep", "t_arr"]]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_active_services_follow_calendar_and_exceptions(spark, data_root, folder):
    root = data_root / folder
    calendar = pd.read_parquet(root / "service_calendar.parquet")
    exceptions = pd.read_parquet(root / "calendar_dates.parquet")
    got = {}
    for r in jobs.active_services(spark, str(root)).collect():
        got.setdefault(r["service_date"], set()).add(r["service_id"])
    day = dt.date(2026, 3, 1)
    while day <= dt.date(2026, 6, 30):
        assert got.get(day, set()) == _running(calendar, exceptions, day), day
        day += dt.timedelta(days=1)
