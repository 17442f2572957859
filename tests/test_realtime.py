"""Realtime jobs checked against a direct, all-pairs reading of the stored snapshots."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from railreach.operators.realtime import stop_updates_flatten
from railreach.plans.live import live_travel_rejects, live_travel_times

TERMINALS = {"1"}


def _event_time(event):
    if event is None or event.get("time") in (None, 0):
        return None
    return event["time"]


def _updates(path):
    """Flattened updates straight from the file: one per (snapshot, entity, position)."""
    seen, out = set(), []
    for row in pq.read_table(path).to_pylist():
        tu = row["trip_update"]
        if tu is None or (row["snapshot_id"], row["entity_id"]) in seen:
            continue
        seen.add((row["snapshot_id"], row["entity_id"]))
        trip = tu["trip"] or {}
        for pos, u in enumerate(tu["stop_time_update"] or []):
            out.append({
                "snapshot_id": row["snapshot_id"], "entity_id": row["entity_id"], "update_pos": pos,
                "trip_id": trip.get("trip_id"), "route_id": trip.get("route_id"), "stop_id": u["stop_id"],
                "arrival": _event_time(u["arrival"]), "departure": _event_time(u["departure"]),
            })
    return out


def _live_by_pairs(updates):
    timed = [dict(u, t=u["arrival"] if u["arrival"] is not None else u["departure"]) for u in updates]
    timed = [u for u in timed if u["t"] is not None]
    by_trip = defaultdict(list)
    for u in timed:
        by_trip[(u["snapshot_id"], u["trip_id"])].append(u)
    best = {}
    for rows in by_trip.values():
        terminals = [r["t"] for r in rows if r["stop_id"] in TERMINALS]
        for u in rows:
            for a in terminals:
                if a > u["t"]:
                    key = (u["snapshot_id"], u["stop_id"], u["route_id"])
                    o, g, m = best.get(key, (u["t"], a, (a - u["t"]) / 60.0))
                    best[key] = (min(o, u["t"]), min(g, a), min(m, (a - u["t"]) / 60.0))
    return best


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stop_updates_flatten_counts_each_update_once(spark, data_root, folder):
    path = str(data_root / folder / "rt_entities.parquet")
    got = stop_updates_flatten(spark.read.parquet(path))
    want = _updates(path)
    assert got.count() == len(want)
    assert got.select("snapshot_id", "entity_id", "update_pos").distinct().count() == len(want)
    rows = {(r["snapshot_id"], r["entity_id"], r["update_pos"]): (r["predicted_arrival"], r["predicted_departure"])
            for r in got.collect()}
    assert rows == {(u["snapshot_id"], u["entity_id"], u["update_pos"]): (u["arrival"], u["departure"]) for u in want}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_live_travel_times_equal_all_pairs_minimum(spark, data_root, folder):
    path = str(data_root / folder / "rt_entities.parquet")
    got = live_travel_times(spark.read.parquet(path)).collect()
    want = _live_by_pairs(_updates(path))
    epoch = dt.datetime(1970, 1, 1)
    got_map = {(r["snapshot_id"], r["Origin_Stop_ID"], r["Line"]): (
        int((r["Departure_Time"] - epoch).total_seconds()), int((r["Arrival_GCT"] - epoch).total_seconds()),
        r["Live_Travel_Min"]) for r in got}
    assert got_map.keys() == want.keys()
    for key, (o, a, m) in want.items():
        assert got_map[key][:2] == (o, a)
        assert got_map[key][2] == pytest.approx(m, abs=1e-9)
    by_snapshot = defaultdict(list)
    for r in got:
        by_snapshot[r["snapshot_id"]].append((r["rank"], r["Live_Travel_Min"], r["Origin_Stop_ID"], r["Line"]))
    for rows in by_snapshot.values():
        rows.sort()
        assert [r[0] for r in rows] == list(range(len(rows)))
        assert [r[1:] for r in rows] == sorted(r[1:] for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_live_travel_rejects_name_empty_and_terminal_less_snapshots(spark, data_root, folder):
    path = str(data_root / folder / "rt_entities.parquet")
    snapshots = set(pq.read_table(path).column("snapshot_id").to_pylist())
    timed = defaultdict(list)
    for u in _updates(path):
        if u["arrival"] is not None or u["departure"] is not None:
            timed[u["snapshot_id"]].append(u["stop_id"])
    want = {}
    for s in snapshots:
        if not timed.get(s):
            want[s] = "empty"
        elif not any(stop in TERMINALS for stop in timed[s]):
            want[s] = "no_terminal"
    got = {r["snapshot_id"]: r["reason"] for r in live_travel_rejects(spark.read.parquet(path)).collect()}
    assert got == want
