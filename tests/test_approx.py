"""Approximate reports: exact counts, and quantiles and distinct counts within their stated error."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from zoneinfo import ZoneInfo

import pytest

from railreach import jobs


def _rank_ok(values: list[float], got: float, p: float) -> bool:
    """``got`` is a group value whose rank lies within 1% of the group size of the exact lower p-quantile."""
    xs = sorted(values)
    n = len(xs)
    exact = max(1, math.ceil(p * n))
    slack = max(1, math.ceil(0.01 * n))
    ranks = [i + 1 for i, x in enumerate(xs) if x == got]
    return bool(ranks) and min(abs(r - exact) for r in ranks) <= slack


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_drive_time_quantiles_by_station(spark, data_root, folder):
    root = str(data_root / folder)
    groups = defaultdict(list)
    for r in jobs.nearest_stations(spark, root).collect():
        groups[(r["Station"], r["Line"])].append(r["Duration_min"])
    got = jobs.drive_time_quantiles_by_station(spark, root).collect()
    assert {(r["Station"], r["Line"]) for r in got} == groups.keys()
    for r in got:
        values = groups[(r["Station"], r["Line"])]
        assert r["requests"] == len(values)
        for p, col in ((0.1, "p10_min"), (0.5, "p50_min"), (0.9, "p90_min")):
            assert _rank_ok(values, r[col], p), (r, col)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_live_travel_quantiles(spark, data_root, folder):
    root = str(data_root / folder)
    groups = defaultdict(list)
    for r in jobs.live_travel_times(spark, root).collect():
        groups[(r["Origin_Stop_ID"], r["Line"])].append(r["Live_Travel_Min"])
    got = jobs.live_travel_quantiles(spark, root).collect()
    assert {(r["Origin_Stop_ID"], r["Line"]) for r in got} == groups.keys()
    for r in got:
        values = groups[(r["Origin_Stop_ID"], r["Line"])]
        assert (r["snapshots"], r["min_min"]) == (len(values), min(values))
        assert _rank_ok(values, r["p50_min"], 0.5) and _rank_ok(values, r["p90_min"], 0.9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_addresses_daily(spark, data_root, folder):
    root = str(data_root / folder)
    requests = spark.read.parquet(f"{root}/commute_requests.parquet")
    keys = {r["request_id"]: r["address_key"] for r in jobs.request_deadline(spark, root).collect()}
    day_of = {}
    for r in requests.select("request_id", "submitted_at").collect():
        day_of[r["request_id"]] = r["submitted_at"]
    got = {r["submit_date"]: r for r in jobs.approx_distinct_addresses_daily(spark, root).collect()}
    zone = ZoneInfo("America/New_York")
    exact = defaultdict(set)
    counts = defaultdict(int)
    for rid, key in keys.items():
        if key is None:
            continue
        day = day_of[rid].replace(tzinfo=dt.timezone.utc).astimezone(zone).date()
        exact[day].add(key)
        counts[day] += 1
    assert got.keys() == exact.keys()
    close = sum(abs(got[d]["distinct_addresses"] - len(v)) <= 0.06 * len(v) for d, v in exact.items())
    assert close >= 0.99 * len(exact)
    assert all(got[d]["requests"] == counts[d] for d in exact)
