"""File outputs read back equal the rankings they were written from; uploads are checked and typed."""

from __future__ import annotations

import datetime as dt
import re
from zoneinfo import ZoneInfo

import pytest

from railreach import jobs

NEW_YORK = ZoneInfo("America/New_York")


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_commute_ranking_export_round_trips_both_rankings(spark, data_root):
    root = str(data_root / "sf0.001")
    back = jobs.commute_ranking_export(spark, root)
    nearest_cols = ["request_id", "rank", "Station", "Line", "Distance_mi", "Duration_min"]
    commute_cols = ["request_id", "rank", "Station", "Line", "Drive_Min", "Drive_Km", "Train_Travel_Min",
                    "Scheduled_Departure", "Scheduled_Arrival", "Total_Travel_Min"]
    assert _rows(back.where("kind = 'nearest'"), nearest_cols) == _rows(jobs.nearest_stations(spark, root), nearest_cols)
    assert _rows(back.where("kind = 'commute'"), commute_cols) == _rows(jobs.best_commute(spark, root), commute_cols)


def test_live_snapshot_export_writes_local_time_with_offset(spark, data_root):
    root = str(data_root / "sf0.001")
    back = jobs.live_travel_snapshot_export(spark, root).collect()
    live = {(r["snapshot_id"], r["rank"]): r for r in jobs.live_travel_times(spark, root).collect()}
    assert len(back) == len(live)
    pattern = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}-0[45]:00$")
    for r in back:
        src = live[(r["snapshot_id"], r["rank"])]
        assert (r["Origin_Stop_ID"], r["Line"]) == (src["Origin_Stop_ID"], src["Line"])
        assert r["Live_Travel_Min"] == pytest.approx(src["Live_Travel_Min"], abs=1e-9)
        for text, instant in ((r["Departure_Time"], src["Departure_Time"]), (r["Arrival_GCT"], src["Arrival_GCT"])):
            assert pattern.match(text)
            local = instant.replace(tzinfo=dt.timezone.utc).astimezone(NEW_YORK)
            offset = local.strftime("%z")
            assert text == local.strftime("%Y-%m-%d %H:%M:%S") + offset[:3] + ":" + offset[3:]


def test_scheduled_trains_arrive_by_the_deadline_with_wall_clock_times(spark, data_root):
    rows = jobs.scheduled_train_times(spark, str(data_root / "sf0.001")).collect()
    assert rows
    for r in rows:
        assert r["Arrival_Min"] <= r["deadline_min"]
        for label, minutes in ((r["Scheduled_Departure"], r["Departure_Min"]), (r["Scheduled_Arrival"], r["Arrival_Min"])):
            assert label == "%02d:%02d" % divmod(int(minutes // 1) % 1440, 60)
    assert any(r["Departure_Min"] < 0 for r in rows)


def test_scheduled_commute_ranks_are_complete(spark, data_root):
    rows = jobs.best_commute_scheduled(spark, str(data_root / "sf0.001")).collect()
    per_request = {}
    for r in rows:
        per_request.setdefault(r["request_id"], []).append(r["rank"])
    assert rows and all(sorted(v) == list(range(len(v))) for v in per_request.values())


def test_a_job_writes_its_result_and_its_rejects(spark, data_root, tmp_path):
    root, out = str(data_root / "sf0.001"), str(tmp_path / "calls")
    for _ in range(2):  # the second run replaces the first
        back = jobs.timetable_calls_clean(spark, root, out)
    assert _rows(back, back.columns) == _rows(jobs.timetable_calls_clean(spark, root), back.columns)
    rejects = spark.read.parquet(f"{out}/rejects")
    assert _rows(rejects, rejects.columns) == _rows(jobs.timetable_call_quarantine(spark, root), rejects.columns)
