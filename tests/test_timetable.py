"""Typed timetable calls and their quarantine together account for every distinct call exactly once."""

from __future__ import annotations

import pandas as pd
import pytest

from railreach import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clean_and_quarantined_calls_partition_the_distinct_calls(spark, data_root, folder):
    root = data_root / folder
    st = pd.read_parquet(root / "stop_times.parquet").drop_duplicates(["trip_id", "stop_sequence"])
    known = set(pd.read_parquet(root / "trips.parquet")["trip_id"])
    untimed = st["arrival_time"].isna() | st["departure_time"].isna()
    want_unknown = int((~st["trip_id"].isin(known)).sum())
    want_untimed = int((st["trip_id"].isin(known) & untimed).sum())
    clean = jobs.timetable_calls_clean(spark, str(root))
    quarantine = jobs.timetable_call_quarantine(spark, str(root))
    reasons = {r["reason"]: r["count"] for r in quarantine.groupBy("reason").count().collect()}
    assert reasons.get("unknown_trip", 0) == want_unknown
    assert reasons.get("untimed", 0) == want_untimed
    assert clean.count() + quarantine.count() == len(st)
    assert clean.select("trip_id", "stop_sequence").distinct().count() == clean.count()
