"""Restartable streams: output after several runs and a replayed batch equals the batch job on all input."""

from __future__ import annotations

import pyarrow.parquet as pq

from railreach.operators import realtime as rt
from railreach.operators.requests import request_deadline, request_rejects
from railreach.plans import commute
from railreach.plans.live import LIVE_COLUMNS, live_travel_times
from railreach.sources.replies import drive_legs_latest, geocode_gazetteer
from railreach.streaming import realtime as rs
from railreach.streaming import requests as rq


def _split(table_path, out_dir, column, parts):
    """Write the table as ``parts`` files grouped by ``column``; later files hold later groups."""
    table = pq.read_table(table_path)
    keys = sorted(set(table.column(column).to_pylist()), key=str)
    files = []
    for i in range(parts):
        chunk = set(keys[i::parts])
        mask = [k in chunk for k in table.column(column).to_pylist()]
        path = out_dir / f"part-{i:03d}.parquet"
        pq.write_table(table.filter(mask), path)
        files.append(path)
    return files


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_stop_updates_ingest_restarts_without_loss_or_duplicates(spark, data_root, tmp_path):
    source = data_root / "odd" / "rt_entities.parquet"
    staging, landing = tmp_path / "staging", tmp_path / "landing"
    staging.mkdir()
    landing.mkdir()
    files = _split(source, staging, "snapshot_id", 4)
    store, checkpoint = str(tmp_path / "updates"), str(tmp_path / "checkpoint")
    for i, f in enumerate(files):
        (landing / f.name).write_bytes(f.read_bytes())
        if i % 2 == 1:
            rs.stop_updates_stream_ingest(spark, str(landing), store, checkpoint, max_files_per_trigger=1)
    # A batch replayed after a crash before its commit must not add rows twice.
    rs.append_new_updates(spark, spark.read.parquet(str(files[-1])), store)
    got = rs.read_updates(spark, store)
    want = rt.stop_updates_flatten(spark.read.parquet(str(source)))
    assert got.count() == want.count()
    assert _rows(got, rt.UPDATE_COLUMNS) == _rows(want, rt.UPDATE_COLUMNS)


def test_latest_predictions_stream_ignores_late_older_feeds(spark, data_root, tmp_path):
    source = data_root / "odd" / "rt_entities.parquet"
    staging, landing = tmp_path / "staging", tmp_path / "landing"
    staging.mkdir()
    landing.mkdir()
    files = _split(source, staging, "snapshot_id", 3)
    table, checkpoint = str(tmp_path / "current"), str(tmp_path / "checkpoint")
    for f in reversed(files):
        (landing / f.name).write_bytes(f.read_bytes())
        rs.latest_predictions_stream(spark, str(landing), table, checkpoint)
    got = rs.latest_predictions_stream(spark, str(landing), table, checkpoint)
    want = rt.latest_stop_predictions(rt.flatten_updates(spark.read.parquet(str(source))))
    assert _rows(got, rt.PREDICTION_COLUMNS) == _rows(want, rt.PREDICTION_COLUMNS)


def test_best_commute_stream_answers_each_request_once(spark, data_root, tmp_path):
    root = data_root / "odd"

    def read(name):
        return spark.read.parquet(str(root / f"{name}.parquet"))

    staging, landing = tmp_path / "staging", tmp_path / "landing"
    staging.mkdir()
    landing.mkdir()
    files = _split(root / "commute_requests.parquet", staging, "request_id", 3)
    gaz, legs = geocode_gazetteer(read("geocode_responses")), drive_legs_latest(read("route_responses"))
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    for f in files:
        (landing / f.name).write_bytes(f.read_bytes())
        answers, rejects = rq.best_commute_stream(spark, str(landing), read("train_times"), read("stops"), gaz, legs,
                                                  out, checkpoint)
    assert answers.count() == answers.select("request_id").distinct().count()
    batch = commute.best_option(read("commute_requests"), read("train_times"), read("stops"), gaz, legs)
    assert _rows(answers, ["request_id", "Total_Travel_Min"]) == _rows(batch, ["request_id", "Total_Travel_Min"])
    batch_rejects = request_rejects(request_deadline(read("commute_requests")), gaz)
    assert _rows(rejects, ["request_id", "reason"]) == _rows(batch_rejects, ["request_id", "reason"])


def test_live_travel_stream_equals_batch_after_restarts(spark, data_root, tmp_path):
    source = data_root / "odd" / "rt_entities.parquet"
    staging, landing = tmp_path / "staging", tmp_path / "landing"
    staging.mkdir()
    landing.mkdir()
    files = _split(source, staging, "snapshot_id", 3)
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    for f in files:
        (landing / f.name).write_bytes(f.read_bytes())
        got = rs.live_travel_stream(spark, str(landing), out, checkpoint, max_files_per_trigger=2)
    want = live_travel_times(spark.read.parquet(str(source)))
    assert _rows(got, LIVE_COLUMNS) == _rows(want, LIVE_COLUMNS)
