"""Stored drive legs and addresses: the same tables whatever the order, batching and interruptions of the replies."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from railreach import jobs
from railreach.sources.merged_table import MergedTable
from railreach.sources.replies import LEG_KEYS, drive_legs_latest, newest_legs
from railreach.streaming.replies import route_cache_stream, stored_legs


def _rows(df):
    return sorted(map(str, map(tuple, df.collect())))


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_and_batching_gives_the_batch_result(spark, data_root, tmp_path, seed):
    rng, landing, out = random.Random(seed), tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()
    waiting = []
    for name in ("route_responses", "geocode_responses"):
        table = pq.read_table(data_root / "odd" / f"{name}.parquet")
        order = rng.sample(range(table.num_rows), table.num_rows)
        waiting += [(f"{name}-{i}.parquet", table.take(order[i::4])) for i in range(4)]
    rng.shuffle(waiting)
    first = {name.partition("-")[0]: (name, rows) for name, rows in waiting}
    waiting = [*first.values(), *(w for w in waiting if w[0] not in {name for name, _ in first.values()})]
    for at in (0, 2, 5):
        for name, rows in waiting[at : {0: 2, 2: 5, 5: None}[at]]:
            pq.write_table(rows, landing / name)
        legs, places = route_cache_stream(spark, str(landing), out, "route*", "geocode*", max_files_per_trigger=rng.choice([1, 2]))
    root = str(data_root / "odd")
    assert _rows(legs) == _rows(jobs.drive_legs_latest(spark, root))
    assert _rows(places) == _rows(jobs.geocode_gazetteer(spark, root))


def test_an_interrupted_merge_is_finished(spark, data_root, tmp_path):
    replies = spark.read.parquet(str(data_root / "sf0.001" / "route_responses.parquet"))
    legs = drive_legs_latest(replies)
    table = stored_legs(spark, str(tmp_path))
    table.merge(legs)
    for folder in list((tmp_path / "drive_legs").glob("bucket=*"))[::2]:  # as if the run had stopped between two folders
        folder.rename(tmp_path / f"lost-{folder.name}")
    (tmp_path / "drive_legs-merging" / "_REPLACED").rename(tmp_path / "not-yet")
    assert table.read().count() < legs.count()
    table.settle()
    assert _rows(table.read()) == _rows(legs)
    with pytest.raises(ValueError, match="number of buckets"):
        MergedTable(spark, table.path, "origin_lat_e6 bigint", LEG_KEYS, newest_legs, buckets=3).settle()


def test_a_job_with_a_standing_folder_goes_on_where_it_stopped(spark, data_root, tmp_path):
    root, out = str(data_root / "sf0.001"), str(tmp_path / "out")
    first = _rows(jobs.route_cache_stream(spark, root, out))
    before = {p for p in (tmp_path / "out" / "drive_legs").rglob("*.parquet")}
    assert first and _rows(jobs.route_cache_stream(spark, root, out)) == first
    assert {p for p in (tmp_path / "out" / "drive_legs").rglob("*.parquet")} == {*before}
