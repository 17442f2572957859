"""Streams read a table in either form that it is stored in: one file, or a folder of part files."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from railreach import jobs
from railreach.tables import TABLES

STREAMS = [
    "best_commute_stream",
    "latest_predictions_stream",
    "live_travel_stream",
    "route_cache_stream",
    "stop_updates_stream_ingest",
]


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory):
    """The smallest sample with each table as a folder of two files."""
    root = tmp_path_factory.mktemp("tables")
    for name in TABLES:
        table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        (root / f"{name}.parquet").mkdir()
        half = table.num_rows // 2
        for i, part in enumerate((table.slice(0, half), table.slice(half))):
            pq.write_table(part, root / f"{name}.parquet" / f"part-{i}.parquet")
    return str(root)


@pytest.mark.parametrize("name", STREAMS)
def test_a_stream_reads_tables_stored_as_folders(spark, data_root, folders, name):
    job = getattr(jobs, name)
    got, want = job(spark, folders), job(spark, str(data_root / "sf0.001"))
    assert want.count() > 0
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
