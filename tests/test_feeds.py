"""Zipped feeds: what is read from a download, and what changes between two."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from railreach.plans.feeds import timetable_changes
from railreach.sources.gtfs_zip import member_table, read_feeds

SCHEMA = "archive_id long, feed_id string, fetched_at timestamp, body binary"
STOPS = '\ufeffstop_lat,stop_name,stop_id\r\n41.5,"Iris Beach, Platform 1",5\r\n,"",6\r\n'


def packed(trips: str, calls: str, **members: str) -> bytes:
    """A made-up feed; trips as ``id route service``, calls as ``trip sequence stop time``, separated by commas."""
    rows = [f"{r},{s},{t}" for t, r, s in map(str.split, trips.split(",") if trips else [])]
    times = [f"{t},{n},{s},{at},{at}" for t, n, s, at in map(str.split, calls.split(",") if calls else [])]
    files = {
        "stops": STOPS, "routes": "route_id\n1\n", "trips": "\n".join(["route_id,service_id,trip_id", *rows]) + "\n",
        "stop_times": "\n".join(["trip_id,stop_sequence,stop_id,arrival_time,departure_time", *times]) + "\n",
    } | members
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in files.items():
            if text is not None:
                archive.writestr(f"{name}.txt", text)
    return buffer.getvalue()


def downloads(spark, *rows):
    return spark.createDataFrame([(i, feed, dt.datetime(2026, 3, day), body) for i, feed, day, body in rows], SCHEMA)


def test_stops_keep_file_order_types_and_empty_names(spark):
    stops = member_table(read_feeds(downloads(spark, (1, "a", 1, packed("", "")))), "stops")
    got = [(r.row_pos, r.stop_id, r.stop_name, r.stop_lat) for r in stops.orderBy("row_pos").collect()]
    assert got == [(0, "5", "Iris Beach, Platform 1", 41.5), (1, "6", "", None)]


def test_unusable_downloads_give_no_rows(spark):
    whole = packed("t 1 w", "t 1 5 08:00:00")
    bad = [None, b"", b"<html>503</html>", whole[: len(whole) // 2], packed("t 1 w", "", routes=None), packed("t 1 w", "", stops="")]
    feeds = read_feeds(downloads(spark, *[(i, "a", 1, body) for i, body in enumerate(bad)], (9, "a", 1, whole)))
    assert {r.archive_id for r in feeds.select("archive_id").distinct().collect()} == {9}


def test_changes_between_successive_downloads(spark):
    first = packed("a 1 w,b 1 w,c 1 w", "a 1 5 08:00:00,a 2 6 08:10:00,b 1 5 09:00:00")
    shuffled = packed("c 1 w,b 1 w,a 1 w,a 1 w", "b 1 5 09:00:00,a 2 6 08:10:00,a 1 5 08:00:00,a 1 5 08:00:00")
    later = packed("a 1 w,c 2 w,d 1 w", "a 1 5 08:01:00,a 2 6 08:10:00,d 1 5 10:00:00,x 1 5 10:00:00")
    rows = [(4, "f", 4, later), (1, "f", 1, first), (3, "f", 3, b"cut off"), (2, "f", 2, shuffled), (5, "f", 5, packed("", "")),
            (6, "g", 2, first), (6, "g", 2, first)]
    got = timetable_changes(read_feeds(downloads(spark, *rows))).orderBy("archive_id", "trip_id").collect()
    assert [tuple(r) for r in got] == [
        (4, "a", "f", 2, "changed", 2, 2), (4, "b", "f", 2, "removed", 0, 1), (4, "c", "f", 2, "changed", 0, 0),
        (4, "d", "f", 2, "added", 1, 0),
        (5, "a", "f", 4, "removed", 0, 2), (5, "c", "f", 4, "removed", 0, 0), (5, "d", "f", 4, "removed", 0, 1),
    ]
