"""Downloads of static feeds, each a ZIP in one binary column, read into typed rows with feed ids and file order.

A ZIP cannot be split, so downloads are decoded in parallel and each must fit in a task's memory. Rows are numbered while
decoding because file order matters (station matching takes the first stop in file order) and Spark keeps none. An unquoted
empty field reads as null and a quoted one ("") as the empty string.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.csv as pacsv
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns kept per feed member, with their Spark types (cast by name after decoding).
MEMBER_COLUMNS = {
    "stops": [("stop_id", "string"), ("stop_name", "string"), ("stop_lat", "double"), ("stop_lon", "double"),
              ("location_type", "int"), ("parent_station", "string")],
    "routes": [("route_id", "string"), ("agency_id", "string"), ("route_short_name", "string"),
               ("route_long_name", "string"), ("route_type", "int"), ("route_color", "string")],
    "trips": [("trip_id", "string"), ("route_id", "string"), ("service_id", "string"), ("trip_headsign", "string"),
              ("trip_short_name", "string"), ("direction_id", "int")],
    "stop_times": [("trip_id", "string"), ("arrival_time", "string"), ("departure_time", "string"),
                   ("stop_id", "string"), ("stop_sequence", "int"), ("pickup_type", "int"), ("drop_off_type", "int")],
}
COLUMN_TYPES = {name: kind for columns in MEMBER_COLUMNS.values() for name, kind in columns}
KEYS = "archive_id bigint, feed_id string, fetched_at timestamp, member string, row_pos bigint"


def _read_members(body: bytes | None) -> dict[str, pa.Table] | None:
    """Every member as text columns, or None if the download is no whole feed."""
    try:
        with zipfile.ZipFile(io.BytesIO(body or b"")) as archive:
            return {member: _read_csv(archive.read(f"{member}.txt"), [c for c, _ in columns])
                    for member, columns in MEMBER_COLUMNS.items()}
    except (zipfile.BadZipFile, zlib.error, KeyError, EOFError, pa.ArrowInvalid):
        return None


def _read_csv(content: bytes, columns: list[str]) -> pa.Table:
    return pacsv.read_csv(
        pa.BufferReader(content.removeprefix(b"\xef\xbb\xbf")), parse_options=pacsv.ParseOptions(newlines_in_values=True),
        convert_options=pacsv.ConvertOptions(
            column_types={c: pa.string() for c in columns}, strings_can_be_null=True, quoted_strings_can_be_null=False,
            include_columns=columns, include_missing_columns=True))


def read_feeds(downloads: DataFrame) -> DataFrame:
    """Typed rows of all members of the ``downloads`` (archive_id, feed_id, fetched_at, body) that are whole feeds.

    ``member`` names the table that a row belongs to, ``row_pos`` is its place in the file, and columns of other tables are
    null. Each accepted download also has one row with member ``feed``, so that a feed without trips is still known.
    Downloads that are no ZIP, are cut off or lack one of the four tables give no rows.
    """
    names = list(COLUMN_TYPES)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                members = _read_members(row.column("body")[0].as_py())
                if members is None:
                    continue
                for member, table in ({"feed": pa.table({"feed": [None]})} | members).items():
                    n = table.num_rows
                    keys = {c: pa.repeat(row.column(c)[0], n) for c in ("archive_id", "feed_id", "fetched_at")}
                    texts = {c: table[c] if c in table.column_names else pa.nulls(n, pa.string()) for c in names}
                    yield from pa.table(keys | {"member": pa.repeat(member, n), "row_pos": pa.array(range(n), pa.int64())} | texts).to_batches()

    texts = ", ".join(f"{c} string" for c in names)
    rows = downloads.select("archive_id", "feed_id", "fetched_at", "body").mapInArrow(decode, f"{KEYS}, {texts}")
    return rows.withColumns({c: F.col(c).try_cast(kind) for c, kind in COLUMN_TYPES.items() if kind != "string"})


def member_table(feeds: DataFrame, member: str) -> DataFrame:
    """One of the tables in ``feeds``: ``stops``, ``routes``, ``trips`` or ``stop_times``."""
    return feeds.where(F.col("member") == member).select("archive_id", "feed_id", "row_pos", *[c for c, _ in MEMBER_COLUMNS[member]])
