"""Column functions: report rounding, address keys, request date and time parsing, timetable clocks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from railreach.functions import (address_key, clock_minutes, minutes_label, parse_request_date,
                                 parse_request_time, round_like_python)


def _one_column(spark, values, dtype, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_round_like_python_rounds_the_exact_double(spark):
    values = [0.15, 0.25, 0.35, 2.675, 1.0, 6129.0 / 60, 7545.0 / 60, 123456.789, None]
    got = _one_column(spark, values, "double", lambda c: round_like_python(c, 1))
    assert got == [None if v is None else round(v, 1) for v in values]
    got2 = _one_column(spark, values, "double", lambda c: round_like_python(c, 2))
    assert got2 == [None if v is None else round(v, 2) for v in values]


def test_address_key_merges_case_and_spacing(spark):
    # Addresses made up for the test.
    values = ["  12 Oak  St ", "12 OAK\tst", "12 oak st ", "", "   ", None]
    got = _one_column(spark, values, "string", address_key)
    assert got == ["12 oak st", "12 oak st", "12 oak st", None, None, None]


def test_request_date_accepts_unpadded_and_rejects_other_layouts(spark):
    values = ["2026-3-9", " 2026-03-09 ", "03/09/2026", "2026-02-30", "", None, "2026-12-31"]
    got = _one_column(spark, values, "string", parse_request_date)
    assert got == [dt.date(2026, 3, 9), dt.date(2026, 3, 9), None, None, None, None, dt.date(2026, 12, 31)]


def test_request_time_bounds_and_layout(spark):
    values = ["8:5", "08:30 ", "24:61", "8.30", "", None, "23:59", "0:00", "24:00"]
    got = _one_column(spark, values, "string", parse_request_time)
    assert got == [485, 510, None, None, None, None, 1439, 0, None]


def test_clock_minutes_pass_midnight_and_untimed_is_null(spark):
    values = ["7:05:00", "25:10:30", None, "", "bad", "07:05:00"]
    got = _one_column(spark, values, "string", clock_minutes)
    assert got == [425.0, 1510.5, None, None, None, 425.0]
    labels = _one_column(spark, [425.0, 1510.5, None], "double", minutes_label)
    assert labels == ["07:05", "25:10", None]
