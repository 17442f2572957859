"""Scheduled commutes are ranked within the row of a request: no row per station is sorted or sent to another task."""

from __future__ import annotations

from pyspark.sql import functions as F

from railreach import jobs
from railreach.functions import round_like_python


def test_rows_per_station_are_made_last(spark, data_root, capsys):
    jobs.best_commute_scheduled(spark, str(data_root / "sf0.001")).explain()
    after, found, _ = capsys.readouterr().out.partition("Generate posexplode")
    assert found and "Exchange" not in after and "Window" not in after


def test_rounding_is_that_of_python_at_and_near_the_middle(spark):
    values = [0.05, 0.15, 0.25, 0.35, 2.675, 1.005, -0.04, -0.25, 1234.5, 1e12 + 0.25, 0.1 + 0.05] + [k / 20 for k in range(-99, 99)]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    got = rows.select("v", round_like_python(F.col("v"), 1).alias("one"), round_like_python(F.col("v"), 2).alias("two")).collect()
    assert all((r.one, r.two) == (round(r.v, 1), round(r.v, 2)) for r in got)
