"""Properties the rankings and demand reports keep whatever the input order or spelling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from railreach.plans import commute, demand
from railreach.sources.replies import drive_legs_latest, geocode_gazetteer


def _read(spark, root, name):
    return spark.read.parquet(f"{root}/{name}.parquet")


def test_best_option_does_not_depend_on_row_order(spark, data_root):
    root = data_root / "odd"
    tables = {n: _read(spark, root, n) for n in ("commute_requests", "train_times", "stops", "geocode_responses",
                                                  "route_responses")}
    shuffled = {n: df.orderBy(F.rand(7)).repartition(5) for n, df in tables.items()}

    def best(t):
        gaz, legs = geocode_gazetteer(t["geocode_responses"]), drive_legs_latest(t["route_responses"])
        out = commute.best_option(t["commute_requests"], t["train_times"], t["stops"], gaz, legs)
        return sorted(tuple(r) for r in out.collect())

    assert best(tables) == best(shuffled)


def test_address_variants_add_up_to_one_demand_row(spark):
    # Made-up requests: one address in three spellings, and another address once.
    at = dt.datetime(2026, 3, 1, 12, 0)
    rows = [(1, "12 Oak St", "2026-03-09", "08:00", at), (2, " 12  OAK st", "2026-03-09", "08:00", at),
            (3, "12 oak\tst ", "2026-03-10", "08:00", at), (3, "12 oak\tst ", "2026-03-10", "08:00", at),
            (4, "9 Elm Rd", "2026-03-09", "08:00", at), (5, None, "2026-03-09", "08:00", at)]
    requests = spark.createDataFrame(
        rows, "request_id bigint, address string, target_date string, target_time string, submitted_at timestamp")
    got = [tuple(r) for r in demand.address_demand_top_k(requests, k=20).orderBy("rank").collect()]
    assert got == [(0, "12 oak st", 3), (1, "9 elm rd", 1)]
