"""Merging predictions into the stored table keeps rows of every service date, also of none."""

import itertools

from railreach.operators.realtime import PREDICTION_COLUMNS
from railreach.sources.sinks import read_predictions, upsert_predictions


def test_null_and_empty_dates_survive_merges(spark, tmp_path):
    schema = "start_date string, trip_id string, stop_sequence int, stop_id string, route_id string, predicted_arrival bigint, " \
        "predicted_departure bigint, feed_timestamp bigint, snapshot_id string"
    row = lambda date, trip, feed: (date, trip, 1, "1", "2", feed + 60, None, feed, f"s{feed}")
    first = [row(None, "a", 10), row("", "a", 10), row("20260302", "a", 10), row(None, "b", 30)]
    second = [row(None, "c", 20), row("", "a", 20), row("20260303", "a", 20), row(None, "b", 20)]
    want = {(None, "a", 10), (None, "b", 30), (None, "c", 20), ("", "a", 20), ("20260302", "a", 10), ("20260303", "a", 20)}
    for n, batches in enumerate(itertools.permutations([first, second])):
        for batch in (*batches, batches[0]):
            upsert_predictions(spark, str(tmp_path / str(n)), spark.createDataFrame(batch, schema).select(*PREDICTION_COLUMNS))
        got = read_predictions(spark, str(tmp_path / str(n))).collect()
        assert len(got) == len(want) and {(r.start_date, r.trip_id, r.feed_timestamp) for r in got} == want
