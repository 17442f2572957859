"""Each job as a function of (spark, folder): load the input tables from ``folder`` and run the plan.

These are the entry points a scheduler or notebook calls; the plan functions they wrap take DataFrames. Jobs with an ``out``
argument write their result there, with the rejected rows and reasons beside it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from railreach import DEFAULT_TERMINAL_IDS
from railreach.operators import calendar as cal
from railreach.operators import realtime as rt
from railreach.operators import stations as st
from railreach.operators import timetable as tt
from railreach.operators.requests import request_deadline as _request_deadline
from railreach.operators.requests import request_rejects as _request_rejects
from railreach.operators.common import materialize
from railreach.plans import commute, delays, demand, exports, feeds, live, live_commute, schedule, updates
from railreach.session import run_folder
from railreach.sources import replies
from railreach.sources.gtfs_zip import read_feeds
from railreach.sources.sinks import stage_table
from railreach.sources.train_times import train_times_load as _train_times_load
from railreach.streaming import realtime as rs
from railreach.streaming import replies as cache
from railreach.streaming import requests as rq
from railreach.streaming.common import table_files
from railreach.tables import Tables


def _gazetteer(t: Tables) -> DataFrame:
    return replies.geocode_gazetteer(t.geocode_responses)


def _legs(t: Tables) -> DataFrame:
    return replies.drive_legs_latest(t.route_responses)


def _kept(result: DataFrame, out: str | None, rejects: DataFrame | None = None) -> DataFrame:
    """``result`` as it is, or written to ``out``/result and read back, with what was left out in ``out``/rejects.

    Tables that an earlier run left there are replaced.
    """
    if not out:
        return result
    if rejects is not None:
        stage_table(rejects, f"{out}/rejects")
    return stage_table(result, f"{out}/result")


def _catalog(t: Tables) -> DataFrame:
    return st.station_catalog(t.stops, st.station_main_line(t.stop_times, t.trips, t.routes))


# --- replies and requests -------------------------------------------------------------------------------

def geocode_gazetteer(spark: SparkSession, root: str) -> DataFrame:
    """Current coordinates per normalized home address, from the latest usable geocoder reply."""
    return _gazetteer(Tables(spark, root))


def drive_legs_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current driving distance and duration per origin and station, from the latest usable router reply."""
    return _legs(Tables(spark, root))


def response_rejects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Geocoder and router replies that cannot be used, each with the first reason it fails."""
    t = Tables(spark, root)
    result = replies.response_rejects(t.geocode_responses, t.route_responses)
    return _kept(result, out)


def request_deadline(spark: SparkSession, root: str) -> DataFrame:
    """Each request's parsed arrive-by date and minute, or the reason they do not parse."""
    return _request_deadline(Tables(spark, root).commute_requests)


def request_rejects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Requests that cannot be answered, with one reason each, instead of stopping the run."""
    t = Tables(spark, root)
    result = _request_rejects(_request_deadline(t.commute_requests), _gazetteer(t))
    return _kept(result, out)


def request_rejects_daily(spark: SparkSession, root: str) -> DataFrame:
    """Rejected requests per day and reason, and their share of the day's requests."""
    return demand.request_rejects_daily(request_rejects(spark, root), Tables(spark, root).commute_requests)


def train_times_load(spark: SparkSession, root: str) -> DataFrame:
    """The uploaded train-times table, checked for its required columns and typed."""
    return _train_times_load(Tables(spark, root).train_times)


# --- stations -------------------------------------------------------------------------------------------

def station_main_line(spark: SparkSession, root: str) -> DataFrame:
    """Each stop's main line: the route most of its timetable calls belong to."""
    t = Tables(spark, root)
    return st.station_main_line(t.stop_times, t.trips, t.routes)


def station_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every stop with its name, coordinates and main line; complete rows are searchable."""
    return _catalog(Tables(spark, root))


def station_name_match(spark: SparkSession, root: str) -> DataFrame:
    """Each train-times name located at the first stop whose name matches it as a regular expression."""
    t = Tables(spark, root)
    return st.station_name_match(t.train_times, t.stops)


def station_name_match_exact_first(spark: SparkSession, root: str) -> DataFrame:
    """Each train-times name located literally, an exact stop name before a containing one."""
    t = Tables(spark, root)
    return st.station_name_match_exact_first(t.train_times, t.stops)


def station_name_ambiguity(spark: SparkSession, root: str) -> DataFrame:
    """Train-times names that the two matching rules place at different stops."""
    t = Tables(spark, root)
    return st.station_name_ambiguity(t.train_times, t.stops)


# --- commute rankings -----------------------------------------------------------------------------------

def nearest_stations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per request, every searchable station ranked by driving distance from home."""
    t = Tables(spark, root)
    result = commute.nearest_stations(t.commute_requests, _gazetteer(t), _legs(t), _catalog(t))
    return _kept(result, out, request_rejects(spark, root))


def nearest_stations_top_k(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per request, the ``k`` nearest stations by driving distance."""
    t = Tables(spark, root)
    return commute.nearest_stations(t.commute_requests, _gazetteer(t), _legs(t), _catalog(t), k=k)


def nearest_station_by_line(spark: SparkSession, root: str) -> DataFrame:
    """Per request and line, the nearest station on that line."""
    t = Tables(spark, root)
    return commute.nearest_station_by_line(t.commute_requests, _gazetteer(t), _legs(t), _catalog(t))


def best_commute(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per valid request, uploaded train rows ranked by drive minutes plus train minutes."""
    t = Tables(spark, root)
    result = commute.best_commute(t.commute_requests, t.train_times, t.stops, _gazetteer(t), _legs(t))
    return _kept(result, out, request_rejects(spark, root))


def best_commute_top_k(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per valid request, the ``k`` best drive-plus-train options."""
    t = Tables(spark, root)
    return commute.best_commute(t.commute_requests, t.train_times, t.stops, _gazetteer(t), _legs(t), k=k)


def best_commute_exact_match(spark: SparkSession, root: str) -> DataFrame:
    """The best-commute ranking with literal, exact-first station name matching."""
    t = Tables(spark, root)
    return commute.best_commute(t.commute_requests, t.train_times, t.stops, _gazetteer(t), _legs(t),
                                match="exact_first")


def best_option(spark: SparkSession, root: str) -> DataFrame:
    """The recommended station per valid request: the top of its best-commute ranking."""
    t = Tables(spark, root)
    return commute.best_option(t.commute_requests, t.train_times, t.stops, _gazetteer(t), _legs(t))


def station_choice_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many requests each station serves best, with distinct addresses and mean minutes."""
    t = Tables(spark, root)
    return commute.station_choice_counts(t.commute_requests, t.train_times, t.stops, _gazetteer(t), _legs(t))


def drive_time_quantiles_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Approximate spread of driving minutes to each station over all requests."""
    return commute.drive_time_quantiles_by_station(nearest_stations(spark, root))


def route_request_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Origin and station pairs that requests need but that have no drive leg yet."""
    t = Tables(spark, root)
    return commute.route_request_worklist(t.commute_requests, _gazetteer(t), _legs(t), _catalog(t))


# --- realtime -------------------------------------------------------------------------------------------

def stop_updates_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One row per predicted stop update of the stored realtime snapshots, copies removed."""
    return rt.stop_updates_flatten(Tables(spark, root).rt_entities)


def destination_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Each trip's predicted terminal times per snapshot."""
    flat = rt.stop_updates_flatten(Tables(spark, root).rt_entities)
    return rt.destination_arrivals(flat, DEFAULT_TERMINAL_IDS)


def live_travel_times(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot, the fastest live minutes from each stop and line to the terminal, ranked."""
    return live.live_travel_times(Tables(spark, root).rt_entities)


def live_travel_times_zero_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Live travel times with unset arrivals read as epoch 0, for comparison with files made so."""
    return live.live_travel_times(Tables(spark, root).rt_entities, missing_arrival="zero")


def live_travel_top_k(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """Per snapshot, the ``k`` fastest live origins."""
    return live.live_travel_times(Tables(spark, root).rt_entities, k=k)


def live_travel_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per stop and line over all snapshots: count, least, and approximate median and p90 live minutes."""
    return live.live_travel_quantiles(live_travel_times(spark, root))


def live_travel_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Live minutes per stop and line by hour of the day in New York."""
    return live.live_travel_by_hour(live_travel_times(spark, root))


def best_commute_live(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per valid request, stations ranked by drive minutes plus the live ride at the time of the request."""
    t = Tables(spark, root)
    result = live_commute.best_commute_live(t.commute_requests, t.rt_entities, t.stops, _gazetteer(t), _legs(t))
    return _kept(result, out, request_rejects(spark, root))


def prediction_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How far arrival predictions miss, per line and by how early they are made."""
    return updates.prediction_accuracy(Tables(spark, root).rt_updates)


def stop_dwell_live(spark: SparkSession, root: str) -> DataFrame:
    """How long trains stand at each stop, per line."""
    return updates.stop_dwell_live(Tables(spark, root).rt_updates)


def feed_counts(spark: SparkSession, root: str) -> DataFrame:
    """Run checks per snapshot: entities, stop updates, timed updates and terminal arrivals."""
    return live.feed_counts(Tables(spark, root).rt_entities)


def late_snapshot_report(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots that landed late or more than once."""
    return live.late_snapshot_report(Tables(spark, root).rt_entities)


def terminal_stop_ids(spark: SparkSession, root: str) -> DataFrame:
    """Stop ids that stand for the terminal, found from its name."""
    t = Tables(spark, root)
    return live.terminal_stop_ids(t.stops, t.rt_entities)


def live_travel_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots that cannot give live minutes, with the reason."""
    return live.live_travel_rejects(Tables(spark, root).rt_entities)


def realtime_unknown_trips(spark: SparkSession, root: str) -> DataFrame:
    """Realtime trips that the timetable does not know, per snapshot."""
    t = Tables(spark, root)
    return live.realtime_unknown_trips(t.rt_entities, t.trips)


def latest_stop_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The current prediction per trip and stop, newest feed first."""
    return rt.latest_stop_predictions(rt.flatten_updates(Tables(spark, root).rt_entities))


# --- timetable ------------------------------------------------------------------------------------------

def active_services(spark: SparkSession, root: str, start: dt.date = dt.date(2026, 3, 1),
                    end: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Which service patterns run on each date from ``start`` to ``end``."""
    t = Tables(spark, root)
    return cal.active_services(spark, t.service_calendar, t.calendar_dates, start, end)


def timetable_calls_clean(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct timed calls of known trips, with clock texts turned into minutes."""
    t = Tables(spark, root)
    result = tt.timetable_calls_clean(t.stop_times, t.trips)
    return _kept(result, out, timetable_call_quarantine(spark, root))


def timetable_call_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Timetable calls left out of the typed calls, with the reason."""
    t = Tables(spark, root)
    return tt.timetable_call_quarantine(t.stop_times, t.trips)


def scheduled_legs(spark: SparkSession, root: str) -> DataFrame:
    """Every scheduled ride from a stop to a later terminal call of the same trip."""
    t = Tables(spark, root)
    return tt.scheduled_legs(tt.timetable_calls_clean(t.stop_times, t.trips), DEFAULT_TERMINAL_IDS)


def scheduled_train_times(spark: SparkSession, root: str) -> DataFrame:
    """Each station's last train reaching the terminal by each request date and deadline."""
    t = Tables(spark, root)
    pairs = schedule.request_deadline_pairs(t.commute_requests)
    return schedule.scheduled_train_times(t.stops, t.routes, t.trips, t.stop_times, t.service_calendar,
                                          t.calendar_dates, pairs)


def best_commute_scheduled(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The best-commute ranking with trains from the timetable for each request's own date and deadline."""
    t = Tables(spark, root)
    result = schedule.best_commute_scheduled(t.commute_requests, t.stops, t.routes, t.trips, t.stop_times,
                                             t.service_calendar, t.calendar_dates, _gazetteer(t), _legs(t))
    return _kept(result, out, request_rejects(spark, root))


def leave_home_latest(spark: SparkSession, root: str, buffer_min: float = 5.0) -> DataFrame:
    """The latest time each commuter can leave home and reach the terminal in time, with station and train."""
    t = Tables(spark, root)
    return schedule.leave_home_latest(t.commute_requests, t.stops, t.routes, t.trips, t.stop_times, t.service_calendar,
                                      t.calendar_dates, _gazetteer(t), _legs(t), buffer_min)


def station_closure_impact(spark: SparkSession, root: str) -> DataFrame:
    """What the closing of each station would cost the commuters it serves best."""
    t = Tables(spark, root)
    return schedule.station_closure_impact(t.commute_requests, t.stops, t.routes, t.trips, t.stop_times, t.service_calendar,
                                           t.calendar_dates, _gazetteer(t), _legs(t))


def next_train_option(spark: SparkSession, root: str) -> DataFrame:
    """The train after the recommended one, in case a commuter misses it."""
    t = Tables(spark, root)
    return schedule.next_train_option(t.commute_requests, t.stops, t.routes, t.trips, t.stop_times, t.service_calendar,
                                      t.calendar_dates, _gazetteer(t), _legs(t))


def service_day_trip_counts(spark: SparkSession, root: str, start: dt.date = dt.date(2026, 3, 1),
                            end: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Scheduled trips per date, line and direction from ``start`` to ``end``."""
    t = Tables(spark, root)
    return schedule.service_day_trip_counts(spark, t.trips, t.service_calendar, t.calendar_dates, t.routes, start, end)


def station_headways(spark: SparkSession, root: str, date: dt.date = dt.date(2026, 3, 4)) -> DataFrame:
    """Scheduled trains toward the terminal per station and hour on ``date``."""
    t = Tables(spark, root)
    return schedule.station_headways(spark, t.stop_times, t.trips, t.service_calendar, t.calendar_dates, date)


def feed_integrity_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Counts of the timetable's referential and value faults, to accept or refuse a feed."""
    t = Tables(spark, root)
    result = schedule.feed_integrity_report(t.stops, t.routes, t.trips, t.stop_times, t.service_calendar,
                                            t.calendar_dates)
    return _kept(result, out)


def live_vs_scheduled_delay(spark: SparkSession, root: str) -> DataFrame:
    """Each trip's latest predicted terminal arrival against its timetable arrival."""
    t = Tables(spark, root)
    return delays.live_vs_scheduled_delay(t.rt_entities, t.stop_times, t.trips)


def segment_delay_gain(spark: SparkSession, root: str) -> DataFrame:
    """Where along each line trains lose time."""
    t = Tables(spark, root)
    return delays.segment_delay_gain(t.rt_updates, t.stop_times, t.trips, t.routes)


def line_delay_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily terminal punctuality per line."""
    t = Tables(spark, root)
    return delays.line_delay_daily(delays.live_vs_scheduled_delay(t.rt_entities, t.stop_times, t.trips), t.routes)


def live_vs_scheduled_travel(spark: SparkSession, root: str) -> DataFrame:
    """Live minutes to the terminal against the fastest timetable ride that day."""
    t = Tables(spark, root)
    return delays.live_vs_scheduled_travel(t.rt_entities, t.stop_times, t.trips, t.service_calendar, t.calendar_dates)


# --- demand ---------------------------------------------------------------------------------------------

def address_demand_top_k(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The most requested home addresses, case and spacing variants merged."""
    return demand.address_demand_top_k(Tables(spark, root).commute_requests, k)


def request_volume_by_deadline(spark: SparkSession, root: str) -> DataFrame:
    """Valid requests per target date and arrive-by hour."""
    return demand.request_volume_by_deadline(Tables(spark, root).commute_requests)


def approx_distinct_addresses_daily(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct home addresses submitting requests per New York day."""
    return demand.approx_distinct_addresses_daily(Tables(spark, root).commute_requests)


def geocode_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per requested address: demand, whether it geocodes, attempts and the latest reply status."""
    t = Tables(spark, root)
    return demand.geocode_coverage(t.commute_requests, t.geocode_responses)


# --- files and streams ----------------------------------------------------------------------------------
# ``out`` is the folder that a job keeps its files in. Called again with the same one, exports replace their earlier files and
# streams go on where they stopped. Without it, a run gets a fresh folder under the session's ``spark.checkpoint.dir``. All
# return what they wrote, read back.

def commute_ranking_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write both rankings as CSV files and return them as read back."""
    t = Tables(spark, root)
    folder = out or run_folder(spark, "commute_ranking_export")
    # Both rankings read the parsed replies; parse the stored JSON once.
    gazetteer = stage_table(_gazetteer(t), f"{folder}/staging/gazetteer")
    legs = stage_table(_legs(t), f"{folder}/staging/drive_legs")
    nearest = commute.nearest_by_origin(t.commute_requests, gazetteer, legs, _catalog(t))
    ranking = commute.commute_by_origin(t.commute_requests, t.train_times, t.stops, gazetteer, legs)
    return exports.commute_ranking_export(spark, nearest, ranking, folder)


def live_travel_snapshot_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one CSV folder per snapshot with New York local times and return it as read back."""
    t = Tables(spark, root)
    rows = exports.live_snapshot_rows(live.live_travel_times(t.rt_entities), t.rt_entities)
    return exports.live_travel_snapshot_export(spark, rows, out or run_folder(spark, "live_travel_snapshot_export"))


def train_times_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the timetable's trains for each request date and deadline as CSV uploads, and load these."""
    t = Tables(spark, root)
    pairs = schedule.request_deadline_pairs(t.commute_requests)
    trains = schedule.scheduled_train_times(t.stops, t.routes, t.trips, t.stop_times, t.service_calendar, t.calendar_dates, pairs)
    return exports.train_times_export(spark, trains, out or run_folder(spark, "train_times_export"))


def route_cache_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge new router and geocoder replies into the stored drive legs and addresses; returns both, stacked."""
    folder = out or run_folder(spark, "route_cache_stream")
    source, route_glob = table_files(spark, root, "route_responses")
    geocode_dir, geocode_glob = table_files(spark, root, "geocode_responses")
    return cache.stacked(*cache.route_cache_stream(spark, source, folder, route_glob, geocode_glob, geocode_dir=geocode_dir))


def stop_updates_stream_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flatten snapshot files into the stored stop-updates table as they land; returns the table."""
    folder = out or run_folder(spark, "stop_updates_stream_ingest")
    source, glob = table_files(spark, root, "rt_entities")
    return rs.stop_updates_stream_ingest(spark, source, f"{folder}/stop_updates", f"{folder}/checkpoint", glob=glob)


def live_travel_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Live travel times per snapshot as its files land; returns the stored results."""
    folder = out or run_folder(spark, "live_travel_stream")
    source, glob = table_files(spark, root, "rt_entities")
    return rs.live_travel_stream(spark, source, f"{folder}/out", f"{folder}/checkpoint", glob=glob)


def latest_predictions_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keep the current-predictions table up to date as snapshot files land; returns it."""
    folder = out or run_folder(spark, "latest_predictions_stream")
    source, glob = table_files(spark, root, "rt_entities")
    return rs.latest_predictions_stream(spark, source, f"{folder}/current_predictions", f"{folder}/checkpoint", glob=glob)


def best_commute_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Answer requests once each as their files land; returns the answers."""
    t = Tables(spark, root)
    folder = out or run_folder(spark, "best_commute_stream")
    source, glob = table_files(spark, root, "commute_requests")
    answers, _ = rq.best_commute_stream(spark, source, t.train_times, t.stops, _gazetteer(t), _legs(t),
                                        f"{folder}/out", f"{folder}/checkpoint", glob=glob)
    return answers


# --- zipped feeds ---------------------------------------------------------------------------------------

def gtfs_archive_load(spark: SparkSession, root: str) -> DataFrame:
    """Typed stops, routes, trips and calls of every usable feed download, with feed id and file order."""
    return read_feeds(Tables(spark, root).feed_archives).where("member <> 'feed'")


def timetable_changes(spark: SparkSession, root: str) -> DataFrame:
    """Trips that a new download of a feed adds, removes or changes, to see what a new timetable alters."""
    return feeds.timetable_changes(materialize(read_feeds(Tables(spark, root).feed_archives)))
