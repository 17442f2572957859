"""Stations: main line per stop, the station catalog, and locating train-times names at stops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railreach.operators.common import broadcast_within

# Stops are a small dimension of the feed; where patterns are compared with all stops, these are broadcast up to this size.
MAX_BROADCAST_STOPS = 200_000
PIECE = 3
#: ASCII text in which no character has a special meaning in a regex.
PLAIN_NAME = r"^[\x20-\x7E&&[^\\^$.|?*+()\[\]{}]]+$"


def station_main_line(stop_times: DataFrame, trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Most frequent route of each stop's calls; ties go to the smallest route id.

    Every stop_times row counts (repeats included); calls of unknown trips or null routes do not. Ids are
    compared as numbers when every route id in ``trips`` is digits only (so 2 beats 10), else as text.
    Counting is a two-phase aggregation (map-side partial counts), so the terminal stop, which carries a
    large share of all calls, is combined before the shuffle.
    """
    numeric_ids = trips.where(F.col("route_id").isNotNull()).select(
        F.coalesce(F.bool_and(F.col("route_id").rlike(r"^\d+$")), F.lit(True))).scalar()
    calls = (
        stop_times.select("trip_id", "stop_id")
        .join(trips.select("trip_id", "route_id").where(F.col("route_id").isNotNull()), "trip_id")
        .groupBy("stop_id", "route_id").agg(F.count(F.lit(1)).alias("calls"))
    )
    keyed = calls.withColumn("k", F.when(numeric_ids, F.col("route_id").try_cast("decimal(38,0)")))
    best = keyed.groupBy("stop_id").agg(
        F.min_by(F.struct("route_id", "calls"), F.struct((-F.col("calls")).alias("n"), F.col("k"),
                                                         F.col("route_id").alias("t"))).alias("best"))
    names = routes.select("route_id", F.col("route_long_name").alias("Line"))
    return best.select("stop_id", "best.route_id", "best.calls").join(names, "route_id", "left").select(
        "stop_id", "route_id", "calls", "Line")


def station_catalog(stops: DataFrame, main_line: DataFrame) -> DataFrame:
    """Every stop with its main line (null when it has no calls); ``complete`` marks searchable rows."""
    cat = (
        stops.select("stop_id", "stop_name", "stop_lat", "stop_lon")
        .join(main_line.select("stop_id", "Line"), "stop_id", "left")
        .distinct()
    )
    complete = (F.col("stop_name").isNotNull() & F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull()
                & F.col("Line").isNotNull())
    return cat.withColumn("complete", complete)


def _distinct_names(train_times: DataFrame) -> DataFrame:
    return train_times.select(F.col("stop_name").alias("name")).where(F.col("name").isNotNull()).distinct()


def _pieces(text: Column) -> Column:
    """The distinct three-letter pieces of a text; none if it is shorter."""
    last = F.length(text) - (PIECE - 1)
    starts = F.when(last > 0, F.sequence(F.lit(1), F.greatest(last, F.lit(1))))
    return F.array_distinct(F.transform(starts, lambda at: text.substr(at, F.lit(PIECE))))


def _matches(names: DataFrame, stops: DataFrame, folded: Column, condition: Column) -> DataFrame:
    """Each name with every stop that ``condition`` accepts.

    ``names`` has the name, the ``pattern`` that the condition compares, and in ``part`` a text that any matching stop holds
    within its ``folded`` name, or null if there is none. An index of three-letter pieces gives each part's rarest piece and the
    stops that hold it, so only these are compared. Names without a part, or with a shorter one, are compared with all stops.
    """
    stop_side = stops.where("stop_name IS NOT NULL").select(
        "stop_pos", "stop_id", F.col("stop_name").alias("matched_name"), "stop_lat", "stop_lon")
    index = stop_side.withColumn("piece", F.explode(_pieces(folded)))
    sizes = index.groupBy("piece").agg(F.count(F.lit(1)).alias("holders"))
    own = names.select("name", "pattern", F.explode(_pieces(F.col("part"))).alias("piece")).join(sizes, "piece", "left")
    rarest = own.groupBy("name", "pattern").agg(F.min_by("piece", F.coalesce("holders", F.lit(0))).alias("piece"))
    near = rarest.join(index, "piece").where(condition).drop("piece")
    rest = names.where(F.col("part").isNull() | (F.length("part") < PIECE)).select("name", "pattern")
    return near.unionByName(rest.join(broadcast_within(stop_side, MAX_BROADCAST_STOPS), condition))


def _first_match(names: DataFrame, matches: DataFrame, priority: Column) -> DataFrame:
    """Every name with the matching stop of least ``priority``, or nulls."""
    best = matches.groupBy("name").agg(F.min_by(F.struct("stop_id", "matched_name", "stop_lat", "stop_lon"), priority).alias("m"))
    return names.select("name").join(best, "name", "left").select(
        F.col("name").alias("stop_name"), "m.stop_id", "m.matched_name", "m.stop_lat", "m.stop_lon")


def station_name_match(train_times: DataFrame, stops: DataFrame) -> DataFrame:
    """First stop (file order) whose name contains the train name as a case-insensitive regex.

    Names keep their regex meaning ('.' and '(' are special), are not trimmed, and null stop names never
    match. A name with no match keeps null stop and coordinates, and so does one that is no valid regex.
    """
    plain = F.col("name").rlike(PLAIN_NAME)
    # Text without special characters is a valid regex. Any other is compiled first; null if that fails.
    compiled = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), F.concat(F.lit("(?iu)"), "name"))
    names = _distinct_names(train_times).select(
        "name", F.when(plain, F.concat(F.lit("(?iu)"), "name")).otherwise(compiled).alias("pattern"),
        F.when(plain, F.lower("name")).alias("part"))
    # The letters beyond ASCII that a regex takes for s and i when it ignores case.
    folded = F.lower(F.translate("matched_name", "\u017f\u0131\u0130", "sii"))
    matches = _matches(names, stops, folded, F.expr("regexp_like(matched_name, pattern)"))
    return _first_match(names, matches, F.col("stop_pos"))


def _literal_names(train_times: DataFrame) -> DataFrame:
    return _distinct_names(train_times).select("name", F.lower("name").alias("pattern"), F.lower("name").alias("part"))


def _literal_matches(names: DataFrame, stops: DataFrame) -> DataFrame:
    folded = F.lower("matched_name")
    return _matches(names, stops, folded, F.contains(folded, F.col("pattern")))


def station_name_match_exact_first(train_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Literal, case-insensitive match: the first stop with an equal name, else the first containing it."""
    names = _literal_names(train_times)
    priority = F.struct((F.lower("matched_name") != F.col("pattern")).alias("not_exact"), F.col("stop_pos"))
    return _first_match(names, _literal_matches(names, stops), priority)


def station_name_ambiguity(train_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Train names whose regex match and exact-first match land on different stops (null counts as a value)."""
    regex = station_name_match(train_times, stops).select("stop_name", F.col("stop_id").alias("regex_stop_id"))
    exact = station_name_match_exact_first(train_times, stops).select("stop_name", F.col("stop_id").alias("exact_stop_id"))
    candidates = _literal_matches(_literal_names(train_times), stops).groupBy(F.col("name").alias("stop_name")).agg(
        F.count(F.lit(1)).alias("candidates"))
    both = regex.join(exact, "stop_name").where(~F.col("regex_stop_id").eqNullSafe(F.col("exact_stop_id")))
    return both.join(candidates, "stop_name", "left").select(
        "stop_name", "regex_stop_id", "exact_stop_id", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"))
