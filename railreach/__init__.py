"""railreach: commuter-rail travel-time analytics on Spark DataFrames.

The package turns a static timetable feed, stored realtime snapshots, commute
requests and stored geocoder/router replies into rankings of stations by
driving plus train time, live minutes to the terminal, and feed checks.

Layout:
    functions/  column expressions (parsing, rounding, local time)
    sources/    table loading, reply parsing, archive scans and sinks
    operators/  reusable DataFrame operators (stations, calendar, realtime, ...)
    plans/      end-to-end jobs, each a function of DataFrames plus a
                ``(spark, root)`` entry that loads the tables from a folder
    streaming/  restartable Structured Streaming versions of the live jobs
"""

DEFAULT_TERMINAL_IDS = ("1",)
LOCAL_ZONE = "America/New_York"
