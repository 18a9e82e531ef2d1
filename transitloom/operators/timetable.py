"""Build the typed timetable used for analysis and routing, with raw tables deduplicated to one row per key.

Unlike stop events, joins here never fan out: of conflicting rows, the first in ascending order (nulls last) is kept.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.concurrency import run_concurrently
from transitloom.functions.columns import exprs
from transitloom.functions.geo import haversine_metres
from transitloom.functions.modes import UNKNOWN_MODE, route_mode
from transitloom.functions.parsing import clock_seconds, finite_number
from transitloom.model import ROUTE_KEY, STATION_KEY, STOP_KEY, TRIP_KEY, Feeds
from transitloom.operators.calendar import active_trips
from transitloom.operators.events import STATION_ID_SQL
from transitloom.relational import (
    first_per_group,
    left_join_by_group,
    union_by_name,
    estimate_num_partitions,
)
from transitloom.scratch import store

# SQL window over a trip's stop times. Rows are already unique by `seq`, so duplicates can't skew a partition.
TRIP_WINDOW_SPEC = "PARTITION BY dataset_id, trip_id ORDER BY seq"
# Tie-breakers for rows with the same trip and sequence number; the first in ascending order is kept.
CALL_DEDUP_ORDER = ("arrival_s", "departure_s", "stop_id")
BOARDING_COLUMNS = ("pickup_type", "drop_off_type")
# Feeds with more stop times than this are salted by trip to spread them across several tasks.
CALLS_PER_SHARE = 200_000

_UNUSABLE_REASON = r"""CASE
    WHEN trip_id IS NULL THEN 'no trip'
    WHEN stop_id IS NULL THEN 'no stop'
    WHEN stop_sequence IS NULL THEN 'no sequence'
    WHEN stop_sequence NOT RLIKE r'^ *[0-9]{1,9} *\z' THEN 'malformed sequence'
END"""

_POSITION_FAULT = """CASE
    WHEN coalesce(trim(stop_lat), '') = '' OR coalesce(trim(stop_lon), '') = '' THEN 'missing'
    WHEN latitude IS NULL OR longitude IS NULL THEN 'junk'
    WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'range'
    WHEN latitude = 0 AND longitude = 0 THEN 'zero'
END"""


def unusable_stop_times(stop_times: DataFrame) -> DataFrame:
    """Return raw rows that lack a trip ID, stop ID or valid sequence number, with the rejection `reason`."""
    return stop_times.selectExpr("*", f"{_UNUSABLE_REASON} AS reason").filter(
        "reason IS NOT NULL"
    )


def usable_stop_times(stop_times: DataFrame, *extra_columns: str) -> DataFrame:
    """Filter out unusable stop times and parse the rest. Also supports streaming DataFrames.

    If only one of the arrival and departure times is present, it is used for both.
    """
    return (
        stop_times.filter(f"{_UNUSABLE_REASON} IS NULL")
        # Departure usually equals arrival, so avoid parsing the same value twice.
        .withColumn("departure_time", F.expr("nullif(departure_time, arrival_time)"))
        .withColumns(
            {
                "arrives": clock_seconds("arrival_time"),
                "departs": clock_seconds("departure_time"),
            }
        )
        .selectExpr(
            *TRIP_KEY,
            "try_cast(stop_sequence AS int) AS seq",
            "stop_id",
            "coalesce(arrives, departs) AS arrival_s",
            "coalesce(departs, arrives) AS departure_s",
            *extra_columns,
        )
    )


def clean_stop_times(
    stop_times: DataFrame, *extra_columns: str, stops: DataFrame | None = None
) -> DataFrame:
    """Return one typed row per trip and `seq`, with times in seconds since the start of the service day.

    If `stops` (one row per stop) is given, its columns are left-joined and the result is partitioned by trip.
    Stops are co-partitioned with the stop times, so no shuffle splits a trip across partitions.
    """
    dedup_order = ", ".join(
        f"{name} NULLS LAST" for name in (*CALL_DEDUP_ORDER, *extra_columns)
    )
    calls = usable_stop_times(stop_times, *extra_columns)
    if stops is None:
        return first_per_group(calls, [*TRIP_KEY, "seq"], dedup_order)
    salted_key = ["dataset_id", "share"]
    n_partitions = estimate_num_partitions(stop_times)
    calls_with_stops = left_join_by_group(
        *_salt_by_trip(stop_times, calls, stops, dedup_order),
        salted_key,
        ["stop_id"],
        n_partitions,
    )
    return (
        first_per_group(calls_with_stops, [*salted_key, "trip_id", "seq"], dedup_order)
        .drop("share")
        .repartition(n_partitions, *TRIP_KEY)
    )


def _salt_by_trip(
    stop_times: DataFrame, calls: DataFrame, stops: DataFrame, dedup_order: str
) -> tuple[DataFrame, DataFrame]:
    """Hash each feed's trips into salt buckets (`share`) of about `CALLS_PER_SHARE` stop times.

    Stops are replicated to every bucket that references them.
    """
    bucket_counts = stop_times.groupBy("dataset_id").agg(
        F.expr(f"ceil(count(*) / {CALLS_PER_SHARE}) AS n_shares")
    )
    large_feeds = store(bucket_counts.filter("n_shares > 1"))
    first_bucket_stops = stops.withColumn("share", F.lit(0))
    if large_feeds.isEmpty():
        return calls.withColumn("share", F.lit(0)), first_bucket_stops

    trip_sizes = stop_times.join(large_feeds, "dataset_id").groupBy(*TRIP_KEY).count()
    if not trip_sizes.filter(f"count > {CALLS_PER_SHARE}").isEmpty():
        # A heavily duplicated trip would skew its bucket, so deduplicate first; each task drops its duplicates map-side.
        calls = store(first_per_group(calls, [*TRIP_KEY, "seq"], dedup_order))
    salt_expr = "coalesce(int(pmod(xxhash64(trip_id), n_shares)), 0) AS share"
    calls = calls.join(large_feeds, "dataset_id", "left").selectExpr(
        "* EXCEPT (n_shares)", salt_expr
    )
    salted_stop_keys = calls.filter("share > 0").select(*STOP_KEY, "share").distinct()
    return calls, union_by_name(
        [first_bucket_stops, stops.join(salted_stop_keys, [*STOP_KEY])]
    )


def clean_stops(stops: DataFrame) -> DataFrame:
    """Return one row per stop with its station ID and its own coordinates.

    Invalid coordinates are set to null, with the reason in `position_fault`.
    """
    dedup_order = ", ".join(
        f"{name} NULLS LAST"
        for name in ("parent_station", "stop_name", "stop_lat", "stop_lon")
    )
    return (
        first_per_group(stops.filter("stop_id IS NOT NULL"), STOP_KEY, dedup_order)
        .withColumns(
            {
                "latitude": finite_number("stop_lat"),
                "longitude": finite_number("stop_lon"),
            }
        )
        .selectExpr("*", f"{_POSITION_FAULT} AS position_fault")
        .selectExpr(
            *STOP_KEY,
            f"{STATION_ID_SQL} AS station_id",
            "stop_name",
            "IF(position_fault IS NULL, latitude, NULL) AS latitude",
            "IF(position_fault IS NULL, longitude, NULL) AS longitude",
            "position_fault",
        )
    )


def route_modes(routes: DataFrame) -> DataFrame:
    """Return each distinct route and raw `route_type` with its `mode` label."""
    route_types = (
        routes.filter("route_id IS NOT NULL")
        .selectExpr(*ROUTE_KEY, "route_type")
        .distinct()
    )
    return route_types.withColumn("mode", route_mode("route_type"))


def running_trips(feeds: Feeds, day: date) -> DataFrame:
    """Return one row per trip active on `day`, with its route, direction and mode."""
    candidates = active_trips(feeds, day).filter(
        "trip_id IS NOT NULL AND route_id IS NOT NULL"
    )
    modes = (
        feeds["routes"]
        .groupBy(*ROUTE_KEY)
        .agg(F.min(route_mode("route_type")).alias("mode"))
    )
    return (
        first_per_group(candidates, TRIP_KEY, "route_id, direction_id NULLS LAST")
        .join(modes, [*ROUTE_KEY], "left")
        .selectExpr(
            *TRIP_KEY,
            "route_id",
            "direction_id",
            f"coalesce(mode, '{UNKNOWN_MODE}') AS mode",
        )
    )


def day_timetable(
    feeds: Feeds, day: date, *extra_columns: str, by_trip: bool = False
) -> DataFrame:
    """Return the day's deduplicated stop times at known stops, enriched with trip and station details.

    Stop times are parsed and deduplicated map-side, so a heavily duplicated trip shuffles at most one row
    per sequence number per task. `extra_columns` lists additional `stop_times` columns to pass through.

    `by_trip` returns the same rows partitioned by trip, which makes downstream per-trip operations much cheaper.
    In that mode, duplicates are dropped before the shuffle only if a trip is too large for one task.
    """
    stops = clean_stops(feeds["stops"])
    stations = stops.selectExpr(
        "dataset_id",
        "stop_id AS station_id",
        "stop_name AS station_name",
        "latitude",
        "longitude",
    )
    stops_with_stations = stops.selectExpr(*STOP_KEY, "station_id").join(
        stations, [*STATION_KEY], "left"
    )
    # Spark overestimates join output sizes. Materialize both lookups so they are broadcast when small enough.
    lookup_jobs = (
        partial(store, df) for df in (running_trips(feeds, day), stops_with_stations)
    )
    trips, stops_with_stations = run_concurrently(stops.sparkSession, lookup_jobs)
    if by_trip:
        calls = clean_stop_times(
            feeds["stop_times"], *extra_columns, stops=stops_with_stations
        )
        calls = calls.filter("station_id IS NOT NULL").join(trips, [*TRIP_KEY])
    else:
        calls = (
            clean_stop_times(feeds["stop_times"], *extra_columns)
            .join(trips, [*TRIP_KEY])
            .join(stops_with_stations, [*STOP_KEY])
        )
    return calls.selectExpr(
        *TRIP_KEY,
        "seq",
        "route_id",
        "direction_id",
        "mode",
        "stop_id",
        "station_id",
        "station_name",
        "latitude",
        "longitude",
        "arrival_s",
        "departure_s",
        *extra_columns,
    )


def served_stations(timetable: DataFrame) -> DataFrame:
    """Aggregate the timetable by station: stop time and route counts, modes, and first and last departures."""
    station_columns = [*STATION_KEY, "station_name", "latitude", "longitude"]
    return (
        timetable.groupBy(*station_columns, "route_id", "mode")
        .agg(
            *exprs(
                "count(*) AS n_calls",
                "min(departure_s) AS first_s",
                "max(departure_s) AS last_s",
            )
        )
        .groupBy(*station_columns)
        .agg(
            *exprs(
                "sum(n_calls) AS n_calls",
                "count(*) AS n_routes",
                "sort_array(collect_set(mode)) AS modes",
                "min(first_s) AS first_s",
                "max(last_s) AS last_s",
            )
        )
    )


def add_trip_end_flags(calls: DataFrame) -> DataFrame:
    """Add `is_first` and `is_last` flags marking the first and last stop of each trip."""
    return calls.selectExpr(
        "*",
        f"lag(seq) OVER ({TRIP_WINDOW_SPEC}) IS NULL AS is_first",
        f"lead(seq) OVER ({TRIP_WINDOW_SPEC}) IS NULL AS is_last",
    )


def trip_legs(timetable: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive stops in a trip, with the run time and distance between their stations."""
    lead_columns = ("station_id", "arrival_s", "latitude", "longitude")
    return (
        timetable.selectExpr(
            "*",
            *(
                f"lead({name}) OVER ({TRIP_WINDOW_SPEC}) AS next_{name}"
                for name in lead_columns
            ),
        )
        .filter("next_station_id IS NOT NULL")
        .withColumn(
            "metres",
            haversine_metres(
                "latitude", "longitude", "next_latitude", "next_longitude"
            ),
        )
        .selectExpr(
            *TRIP_KEY,
            "seq",
            "route_id",
            "mode",
            "station_id AS from_station",
            "next_station_id AS to_station",
            "departure_s AS depart_s",
            "next_arrival_s AS arrive_s",
            "next_arrival_s - departure_s AS run_s",
            "metres",
        )
    )


def interpolate_stop_times(calls: DataFrame, *extra_columns: str) -> DataFrame:
    """Linearly interpolate missing times in the output of `clean_stop_times` between the nearest timed stops."""

    def nearest_timed_stop_sql(time_column: str, direction: str) -> str:
        # Two running frames with opposite sort orders are O(n); an UNBOUNDED FOLLOWING frame would be O(n^2).
        frame = f"{TRIP_WINDOW_SPEC} {direction} ROWS UNBOUNDED PRECEDING"
        return f"last(IF({time_column} IS NULL, NULL, struct(place, {time_column} AS time)), true) OVER ({frame})"

    numerator = "bigint(later.time - earlier.time) * (place - earlier.place)"
    denominator = "later.place - earlier.place"
    estimate_expr = f"int(earlier.time + ({numerator} - pmod({numerator}, {denominator})) DIV ({denominator}))"
    return (
        calls.selectExpr("*", f"row_number() OVER ({TRIP_WINDOW_SPEC}) AS place")
        .selectExpr("*", f"{nearest_timed_stop_sql('departure_s', 'ASC')} AS earlier")
        .selectExpr("*", f"{nearest_timed_stop_sql('arrival_s', 'DESC')} AS later")
        .selectExpr("*", f"IF(arrival_s IS NULL, {estimate_expr}, NULL) AS estimate")
        .selectExpr(
            *TRIP_KEY,
            "seq",
            "stop_id",
            "coalesce(arrival_s, estimate) AS arrival_s",
            "coalesce(departure_s, estimate) AS departure_s",
            "estimate IS NOT NULL AS interpolated",
            *extra_columns,
        )
    )
