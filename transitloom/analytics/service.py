"""Level-of-service metrics for one day. Every function takes the result of `day_timetable`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.functions.columns import exprs
from transitloom.functions.parsing import hour_of_day
from transitloom.model import ROUTE_KEY, STATION_KEY, TRIP_KEY
from transitloom.operators.timetable import trip_legs, add_trip_end_flags
from transitloom.relational import estimate_num_partitions
from transitloom.scratch import materialize

_DIRECTION_KEY = (*ROUTE_KEY, "direction_id")


def station_hourly_profile(timetable: DataFrame) -> DataFrame:
    """Count timed calls and routes per station and hour of day, with each hour's `share` of the station's calls."""
    return (
        timetable.filter("departure_s IS NOT NULL")
        .groupBy(*STATION_KEY, hour_of_day("departure_s").alias("hour"))
        .agg(*exprs("count(*) AS n_calls", "count(DISTINCT route_id) AS n_routes"))
        .selectExpr(
            "*",
            "n_calls / sum(n_calls) OVER (PARTITION BY dataset_id, station_id) AS share",
        )
    )


def route_headways(timetable: DataFrame) -> DataFrame:
    """Compute headways per route, direction and station, and the mean wait of a randomly arriving passenger."""
    group_cols = [*_DIRECTION_KEY, "station_id"]
    prev_departure = f"lag(departure_s) OVER (PARTITION BY {', '.join(group_cols)} ORDER BY departure_s)"
    return (
        add_trip_end_flags(timetable)
        .filter("departure_s IS NOT NULL AND NOT is_last")
        .selectExpr(*group_cols, "departure_s")
        # Deduplicating times bounds each window partition by the number of seconds in a service day.
        .distinct()
        .selectExpr(*group_cols, f"departure_s - {prev_departure} AS gap")
        .filter("gap IS NOT NULL")
        .groupBy(*group_cols)
        .agg(
            *exprs(
                "count(*) + 1 AS n_departures",
                "min(gap) AS min_gap_s",
                "median(gap) AS median_gap_s",
                "max(gap) AS max_gap_s",
                "sum(bigint(gap) * gap) / (2 * sum(gap)) AS mean_wait_s",
            )
        )
    )


def stopping_patterns(timetable: DataFrame) -> DataFrame:
    """Return the distinct `stations` sequences per route and direction, with trip count and smallest trip id."""
    return (
        timetable.groupBy(*_DIRECTION_KEY, "trip_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(seq, station_id))).station_id AS stations"
            )
        )
        .groupBy(*_DIRECTION_KEY, "stations")
        .agg(*exprs("count(*) AS n_trips", "min(trip_id) AS first_trip_id"))
    )


def trip_patterns(timetable: DataFrame) -> DataFrame:
    """Rank stopping patterns by trip count within each route and direction; rank 1 is the most frequent."""
    rank = f"row_number() OVER (PARTITION BY {', '.join(_DIRECTION_KEY)} ORDER BY n_trips DESC, first_trip_id)"
    return stopping_patterns(timetable).selectExpr(
        *_DIRECTION_KEY,
        f"{rank} AS pattern_rank",
        "stations",
        "n_trips",
        "first_trip_id",
    )


def route_production(timetable: DataFrame) -> DataFrame:
    """Compute each route's vehicle-kilometres and -hours, and its speed over trips with known distance and duration."""
    trips = (
        trip_legs(timetable)
        .groupBy(*TRIP_KEY, "route_id", "mode")
        .agg(
            *exprs(
                "coalesce(sum(metres), 0) / 1000 AS km",
                "greatest(max_by(arrive_s, seq) - min_by(depart_s, seq), 0) AS seconds",
                "count(metres) = count(*) AS located",
            )
        )
    )
    complete_trip_filter = "FILTER (WHERE located AND seconds > 0)"
    return trips.groupBy(*ROUTE_KEY, "mode").agg(
        *exprs(
            "count(*) AS n_trips",
            "sum(km) AS vehicle_km",
            "sum(seconds) / 3600 AS vehicle_hours",
            f"sum(km) {complete_trip_filter} / (sum(seconds) {complete_trip_filter} / 3600) AS speed_kmh",
        )
    )


def peak_vehicles(timetable: DataFrame) -> DataFrame:
    """Return the peak number of concurrent trips per feed and mode, and the first second it is reached."""
    group_cols = ["dataset_id", "mode"]
    return (
        timetable.groupBy(*TRIP_KEY, "mode")
        .agg(*exprs("min(departure_s) AS starts", "max(arrival_s) AS ends"))
        .filter("ends > starts")
        .selectExpr(*group_cols, "stack(2, starts, 1, ends, -1) AS (second, change)")
        # Pre-aggregating per second bounds the running sum's window by the day's length, regardless of feed size.
        .groupBy(*group_cols, "second")
        .agg(*exprs("sum(change) AS change", "count_if(change > 0) AS n_starting"))
        .selectExpr(
            "*",
            "sum(change) OVER (PARTITION BY dataset_id, mode ORDER BY second) AS under_way",
        )
        .groupBy(*group_cols)
        .agg(
            *exprs(
                "sum(n_starting) AS n_trips",
                "max(under_way) AS max_vehicles",
                "min(struct(-under_way, second)).second AS peak_s",
            )
        )
    )


def timed_transfers(
    timetable: DataFrame, min_wait_s: int = 120, max_wait_s: int = 1200
) -> DataFrame:
    """Count arrivals with a connecting departure within the wait limits, per station and route pair.

    Each departure is its route's next one for an interval of arrival times. Arrivals are range-joined to those
    intervals in time buckets of `max_wait_s`, so each match is a connection and hubs are split across buckets.
    Both sides are shuffled once, by station and bucket: a departure that can't serve a bucket doesn't affect it.
    """
    calls = materialize(
        add_trip_end_flags(timetable)
        .filter("arrival_s IS NOT NULL")
        .selectExpr(
            *STATION_KEY, "route_id", "arrival_s", "departure_s", "is_first", "is_last"
        )
    )
    feeder_key = [*STATION_KEY, "from_route_id"]
    arrivals = calls.filter("NOT is_first").withColumnRenamed(
        "route_id", "from_route_id"
    )
    join_key = [*STATION_KEY, "slot"]
    n_partitions = estimate_num_partitions(calls)
    arrival_counts = (
        arrivals.selectExpr(
            *feeder_key, "arrival_s", f"arrival_s DIV {max_wait_s} AS slot"
        )
        .repartition(n_partitions, *join_key)
        .groupBy(*join_key, "from_route_id", "arrival_s")
        .count()
    )

    earliest = f"greatest(0, departure_s - {max_wait_s})"
    latest = f"(departure_s - {min_wait_s})"
    prev_departure = f"lag(departure_s) OVER (PARTITION BY {', '.join(join_key)}, to_route_id ORDER BY departure_s)"
    intervals = (
        calls.filter(f"NOT is_last AND {earliest} <= {latest}")
        .selectExpr(*STATION_KEY, "route_id AS to_route_id", "departure_s")
        .selectExpr(
            "*",
            f"explode(sequence({earliest} DIV {max_wait_s}, {latest} DIV {max_wait_s})) AS slot",
        )
        .repartition(n_partitions, *join_key)
        .selectExpr(
            "*",
            f"greatest({earliest}, {prev_departure} - {min_wait_s} + 1) AS earliest",
            f"{latest} AS latest",
        )
        .filter("earliest <= latest")
    )
    connections = (
        arrival_counts.join(intervals, join_key)
        .filter(
            "from_route_id != to_route_id AND arrival_s BETWEEN earliest AND latest"
        )
        .groupBy(*feeder_key, "to_route_id")
        .agg(
            *exprs(
                "sum(count) AS n_connected",
                "sum(count * (departure_s - arrival_s)) / sum(count) AS mean_wait_s",
            )
        )
    )
    totals = arrivals.groupBy(*feeder_key).agg(F.expr("count(*) AS n_arrivals"))
    return connections.join(totals, feeder_key).selectExpr(
        *feeder_key, "to_route_id", "n_arrivals", "n_connected", "mean_wait_s"
    )
