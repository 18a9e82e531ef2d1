"""Stop events: a day's stop times, joined to their stations, routes and agencies.

Feeds may contain conflicting rows for one stop, route or agency id. Each combination of them counts as
an event. `stop_events` lists those combinations; `platforms` and `route_variants` return row counts
instead, so that aggregations can use them as weights and avoid a join fan-out on the largest table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.functions.columns import min_struct
from transitloom.functions.parsing import clock_hour
from transitloom.model import Day, Feeds
from transitloom.operators.calendar import active_trips
from transitloom.operators.identifiers import global_id
from transitloom.operators.validation import with_header

STATION_ID_SQL = "coalesce(nullif(parent_station, ''), stop_id)"
STATION_ATTRIBUTES = ("stop_name", "stop_lat", "stop_lon")
ROUTE_DETAILS = (
    "route_short_name",
    "route_long_name",
    "agency_id",
    "agency_name",
    "agency_lang",
)
CALL_COLUMNS = (
    "trip_id",
    "stop_id",
    "stop_sequence",
    "arrival_time",
    "pickup_type",
    "drop_off_type",
)


def _distinct_stops(feeds: Feeds) -> DataFrame:
    stops = feeds["stops"].filter("stop_id IS NOT NULL")
    if "extra" in stops.columns:
        stops = stops.withColumn("extra", F.map_entries("extra"))
    return stops.distinct().selectExpr("*", f"{STATION_ID_SQL} AS station_id")


def stop_stations(feeds: Feeds) -> DataFrame:
    """Join each stop to its station's raw name and coordinates, resolving one level of `parent_station`.

    A stop whose parent doesn't exist gets nulls rather than its own name and coordinates.
    """
    stops = _distinct_stops(feeds)
    stations = stops.selectExpr(
        *feeds.key, "stop_id AS station_id", *STATION_ATTRIBUTES
    )
    station_stops = with_header(feeds, "stops", stops).selectExpr(
        *feeds.key,
        "stop_id",
        "IF(location_type = '' OR NOT array_contains(header, 'location_type'), '0', location_type)"
        " AS location_type",
        "station_id",
    )
    return station_stops.join(stations, [*feeds.key, "station_id"], "left").selectExpr(
        *station_stops.columns, *STATION_ATTRIBUTES
    )


def platforms(feeds: Feeds) -> DataFrame:
    """Return one row per stop and station, with the minimum station attribute tuple and `stop_copies`.

    `stop_copies` is the pair's row count in `stop_stations`.
    """
    stops = _distinct_stops(feeds)
    stop_counts = stops.groupBy(*feeds.key, "stop_id", "station_id").agg(
        F.expr("count(*) AS n_stop_rows")
    )
    stations = stops.groupBy(*feeds.key, F.expr("stop_id AS station_id")).agg(
        F.expr("count(*) AS n_station_rows"),
        min_struct(*STATION_ATTRIBUTES).alias("station"),
    )
    return stop_counts.join(stations, [*feeds.key, "station_id"], "left").selectExpr(
        *feeds.key,
        "stop_id",
        "station_id",
        *(f"station.{name}" for name in STATION_ATTRIBUTES),
        "n_stop_rows * coalesce(n_station_rows, 1) AS stop_copies",
    )


def route_agencies(feeds: Feeds) -> DataFrame:
    """Join each route to its agency by global id, filling in missing short and long names where possible.

    If the routes file has no `agency_id` column, every route defaults to the feed's first agency. If
    the agency file lacks that column or has no rows, the agency id defaults to the empty string.
    """
    routes, agencies = _routes_and_agencies(feeds)
    return routes.join(agencies, [*feeds.key, "agency_id"], "left").selectExpr(
        *feeds.key, "route_id", "route_type", *ROUTE_DETAILS
    )


def route_variants(feeds: Feeds) -> DataFrame:
    """Return one row per route and raw `route_type`, with the minimum route detail tuple and `route_copies`.

    `route_copies` is the pair's row count in `route_agencies`.
    """
    routes, agencies = _routes_and_agencies(feeds)
    agencies_by_id = agencies.groupBy(*feeds.key, "agency_id").agg(
        F.expr("count(*) AS n_agencies"),
        min_struct("agency_name", "agency_lang").alias("agency"),
    )
    variant_key = [*feeds.key, "route_id", "route_type"]
    return (
        routes.join(
            agencies_by_id.selectExpr("*", "agency.*"),
            [*feeds.key, "agency_id"],
            "left",
        )
        .groupBy(*variant_key)
        .agg(
            F.expr("sum(coalesce(n_agencies, 1)) AS route_copies"),
            min_struct(*ROUTE_DETAILS).alias("details"),
        )
        .selectExpr(
            *variant_key, *(f"details.{name}" for name in ROUTE_DETAILS), "route_copies"
        )
    )


def _routes_and_agencies(feeds: Feeds) -> tuple[DataFrame, DataFrame]:
    """Return deduplicated routes and agencies, with defaults applied for missing fields."""
    explicit_agency_id = F.when(
        F.expr("array_contains(header, 'agency_id')"), global_id("agency_id")
    )
    agencies = with_header(feeds, "agency", feeds["agency"]).withColumn(
        "agency_id", explicit_agency_id.otherwise("")
    )
    first_agencies = agencies.groupBy(*feeds.key).agg(
        F.expr("min(struct(row_no, agency_id)) AS first")
    )
    long_name_sql = "IF(array_contains(header, 'route_long_name'), route_long_name, route_short_name)"
    routes = (
        with_header(feeds, "routes", feeds["routes"].filter("route_id IS NOT NULL"))
        .join(first_agencies, [*feeds.key], "left")
        .withColumn(
            "agency_id",
            explicit_agency_id.otherwise(
                F.expr("IF(first IS NULL, '', first.agency_id)")
            ),
        )
        .selectExpr(
            *feeds.key,
            "route_id",
            "route_type",
            f"coalesce(nullif(route_short_name, ''), {long_name_sql}) AS route_short_name",
            f"{long_name_sql} AS route_long_name",
            "agency_id",
        )
    )
    return (
        routes.distinct(),
        agencies.selectExpr(
            *feeds.key, "agency_id", "agency_name", "agency_lang"
        ).distinct(),
    )


def trip_routes(feeds: Feeds, day: Day) -> DataFrame:
    """Return the distinct (`trip_id`, `route_id`) pairs active on `day`."""
    return (
        active_trips(feeds, day)
        .selectExpr(*feeds.key, "trip_id", "route_id")
        .distinct()
    )


def stop_events(feeds: Feeds, day: Day) -> DataFrame:
    """Return each distinct stop time on `day`, once per matching row of `stop_stations` and `route_agencies`."""
    return (
        feeds["stop_times"]
        .selectExpr(*feeds.key, *CALL_COLUMNS)
        .join(trip_routes(feeds, day), [*feeds.key, "trip_id"])
        .distinct()
        .join(stop_stations(feeds), [*feeds.key, "stop_id"])
        .join(route_agencies(feeds), [*feeds.key, "route_id"])
        .withColumn("arrival_hour", clock_hour("arrival_time"))
        .selectExpr(
            *feeds.key,
            "trip_id",
            "stop_id",
            "stop_sequence",
            "arrival_time",
            "arrival_hour",
            "coalesce(pickup_type, '0') AS pickup_type",
            "coalesce(drop_off_type, '0') AS drop_off_type",
            "station_id",
            *STATION_ATTRIBUTES,
            "route_id",
            "route_type",
            *ROUTE_DETAILS,
        )
    )
