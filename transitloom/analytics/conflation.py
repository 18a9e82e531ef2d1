"""Conflate overlapping feeds into one GTFS feed with deduplicated stops, routes, trips and calendars.

* Nearby stations with equal or nearly equal normalized names are merged transitively into one stop.
* Trips with the same mode, stop sequence and times are duplicates, even if one lacks a time or location at an
  intermediate stop. The merged trip runs on the union of their service dates.
* Routes are merged transitively into one line if they share a trip, or share a mode, a name and a stop.
* Calendars are identified by their set of dates, which may span any years.

Each merged entity takes its attributes from its best source record. Source precedence is the operator's own
feed, then aggregate feeds, then community feeds, then feeds missing from the catalog.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.analytics.components import connected_components
from transitloom.analytics.date_runs import as_gtfs_calendars, merge_runs, service_runs
from transitloom.analytics.proximity import proximity_links
from transitloom.analytics.stations import WALKING_DISTANCE_M, node_name, similar_spots
from transitloom.functions.columns import content_digest, exprs
from transitloom.functions.modes import published_route_type, route_mode
from transitloom.functions.parsing import format_gtfs_time
from transitloom.functions.text import reduce_name, trim_space
from transitloom.model import (
    ROUTE_KEY,
    SERVICE_KEY,
    STATION_KEY,
    STOP_KEY,
    TRIP_KEY,
    Feeds,
)
from transitloom.operators.events import route_variants
from transitloom.operators.identifiers import global_id
from transitloom.operators.timetable import (
    TRIP_WINDOW_SPEC,
    BOARDING_COLUMNS,
    clean_stop_times,
    clean_stops,
    unusable_stop_times,
)
from transitloom.relational import (
    first_per_group,
    union_by_name,
    estimate_num_partitions,
)
from transitloom.scratch import materialize, store, store_bucketed

MISSPELLING_DISTANCE_M = 100

_DROPPED_CALL_COLUMNS = (*TRIP_KEY, "stop_sequence", "stop_id", "reason")
_REJECTION_REASON_SQL = """CASE
    WHEN mode IS NULL THEN 'unknown route'
    WHEN has_dates IS NULL THEN 'no service dates'
    WHEN n_calls IS NULL OR n_calls < 2 THEN 'too few located calls'
    WHEN origin.departure_s IS NULL OR destination.arrival_s IS NULL THEN 'untimed end'
    WHEN runs_backwards THEN 'time runs backwards'
END"""


class MergedFeed(NamedTuple):
    """Conflation result: GTFS `tables` by name, `lineage` for every source trip, and `dropped_calls` with reasons."""

    tables: dict[str, DataFrame]
    lineage: DataFrame
    dropped_calls: DataFrame


def conflate_feeds(
    feeds: Feeds, resources: DataFrame, fallback_url: str, timezone: str
) -> MergedFeed:
    """Merge the feeds into one. All agencies use `timezone`, and those without a URL use `fallback_url`.

    In the lineage, a trip's `outcome` is "kept", "copy", or its rejection reason. Rows with the first two
    outcomes include the merged trip, route and service IDs. Calls (stop times) at stops without a name or
    coordinates are dropped from the trip and counted in `n_dropped_calls`.
    """
    precedence = _compute_feed_precedence(resources)
    places = materialize(_conflate_stops(feeds, precedence))
    routes = materialize(_prepare_source_routes(feeds, precedence))
    n_buckets = estimate_num_partitions(feeds["stop_times"])
    calls, dropped_calls = _map_calls_to_places(feeds, places, n_buckets)
    service_date_ranges = materialize(service_runs(feeds))
    trips = _identify_duplicate_trips(
        _prepare_source_trips(feeds, service_date_ranges, routes, calls),
        calls,
        n_buckets,
    )
    valid_trips = trips.filter("problem IS NULL")

    journey_calendars, calendars = _merge_calendars(
        feeds, valid_trips, service_date_ranges
    )
    journeys = materialize(
        first_per_group(
            valid_trips,
            ["journey"],
            "n_calls DESC, n_timed DESC, precedence, dataset_id, trip_id",
        )
        .join(journey_calendars, "journey")
        .join(_conflate_routes(routes, valid_trips, calls), [*ROUTE_KEY])
    )
    national_ids = journeys.selectExpr(
        "journey",
        "struct(dataset_id, trip_id) AS kept",
        "journey AS national_trip_id",
        "line.id AS national_route_id",
        "calendar AS national_service_id",
    )
    outcome_expr = "coalesce(problem, IF(kept = struct(dataset_id, trip_id), 'kept', 'copy')) AS outcome"
    lineage = (
        trips.join(national_ids, "journey", "left")
        .join(dropped_calls.groupBy(*TRIP_KEY).count(), [*TRIP_KEY], "left")
        .selectExpr(
            *TRIP_KEY,
            outcome_expr,
            *national_ids.columns[2:],
            "coalesce(count, 0) AS n_dropped_calls",
        )
    )
    tables = _build_gtfs_tables(journeys, calls, places, fallback_url, timezone)
    return MergedFeed(
        tables | as_gtfs_calendars(calendars, ["service_id"]), lineage, dropped_calls
    )


def _compute_feed_precedence(resources: DataFrame) -> DataFrame:
    rank_expr = "CASE WHEN resources_community_resource_publisher IS NOT NULL THEN 2 WHEN is_agregat THEN 1 ELSE 0 END"
    return resources.groupBy(F.expr("string(resources_id) AS dataset_id")).agg(
        F.expr(f"min({rank_expr}) AS precedence")
    )


def _with_precedence(df: DataFrame, precedence: DataFrame) -> DataFrame:
    return df.join(precedence, "dataset_id", "left").fillna({"precedence": 3})


def _with_component_representative(
    members: DataFrame, fields_sql: str, output_col: str
) -> DataFrame:
    """Add an `output_col` struct with the component's `id` and the `fields_sql` of its top-ranked member."""
    members = materialize(members)
    representatives = first_per_group(members, ["component"], "precedence, node")
    return members.join(
        representatives.selectExpr(
            "component", f"struct(md5(node) AS id, {fields_sql}) AS {output_col}"
        ),
        "component",
    )


def _conflate_stops(feeds: Feeds, precedence: DataFrame) -> DataFrame:
    """Map each valid stop to its merged `place`. A stop with a missing or invalid parent is its own station."""
    stops = materialize(
        clean_stops(feeds["stops"]).withColumn("station_name", trim_space("stop_name"))
    )
    valid_stations = stops.filter(
        "latitude IS NOT NULL AND station_name != ''"
    ).selectExpr(
        "dataset_id", "stop_id AS station_id", "station_name", "latitude", "longitude"
    )
    stop_to_station = stops.join(
        valid_stations.selectExpr(*STATION_KEY, "true AS has_station"),
        [*STATION_KEY],
        "left",
    ).selectExpr(*STOP_KEY, "IF(has_station, station_id, stop_id) AS station_id")
    stations = materialize(
        _with_precedence(
            valid_stations.join(stop_to_station, [*STATION_KEY], "left_semi"),
            precedence,
        ).withColumns(
            {
                "name": reduce_name("station_name"),
                "node": F.expr(node_name("station_id")),
            }
        )
    )
    edges = proximity_links(stations, WALKING_DISTANCE_M, same=["name"]).union(
        _fuzzy_match_stations(stations)
    )
    merged_stations = _with_component_representative(
        connected_components(stations, edges),
        "station_name, latitude, longitude",
        "place",
    )
    return stop_to_station.join(merged_stations, [*STATION_KEY]).selectExpr(
        *STOP_KEY, "place"
    )


def _fuzzy_match_stations(stations: DataFrame) -> DataFrame:
    """Return edges between stations that have nearly equal names and are too close to be distinct stops."""
    locations = materialize(
        stations.groupBy("name", "latitude", "longitude").agg(
            F.expr("min(node) AS node")
        )
    )
    return (
        similar_spots(locations, MISSPELLING_DISTANCE_M)
        .filter("edits > 0")
        .selectExpr("node", "other_node")
    )


def _prepare_source_routes(feeds: Feeds, precedence: DataFrame) -> DataFrame:
    grouped_agencies = feeds["agency"].groupBy(
        "dataset_id", global_id("agency_id").alias("agency_id")
    )
    routes = first_per_group(
        route_variants(feeds), ROUTE_KEY, "route_type NULLS LAST"
    ).join(
        grouped_agencies.agg(F.expr("min(nullif(trim(agency_url), '')) AS agency_url")),
        ["dataset_id", "agency_id"],
        "left",
    )
    text_columns = ("route_short_name", "route_long_name", "agency_name")
    return _with_precedence(routes, precedence).withColumns(
        {"mode": route_mode("route_type"), "node": F.expr(node_name("route_id"))}
        | {"route_type": published_route_type("route_type")}
        | {name: trim_space(name) for name in text_columns}
    )


def _map_calls_to_places(
    feeds: Feeds, places: DataFrame, n_buckets: int
) -> tuple[DataFrame, DataFrame]:
    """Return the calls matched to a `place_id`, and the dropped calls with their `reason`.

    `call_no` is a call's position in its trip before unmatched calls are dropped.
    """
    # Hashes don't compress, so shuffle and store them as binary, which is half the size of hex.
    stops = places.selectExpr(*STOP_KEY, "unhex(place.id) AS place_id")
    calls = clean_stop_times(feeds["stop_times"], *BOARDING_COLUMNS, stops=stops)
    calls = store_bucketed(
        calls.selectExpr("*", f"row_number() OVER ({TRIP_WINDOW_SPEC}) AS call_no"),
        TRIP_KEY,
        n_buckets,
    )
    calls = calls.withColumn("place_id", F.expr("lower(hex(place_id))"))
    unmatched_calls = calls.filter("place_id IS NULL").selectExpr(
        "*",
        "string(seq) AS stop_sequence",
        "'unknown, unnamed or unlocated stop' AS reason",
    )
    dropped_calls = union_by_name(
        df.select(*_DROPPED_CALL_COLUMNS)
        for df in (unusable_stop_times(feeds["stop_times"]), unmatched_calls)
    )
    return calls.filter("place_id IS NOT NULL"), dropped_calls


def _prepare_source_trips(
    feeds: Feeds, service_date_ranges: DataFrame, routes: DataFrame, calls: DataFrame
) -> DataFrame:
    """Return each trip with a rejection reason (`problem`) or a blocking key (`outline`) of its mode and endpoints."""
    max_prior_departure = f"max(departure_s) OVER ({TRIP_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    trip_summaries = (
        calls.selectExpr(
            "*",
            f"arrival_s < {max_prior_departure} OR departure_s < arrival_s AS backwards",
        )
        .groupBy(*TRIP_KEY)
        .agg(
            content_digest("call_no", "place_id").alias("stop_list"),
            content_digest("call_no", "arrival_s", "departure_s").alias("timing"),
            *exprs(
                "count(*) AS n_calls",
                "count(arrival_s) AS n_timed",
                "bool_or(backwards) AS runs_backwards",
                "min(struct(call_no, place_id, departure_s)) AS origin",
                "max(struct(call_no, place_id, arrival_s)) AS destination",
            ),
        )
    )
    trips = (
        feeds["trips"]
        .filter("trip_id IS NOT NULL")
        .join(
            service_date_ranges.selectExpr(
                *SERVICE_KEY, "true AS has_dates"
            ).distinct(),
            [*SERVICE_KEY],
            "left",
        )
        .join(routes.selectExpr(*ROUTE_KEY, "mode", "precedence"), [*ROUTE_KEY], "left")
    )
    dedup_order = "has_dates NULLS LAST, mode IS NULL, route_id, direction_id NULLS LAST, trip_headsign NULLS LAST"
    blocking_key_expr = "md5(to_json(struct(mode, origin, destination)))"
    return (
        first_per_group(trips, TRIP_KEY, dedup_order)
        .drop("service_id")
        .join(trip_summaries, [*TRIP_KEY], "left")
        .selectExpr("*", f"{_REJECTION_REASON_SQL} AS problem")
        .selectExpr("*", f"IF(problem IS NULL, {blocking_key_expr}, NULL) AS outline")
    )


def _identify_duplicate_trips(
    trips: DataFrame, calls: DataFrame, n_buckets: int
) -> DataFrame:
    """Replace the `outline` blocking key with a `journey` ID shared by duplicate trips.

    If any trips in a block conflict on a stop or a time, the whole block is split by the corresponding digest.
    """
    conflict_conditions = {
        "stop_list": "min(place_id) < max(place_id)",
        "timing": "min(arrival_s) < max(arrival_s) OR min(departure_s) < max(departure_s)",
    }
    endpoint_columns = exprs(
        "origin.call_no AS first_call", "destination.call_no AS last_call"
    )
    trips = store_bucketed(
        trips.select("*", *endpoint_columns).drop("origin", "destination"),
        TRIP_KEY,
        n_buckets,
    )
    comparison_columns = ("first_call", "last_call", *conflict_conditions)
    valid_trips = trips.filter("outline IS NOT NULL").select(
        *TRIP_KEY, "outline", *comparison_columns
    )
    # Trips with equal digests match on every call, so only compare calls in blocks with multiple distinct digests.
    digest_expr = "unhex(md5(stop_list || timing))"
    ambiguous_blocks = (
        valid_trips.groupBy("outline")
        .agg(F.expr(f"min({digest_expr}) < max({digest_expr}) AS varies"))
        .filter("varies")
    )
    candidates = store(
        valid_trips.join(store(ambiguous_blocks), "outline", "left_semi")
    )
    for digest_col, condition in conflict_conditions.items():
        conflicts = (
            calls.join(candidates, [*TRIP_KEY])
            .filter("call_no NOT IN (first_call, last_call)")
            .groupBy("outline", "call_no")
            .agg(F.expr(f"{condition} AS is_disputed"))
            .filter("is_disputed")
            .drop("call_no")
            .distinct()
        )
        refined_key = F.expr(f"IF(is_disputed, md5(outline || {digest_col}), outline)")
        candidates = store(
            candidates.join(conflicts, "outline", "left")
            .withColumn("outline", refined_key)
            .drop("is_disputed")
        )
    resolved_trips = trips.join(
        candidates.selectExpr(*TRIP_KEY, "outline AS journey"), [*TRIP_KEY], "left"
    )
    resolved_trips = resolved_trips.withColumn(
        "journey", F.coalesce("journey", "outline")
    ).drop("outline", *comparison_columns)
    return store_bucketed(resolved_trips, TRIP_KEY, n_buckets)


def _merge_calendars(
    feeds: Feeds, trips: DataFrame, service_date_ranges: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each journey's `calendar`, and each calendar's date ranges keyed by `service_id`.

    Many journeys share the same set of services, so dates are merged once per distinct set (`mix`).
    """
    services = (
        feeds["trips"]
        .join(trips.select(*TRIP_KEY, "journey"), [*TRIP_KEY])
        .select("journey", *SERVICE_KEY)
        .distinct()
    )
    services = materialize(services)
    service_sets = materialize(
        services.groupBy("journey").agg(content_digest(*SERVICE_KEY).alias("mix"))
    )
    set_members = services.join(service_sets, "journey").drop("journey").distinct()
    merged_ranges = materialize(
        merge_runs(set_members.join(service_date_ranges, [*SERVICE_KEY]), ["mix"])
    )
    calendar_ids = materialize(
        merged_ranges.groupBy("mix").agg(
            content_digest("start", "end").alias("calendar")
        )
    )
    calendars = (
        merged_ranges.join(calendar_ids, "mix")
        .selectExpr("calendar AS service_id", "start", "end")
        .distinct()
    )
    return service_sets.join(calendar_ids, "mix").drop("mix"), materialize(calendars)


def _conflate_routes(
    routes: DataFrame, trips: DataFrame, calls: DataFrame
) -> DataFrame:
    """Map each route to its merged `line`.

    Routes that share a match key are linked to the first route with that key, to avoid generating all pairs.
    """
    stop_match_keys = (
        calls.join(trips, [*TRIP_KEY])
        .selectExpr(*ROUTE_KEY, "place_id")
        .distinct()
        .join(routes.filter("route_short_name != ''"), [*ROUTE_KEY])
        .selectExpr(
            "node",
            "unhex(md5(to_json(array(mode, lower(route_short_name), place_id)))) AS shared",
        )
    )
    match_keys = store(
        stop_match_keys.union(trips.selectExpr(node_name("route_id"), "unhex(journey)"))
    )
    node_bounds = match_keys.groupBy("shared").agg(
        *exprs("min(node) AS other_node", "max(node) AS last_node")
    )
    edges = match_keys.join(
        node_bounds.filter("other_node < last_node"), "shared"
    ).select("node", "other_node")
    fields_sql = (
        "coalesce(nullif(route_short_name, ''), route_id) AS route_short_name, route_long_name, agency_url, "
        "route_type, coalesce(nullif(agency_name, ''), dataset_id) AS agency_name"
    )
    return _with_component_representative(
        connected_components(routes, edges), fields_sql, "line"
    ).selectExpr(*ROUTE_KEY, "line")


def _build_gtfs_tables(
    journeys: DataFrame,
    calls: DataFrame,
    places: DataFrame,
    fallback_url: str,
    timezone: str,
) -> dict[str, DataFrame]:
    journey_calls = calls.join(journeys.selectExpr(*TRIP_KEY, "journey"), [*TRIP_KEY])
    merged_routes = journeys.selectExpr(
        "line.*", "md5(lower(line.agency_name)) AS agency_id"
    ).distinct()
    return {
        "agency": first_per_group(
            merged_routes, ["agency_id"], "agency_url NULLS LAST, agency_name"
        ).select(
            "agency_id",
            "agency_name",
            F.coalesce("agency_url", F.lit(fallback_url)).alias("agency_url"),
            F.lit(timezone).alias("agency_timezone"),
        ),
        "stops": places.join(journey_calls, [*STOP_KEY], "left_semi")
        .selectExpr("place.*")
        .distinct()
        .toDF("stop_id", "stop_name", "stop_lat", "stop_lon"),
        "routes": merged_routes.selectExpr(
            "id AS route_id",
            "agency_id",
            "route_short_name",
            "route_long_name",
            "route_type",
        ),
        "trips": journeys.selectExpr(
            "journey AS trip_id",
            "line.id AS route_id",
            "calendar AS service_id",
            "direction_id",
            "trip_headsign",
        ),
        "stop_times": journey_calls.select(
            F.col("journey").alias("trip_id"),
            format_gtfs_time("arrival_s").alias("arrival_time"),
            format_gtfs_time("departure_s").alias("departure_time"),
            *exprs("place_id AS stop_id", "seq AS stop_sequence", *BOARDING_COLUMNS),
        ),
    }
