"""Build each feed's station-route table: which lines serve which stations on a given day, and how often."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.functions.modes import (
    MODE_RANKS,
    mode_priority,
    route_mode,
    service_label,
)
from transitloom.functions.parsing import finite_number
from transitloom.functions.text import reduce_name, title_case, trailing_word
from transitloom.model import Day, Feeds
from transitloom.operators.events import (
    ROUTE_DETAILS,
    STATION_ATTRIBUTES,
    route_variants,
)
from transitloom.operators.frequency import (
    PEAK_HOURS,
    on_demand_flags,
    station_route_pairs,
)
from transitloom.operators.identifiers import global_id
from transitloom.operators.status import SUCCESS, feed_status_from_peak_events
from transitloom.relational import first_per_group
from transitloom.scratch import materialize

STATION_ROUTE_COLUMNS = {
    "stop_id": "string",
    "stop_name": "string",
    "stop_name_red": "string",
    "route_id": "string",
    "route_type": "string",
    "route_short_name": "string",
    "route_long_name": "string",
    "agency_id": "string",
    "agency_name": "string",
    "agency_lang": "string",
    "freq_ppm_max": "bigint",
    "ligne_ad": "boolean",
    "ligne_ad_partiel": "boolean",
    "date_extraction": "string",
    "dataset_id": "string",
    "latitude": "double",
    "longitude": "double",
    "stop_id_red": "string",
    "route_id_red": "string",
}
STATION_ROUTE_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in STATION_ROUTE_COLUMNS.items()
)


def principal_lines(
    feeds: Feeds,
    day: Day,
    peak_hours: Sequence[int] = PEAK_HOURS,
    mode_ranks: Mapping[str, int] = MODE_RANKS,
) -> DataFrame:
    """Return one row per station and route, keeping only the top-ranked mode for each route short name.

    For example, tram T1 supersedes replacement bus T1 across its own feed, without affecting other feeds.
    """
    return _filter_principal_modes(
        _pairs_with_route_details(feeds, day, peak_hours), feeds.key, mode_ranks
    )


def station_routes(
    feeds: Feeds,
    day: Day,
    peak_hours: Sequence[int] = PEAK_HOURS,
    mode_ranks: Mapping[str, int] = MODE_RANKS,
) -> DataFrame:
    """Return one row per feed, station and route short name, for feeds with status "success".

    When several routes share a name at a station, the one with the highest peak frequency is kept.
    """
    pairs = _pairs_with_route_details(feeds, day, peak_hours)
    successful_feeds = feed_status_from_peak_events(
        feeds, day, pairs.filter("freq_ppm_max > 0")
    ).filter(f"result = '{SUCCESS}'")
    lines = _filter_principal_modes(
        pairs, feeds.key, mode_ranks, among=successful_feeds
    )
    dedup_key = [*feeds.key, "station_id", "route_short_name"]
    return _format_for_output(
        first_per_group(lines, dedup_key, "freq_ppm_max DESC, route_id"), day
    )


def _pairs_with_route_details(
    feeds: Feeds, day: Day, peak_hours: Sequence[int]
) -> DataFrame:
    """Join the day's station-route pairs to deduplicated routes, and materialize the result for all later steps."""
    route_key = [*feeds.key, "route_id"]
    routes = first_per_group(route_variants(feeds), route_key, "route_type NULLS LAST")
    return materialize(
        station_route_pairs(feeds, day, peak_hours)
        .join(routes, route_key)
        .selectExpr(
            "* EXCEPT (n_peak, route_copies)", "n_peak * route_copies AS freq_ppm_max"
        )
    )


def _filter_principal_modes(
    pairs: DataFrame,
    feed_key: Sequence[str],
    mode_ranks: Mapping[str, int],
    among: DataFrame | None = None,
) -> DataFrame:
    """Keep the pairs with each line's top-ranked mode, optionally restricted to the feeds in `among`.

    Ranking and filtering run on the small route-level table, before the join back to stations.
    """
    line_key = [*feed_key, "route_short_name"]
    routes = (
        on_demand_flags(pairs, [*line_key, "route_type"])
        .withColumn("label", service_label(route_mode("route_type"), F.col("ligne_ad")))
        .withColumn("mode_rank", mode_priority("label", mode_ranks))
    )
    # Routes without a short name have a null join key, so the inner join drops them.
    best_ranks = routes.groupBy(*line_key).agg(F.expr("min(mode_rank) AS mode_rank"))
    principal_routes = routes.join(best_ranks, [*line_key, "mode_rank"])
    if among is not None:
        principal_routes = principal_routes.join(among, [*feed_key])
    principal_routes = principal_routes.selectExpr(
        *feed_key, "route_id", "label", "ligne_ad", "ligne_ad_partiel"
    )
    return pairs.join(principal_routes, [*feed_key, "route_id"]).selectExpr(
        *feed_key,
        "station_id",
        "route_id",
        *STATION_ATTRIBUTES,
        "label AS route_type",
        *ROUTE_DETAILS,
        "freq_ppm_max",
        "ligne_ad",
        "ligne_ad_partiel",
    )


def _format_for_output(lines: DataFrame, day: Day) -> DataFrame:
    """Project to the output schema, with global IDs, numeric coordinates, and display and normalized names."""
    formatted_columns = {
        "stop_id": global_id("station_id"),
        "route_id": global_id("route_id"),
        "stop_name": title_case("stop_name"),
        "stop_name_red": reduce_name("stop_name"),
        "route_long_name": title_case("route_long_name"),
        "latitude": finite_number("stop_lat"),
        "longitude": finite_number("stop_lon"),
        "date_extraction": F.lit(day).cast("string"),
    }
    short_ids = {
        "stop_id_red": F.coalesce(trailing_word("stop_id"), "stop_name_red"),
        "route_id_red": F.coalesce(trailing_word("route_id"), "route_short_name"),
    }
    return (
        lines.withColumns(formatted_columns)
        .withColumns(short_ids)
        .selectExpr(*STATION_ROUTE_COLUMNS)
    )
