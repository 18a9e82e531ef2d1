"""Service supply aggregated by date, territory and grid cell."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.analytics.day_sets import DateBitsets
from transitloom.functions.columns import exprs
from transitloom.model import (
    LISTING_KEY,
    MANIFEST_TABLE,
    ROUTE_KEY,
    SERVICE_KEY,
    STOP_KEY,
    TRIP_KEY,
    Feeds,
)
from transitloom.operators.calendar import Period
from transitloom.operators.timetable import usable_stop_times
from transitloom.relational import first_per_group, union_by_name


def daily_supply(feeds: Feeds, period: Period) -> DataFrame:
    """Count distinct trips, distinct routes and calls per feed and service date.

    To avoid exploding trips by date, they are pre-aggregated by service date bitset. A feed has few
    distinct bitsets, and only their totals are exploded.
    """
    bitsets = DateBitsets(period)
    active_trips = (
        feeds["trips"]
        .filter("trip_id IS NOT NULL")
        .join(bitsets.of_services(feeds), [*SERVICE_KEY])
    )
    call_counts = (
        usable_stop_times(feeds["stop_times"])
        .groupBy(*TRIP_KEY)
        .agg(F.expr("count(DISTINCT seq) AS calls"))
    )
    trips = bitsets.union(active_trips, TRIP_KEY).join(call_counts, [*TRIP_KEY], "left")
    routes = bitsets.union(active_trips, ROUTE_KEY)
    totals = (
        union_by_name([trips, routes])
        .groupBy("dataset_id", *bitsets.columns)
        .agg(
            *exprs(
                "count(trip_id) AS trips",
                "count(route_id) AS routes",
                "coalesce(sum(calls), 0) AS calls",
            )
        )
    )
    return (
        bitsets.explode(totals)
        .groupBy("dataset_id", "service_date")
        .agg(
            *exprs(
                "sum(trips) AS n_trips",
                "sum(routes) AS n_routes",
                "sum(calls) AS n_calls",
            )
        )
    )


def feed_service_horizon(
    feeds: Feeds, supply: DataFrame, run_date: date, days_ahead: int = 28
) -> DataFrame:
    """Summarise `daily_supply` per feed: last service date, upcoming days without service, and busiest date."""
    lookahead = Period.starting(run_date, days_ahead)
    horizon = supply.groupBy("dataset_id").agg(
        *exprs(
            "max(service_date) AS last_date",
            f"count_if(service_date BETWEEN DATE '{lookahead.first}' AND DATE '{lookahead.last}') AS operating_days",
            "min(struct(-n_trips, service_date)).service_date AS busiest_date",
            f"sum(IF(service_date = DATE '{run_date}', n_trips, 0)) / max(n_trips) AS run_date_share",
        )
    )
    return (
        feeds[MANIFEST_TABLE]
        .select("dataset_id")
        .distinct()
        .join(horizon, "dataset_id", "left")
        .selectExpr(
            "dataset_id",
            "last_date",
            f"datediff(last_date, DATE '{run_date}') AS days_left",
            f"int({days_ahead} - coalesce(operating_days, 0)) AS idle_days",
            "busiest_date",
            "run_date_share",
        )
    )


def top_interchanges(station_routes: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each feed's `top_n` stations with at least two lines, ranked by line count, then peak calls."""
    order_by = "n_lines DESC, peak_calls DESC, stop_id"
    return (
        station_routes.groupBy(*STOP_KEY, "stop_name")
        .agg(
            *exprs(
                "count(*) AS n_lines",
                "bigint(size(collect_set(route_type))) AS n_modes",
                "sum(freq_ppm_max) AS peak_calls",
            )
        )
        .filter("n_lines >= 2")
        .selectExpr(
            "dataset_id",
            f"row_number() OVER (PARTITION BY dataset_id ORDER BY {order_by}) AS station_rank",
            "* EXCEPT (dataset_id)",
        )
        .filter(f"station_rank <= {top_n}")
    )


def supply_cube(national: DataFrame, resources: DataFrame) -> DataFrame:
    """Cube the national table by territory category and mode; `level` identifies each grouping set."""
    territories = first_per_group(
        resources, ["resources_id"], ", ".join(LISTING_KEY)
    ).selectExpr("string(resources_id) AS dataset_id", "categorie_geo")
    return (
        national.join(territories, "dataset_id", "left")
        .cube("categorie_geo", "route_type")
        .agg(
            *exprs(
                "array('both', 'geo', 'mode', 'all')[grouping_id()] AS level",
                "count(*) AS n_rows",
                "count(DISTINCT dataset_id) AS n_feeds",
                "count(DISTINCT stop_id) AS n_stations",
                "count(DISTINCT route_id) AS n_routes",
                "avg(freq_ppm_max) AS mean_frequency",
                "avg(int(ligne_ad)) AS on_demand_share",
            )
        )
        .selectExpr("level", "* EXCEPT (level)")
    )


def grid_coverage(national: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Aggregate peak supply per grid cell and over each cell's 3x3 neighbourhood."""
    cells = (
        national.filter(
            "abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude != 0 OR longitude != 0)"
        )
        .withColumn("lat", F.expr(f"int(floor(latitude * {cells_per_degree}))"))
        .withColumn("lon", F.expr(f"int(floor(longitude * {cells_per_degree}))"))
        .groupBy("lat", "lon")
        .agg(
            *exprs(
                "count(DISTINCT stop_id) AS stations",
                "sum(freq_ppm_max) AS calls",
                "max(freq_ppm_max) AS best",
            )
        )
    )
    return (
        cells.selectExpr("*", "explode(sequence(lat - 1, lat + 1)) AS cell_lat")
        .selectExpr("*", "explode(sequence(lon - 1, lon + 1)) AS cell_lon")
        .selectExpr("*", "cell_lat = lat AND cell_lon = lon AS own")
        .groupBy("cell_lat", "cell_lon")
        .agg(
            *exprs(
                "sum(IF(own, stations, 0)) AS n_stations",
                "sum(IF(own, calls, 0)) AS peak_calls",
                "sum(calls) AS block_peak_calls",
                "max(best) AS block_best_frequency",
            )
        )
    )
