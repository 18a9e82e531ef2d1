"""Transit supply and service quality queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from transitloom.analytics import service, supply
from transitloom.operators.calendar import Period
from transitloom.operators.national import national_station_routes
from transitloom.queries import DEFAULT_RUN_DATE
from transitloom.queries.inputs import (
    load_catalog_resources,
    load_station_routes,
    load_timetable,
    load_timetable_by_trip,
)
from transitloom.sources.tables import read_feeds


def daily_supply(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count trips, routes and stop events per feed and date over the timetable year containing `day`."""
    return supply.daily_supply(read_feeds(spark, data_dir), Period.timetable_year(day))


def feed_service_horizon(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each feed's expiry date, days without service in the next four weeks, and busiest date."""
    return supply.feed_service_horizon(
        read_feeds(spark, data_dir), daily_supply(spark, data_dir, day), day
    )


def top_interchanges(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the top five interchange stations per feed."""
    return supply.top_interchanges(load_station_routes(spark, data_dir, day))


def supply_cube(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Aggregate national totals by territory type and mode, with subtotals."""
    national = national_station_routes(load_station_routes(spark, data_dir, day))
    return supply.supply_cube(national, load_catalog_resources(spark, data_dir, day))


def grid_coverage(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Aggregate morning-peak supply into grid cells about one kilometre wide."""
    return supply.grid_coverage(
        national_station_routes(load_station_routes(spark, data_dir, day))
    )


def station_hourly_profile(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute the hourly distribution of stop events at each station."""
    return service.station_hourly_profile(load_timetable(spark, data_dir, day))


def route_headways(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute headways per route, direction and station."""
    return service.route_headways(load_timetable_by_trip(spark, data_dir, day))


def trip_patterns(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each route's stopping patterns, with the main pattern ranked first."""
    return service.trip_patterns(load_timetable_by_trip(spark, data_dir, day))


def route_production(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute vehicle-kilometres, vehicle-hours and commercial speed per route."""
    return service.route_production(load_timetable_by_trip(spark, data_dir, day))


def peak_vehicles(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute the maximum number of concurrent trips per feed and mode."""
    return service.peak_vehicles(load_timetable(spark, data_dir, day))


def timed_transfers(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Measure transfer quality between routes at shared stations."""
    return service.timed_transfers(load_timetable_by_trip(spark, data_dir, day))
