"""Data quality and duplicate detection queries for feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from transitloom.analytics import hierarchy, overlap, quality
from transitloom.operators import report
from transitloom.operators.summary import network_summary
from transitloom.operators.timetable import clean_stop_times
from transitloom.queries import DEFAULT_RUN_DATE
from transitloom.queries.inputs import (
    load_catalog_resources,
    load_station_routes,
    load_timetable,
    load_timetable_by_trip,
    load_typed_stops,
)
from transitloom.sources.tables import read_feeds


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned foreign keys per feed and relationship."""
    return quality.orphan_references(read_feeds(spark, data_dir))


def conflicting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate rows and keys with conflicting values per feed and table."""
    return quality.conflicting_keys(read_feeds(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of every column in each feed."""
    return quality.column_profile(read_feeds(spark, data_dir))


def trip_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips with infeasible timetables."""
    stop_times = clean_stop_times(read_feeds(spark, data_dir)["stop_times"])
    return quality.trip_faults(stop_times, load_typed_stops(spark, data_dir))


def stop_hierarchy_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stop's root station, or the reason it cannot be resolved."""
    return hierarchy.stop_hierarchy_roots(load_typed_stops(spark, data_dir))


def declared_vs_observed(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report mismatches in dates and stop counts between the catalog and the feeds."""
    feeds = read_feeds(spark, data_dir)
    return report.declared_vs_observed(
        load_catalog_resources(spark, data_dir, day),
        network_summary(feeds, day),
        feeds["stops"],
    )


def duplicate_trips(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find trips on the given day that are published more than once."""
    return overlap.duplicate_trips(load_timetable_by_trip(spark, data_dir, day))


def feed_overlap(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Measure how much of each feed is also published by another feed."""
    return overlap.feed_overlap(load_station_routes(spark, data_dir, day))


def similar_routes(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find routes in different feeds with nearly identical sets of station names."""
    return overlap.similar_routes(load_timetable(spark, data_dir, day))
