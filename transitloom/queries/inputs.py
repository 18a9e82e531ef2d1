"""Input loaders shared by the query modules."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from transitloom.model import EDITION_KEY, Feeds
from transitloom.operators.catalog import catalog_resources
from transitloom.operators.lines import station_routes
from transitloom.operators.timetable import clean_stops, day_timetable
from transitloom.plans.run_folder import RunFolder
from transitloom.scratch import scratch_folder
from transitloom.sources.archives import Archives, load_feeds
from transitloom.sources.tables import (
    read_catalog_entries,
    read_feed_archives,
    read_feeds,
)


def create_scratch_run(spark: SparkSession, day: date) -> RunFolder:
    """Create an empty run folder in scratch storage."""
    return RunFolder(spark, scratch_folder(spark, "run"), day)


def load_catalog_resources(spark: SparkSession, data_dir: str, day: date) -> DataFrame:
    """Load the resources from the catalog snapshot for `day`."""
    return catalog_resources(read_catalog_entries(spark, data_dir, day))


def load_archives(spark: SparkSession, data_dir: str, *days: date) -> Archives:
    """Load the archives downloaded on `days`, or all archives if no dates are given."""
    return Archives.from_table(read_feed_archives(spark, data_dir, *days))


def load_editions(spark: SparkSession, data_dir: str, *days: date) -> Feeds:
    """Parse the archives from `load_archives`, treating each download as a separate feed."""
    return load_feeds(load_archives(spark, data_dir, *days), key=EDITION_KEY)


def load_station_routes(spark: SparkSession, data_dir: str, day: date) -> DataFrame:
    """Load the station-route rows for `day` from the extracted feeds."""
    return station_routes(read_feeds(spark, data_dir), day)


def load_timetable(spark: SparkSession, data_dir: str, day: date) -> DataFrame:
    """Load the typed timetable for `day` from the extracted feeds."""
    return day_timetable(read_feeds(spark, data_dir), day)


def load_timetable_by_trip(spark: SparkSession, data_dir: str, day: date) -> DataFrame:
    """Load the typed timetable for `day`, partitioned by trip for operations on consecutive stops."""
    return day_timetable(read_feeds(spark, data_dir), day, by_trip=True)


def load_typed_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one typed row per stop from the extracted feeds."""
    return clean_stops(read_feeds(spark, data_dir)["stops"])
