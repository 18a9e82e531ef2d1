"""Queries over the portal's catalog."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from transitloom.operators import catalog
from transitloom.operators.status import feed_status
from transitloom.plans.catalog_history import CatalogHistory
from transitloom.queries import DEFAULT_RUN_DATE
from transitloom.queries.inputs import load_catalog_resources, create_scratch_run
from transitloom.scratch import materialize, scratch_folder
from transitloom.sources.tables import read_catalog_entries, read_feeds, run_dates


def catalog_resources(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return one typed row per listing of an available GTFS resource, with its area, flags and offers."""
    return load_catalog_resources(spark, data_dir, day)


def catalog_csv_export(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Write the flattened catalog to the run's CSV file and read it back."""
    run = create_scratch_run(spark, day)
    run.save_catalog(load_catalog_resources(spark, data_dir, day))
    return run.catalog.read_or_empty()


def duplicate_resource_ids(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the portal IDs that appear more than once in the catalog."""
    return catalog.duplicate_resource_ids(load_catalog_resources(spark, data_dir, day))


def match_aggregates(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Match each listing to the regional aggregate feed that contains it, if any."""
    return catalog.match_aggregates(load_catalog_resources(spark, data_dir, day))


def preferred_sources(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Select the preferred feed for each listing so that no network is processed twice."""
    status = materialize(feed_status(read_feeds(spark, data_dir), day))
    return catalog.preferred_sources(match_aggregates(spark, data_dir, day), status)


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all snapshots in date order and return the SCD Type 2 history of every resource."""
    history = CatalogHistory(spark, scratch_folder(spark, "history"))
    for snapshot_date in run_dates(read_catalog_entries(spark, data_dir)):
        history.merge(
            load_catalog_resources(spark, data_dir, snapshot_date), snapshot_date
        )
    return history.read()
