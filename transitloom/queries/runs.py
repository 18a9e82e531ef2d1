"""Queries that run end-to-end jobs in scratch storage and report on their output files."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from transitloom.concurrency import run_concurrently
from transitloom.operators import report
from transitloom.operators.national import national_station_routes
from transitloom.operators.status import feed_status
from transitloom.operators.summary import network_summary
from transitloom.plans import audit, backfill, resource_list, unify
from transitloom.plans.daily_run import count_rows_per_feed
from transitloom.plans.feed_store import FeedStore
from transitloom.plans.run_folder import RunFolder
from transitloom.plans.unify import read_known_columns, unified_profile, unify_tables
from transitloom.queries import DEFAULT_RUN_DATE
from transitloom.queries.inputs import (
    load_archives,
    load_catalog_resources,
    create_scratch_run,
    load_station_routes,
)
from transitloom.scratch import materialize, scratch_folder
from transitloom.sources import fetch
from transitloom.sources.archives import load_feeds
from transitloom.sources.blocks import materialize_feeds_lazily
from transitloom.sources.tables import (
    read_catalog_entries,
    read_feed_archives,
    read_feeds,
    run_dates,
)


def fetch_archives(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the download result for each catalog resource, using the day's stored downloads as a mirror."""
    resources = load_catalog_resources(spark, data_dir, day)
    mirror = read_feed_archives(spark, data_dir, day)
    return fetch.fetch_archives(
        resources, create_scratch_run(spark, day).archives, mirror
    ).drop("error")


def daily_gtfs_run(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the full daily job on the day's archives and return the national station-route table."""
    downloads = read_feed_archives(spark, data_dir)
    entries = read_catalog_entries(spark, data_dir)
    return backfill.rebuild_run(
        downloads, entries, scratch_folder(spark, "run"), day
    ).station_routes.read_or_empty()


def resume_daily_run(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run part of the daily job, resume it, and return each archive's status and output row count."""
    downloads = read_feed_archives(spark, data_dir)
    entries = read_catalog_entries(spark, data_dir)
    out_dir = scratch_folder(spark, "run")
    backfill.rebuild_run(
        downloads, entries, out_dir, day, outputs=("status", "catalog")
    )
    return count_rows_per_feed(backfill.rebuild_run(downloads, entries, out_dir, day))


def backfill_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all past runs from the stored downloads and return the totals per run."""
    downloads = read_feed_archives(spark, data_dir)
    entries = read_catalog_entries(spark, data_dir)
    return backfill.backfill_runs(downloads, entries, scratch_folder(spark, "runs"))


def generate_resource_list(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Generate the network report end to end, fetching from a mirror of stored downloads."""
    entries = read_catalog_entries(spark, data_dir, day)
    mirror = read_feed_archives(spark, data_dir, day)
    return resource_list.generate_resource_list(
        spark, scratch_folder(spark, "run"), day, entries, mirror
    )


def audit_run(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the resource list job and report failed downloads and totals from its output folder."""
    entries = read_catalog_entries(spark, data_dir, day)
    mirror = read_feed_archives(spark, data_dir, day)
    out_dir = scratch_folder(spark, "run")
    resource_list.generate_resource_list(spark, out_dir, day, entries, mirror)
    return audit.audit_run(spark, out_dir, day)


def network_report(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build the network report for the extracted feeds from a run's status, summary and catalog CSV files."""
    feeds = read_feeds(spark, data_dir)
    run = create_scratch_run(spark, day)
    write_jobs = (
        lambda: run.status.write(feed_status(feeds, day)),
        lambda: run.save_summary(network_summary(feeds, day)),
        lambda: run.save_catalog(load_catalog_resources(spark, data_dir, day)),
    )
    run_concurrently(spark, write_jobs)
    return resource_list.build_network_report(
        spark, run.out_dir, day, needs_summary=False
    )


def unify_archives(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Write the unified tables from the day's archives and profile every column."""
    run = create_scratch_run(spark, day)
    unify_tables(
        materialize_feeds_lazily(load_feeds(load_archives(spark, data_dir, day))), run
    )
    return unified_profile(run)


def rebuild_unified_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every run's unified tables from stored raw tables only, and return cell counts per feed."""

    def ingest_raw_tables(run: RunFolder) -> None:
        unify.write_raw_tables(
            load_feeds(load_archives(spark, data_dir, run.run_date)), run
        )

    out_dir = scratch_folder(spark, "runs")
    runs = [
        RunFolder(spark, out_dir, day)
        for day in run_dates(read_feed_archives(spark, data_dir))
    ]
    run_concurrently(
        spark, (partial(ingest_raw_tables, run) for run in runs), at_once=3
    )
    unify.rebuild_unified_tables(spark, f"{out_dir}/raw_tables", f"{out_dir}/unified")
    return unify.unified_cell_counts(spark, runs)


def unified_stop_times(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Write the seven unified tables from the extracted feeds and return the largest, `stop_times`."""
    run = create_scratch_run(spark, day)
    unify_tables(read_feeds(spark, data_dir), run, per_feed=False)
    return read_known_columns(run, "stop_times")


def upsert_current_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each run into the feed store in order, and return the stops of each feed's latest valid download."""
    store = FeedStore(spark, scratch_folder(spark, "store"))
    for day in run_dates(read_feed_archives(spark, data_dir)):
        store.merge(read_feed_archives(spark, data_dir, day))
    return store.current("stops").select(
        "dataset_id",
        "date_extraction",
        "stop_id",
        "stop_name",
        "stop_lat",
        "stop_lon",
        "location_type",
        "parent_station",
    )


def run_metrics(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute the control totals for a run over the extracted feeds."""
    status = materialize(feed_status(read_feeds(spark, data_dir), day))
    station_routes = materialize(load_station_routes(spark, data_dir, day))
    return report.run_metrics(
        status,
        station_routes,
        national_station_routes(station_routes),
        load_catalog_resources(spark, data_dir, day),
    )
