"""Queries over the zipped feeds."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitloom.operators import changes
from transitloom.operators.lines import STATION_ROUTE_SCHEMA, station_routes
from transitloom.operators.national import union_station_routes
from transitloom.operators.status import feed_status
from transitloom.plans.change_log import write_change_log
from transitloom.plans.national_table import write_national_table
from transitloom.plans.run_folder import RunFile
from transitloom.queries import DEFAULT_RUN_DATE
from transitloom.queries.inputs import load_archives, load_editions
from transitloom.scratch import scratch_folder
from transitloom.sources import archives
from transitloom.sources.tables import read_feed_archives


def archive_members(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """List the GTFS files in each archive for `day`, along with any archives that cannot be opened."""
    return archives.archive_members(
        load_archives(spark, data_dir, day), archives.gtfs_files()
    ).drop("run_date")


def archive_tables(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """List the readable tables in each archive for `day`, with their columns and record counts."""
    return (
        archives.archive_manifest(load_archives(spark, data_dir, day))
        .filter("error IS NULL")
        .drop("run_date", "error")
    )


def unreadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unreadable archives and archive members, with the error to report to the publisher."""
    manifest = archives.archive_manifest(load_archives(spark, data_dir))
    return manifest.filter("error IS NOT NULL").select(
        "dataset_id", "run_date", "file_name", "error"
    )


def archive_records(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return every record in the readable tables for `day`, as string fields matching its source file's header."""
    return archives.archive_records(load_archives(spark, data_dir, day)).drop(
        "run_date"
    )


def archive_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each download as of its run date."""
    return feed_status(load_editions(spark, data_dir), F.col("run_date"))


def changed_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each download with the previous download of the same feed."""
    members = archives.archive_members(
        load_archives(spark, data_dir), archives.gtfs_files()
    )
    return changes.changed_archives(read_feed_archives(spark, data_dir), members)


def merge_station_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a national table with the best service per station and line across all runs, and read it back."""
    output = RunFile(
        spark,
        f"{scratch_folder(spark, 'merged')}/all_stops_data.parquet",
        STATION_ROUTE_SCHEMA,
    )
    all_runs_df = station_routes(load_editions(spark, data_dir), F.col("run_date"))
    write_national_table(union_station_routes([all_runs_df]), output)
    return output.read_or_empty()


def station_route_changes(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the lines added, removed or modified at each station since the run one week earlier."""
    previous_date = day - timedelta(weeks=1)
    editions = load_editions(spark, data_dir, previous_date, day)
    run_date_col = F.col("run_date")
    lines = station_routes(editions, run_date_col)
    status = feed_status(editions, run_date_col)
    return changes.station_route_changes(lines, status, previous_date, day)


def timetable_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change log and read back the inserts, updates and deletes for each valid download."""
    return write_change_log(
        load_editions(spark, data_dir), scratch_folder(spark, "changes")
    ).changes
