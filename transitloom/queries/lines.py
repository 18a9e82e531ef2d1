"""Queries for each pipeline step from the extracted feeds to the national station-route table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from transitloom.functions.text import reduce_name, slugify
from transitloom.operators import (
    calendar,
    events,
    frequency,
    lines,
    national,
    status,
    summary,
    validation,
)
from transitloom.plans.national_table import write_national_table
from transitloom.queries import DEFAULT_RUN_DATE
from transitloom.queries.inputs import create_scratch_run
from transitloom.scratch import materialize
from transitloom.sources.tables import read_feeds


def validate_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed with its missing required files or columns, if any."""
    return validation.validate_feeds(read_feeds(spark, data_dir))


def feed_status(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Write and read back the status file, which records whether each feed can be processed on `day`."""
    run = create_scratch_run(spark, day)
    run.status.write(status.feed_status(read_feeds(spark, data_dir), day))
    return run.status.read()


def network_summary(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each valid feed's agencies and service period, and write a right-trimmed copy to the summary file."""
    summary_df = materialize(summary.network_summary(read_feeds(spark, data_dir), day))
    create_scratch_run(spark, day).save_summary(summary_df)
    return summary_df


def active_services(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the services active on `day`."""
    return calendar.active_services(read_feeds(spark, data_dir), day)


def active_routes(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the distinct raw rows for routes with at least one trip on `day`."""
    return calendar.active_routes(read_feeds(spark, data_dir), day).distinct()


def route_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each route to its agency and fill in missing names."""
    return events.route_agencies(read_feeds(spark, data_dir))


def stop_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stop with its station's ID, name and coordinates."""
    return events.stop_stations(read_feeds(spark, data_dir))


def reduce_stop_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct stop name with its slug and normalized form."""
    stop_names = read_feeds(spark, data_dir)["stops"].select("stop_name").distinct()
    return stop_names.withColumns(
        {"slug": slugify("stop_name"), "stop_name_red": reduce_name("stop_name")}
    )


def stop_events(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return every stop event on `day` with its station, route and agency."""
    return events.stop_events(read_feeds(spark, data_dir), day)


def on_demand_routes(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Flag whether each route active on `day` runs fully or partially on demand."""
    return frequency.on_demand_routes(read_feeds(spark, data_dir), day)


def peak_frequency(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the morning peak frequency per route and station on `day`."""
    return frequency.peak_frequency(read_feeds(spark, data_dir), day)


def weekly_peak_frequency(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the morning peak frequency per route and station for each of the seven days starting on `day`."""
    return frequency.weekly_peak_frequency(read_feeds(spark, data_dir), day)


def principal_lines(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the stations and routes for `day`, excluding the secondary modes of each public line name."""
    return lines.principal_lines(read_feeds(spark, data_dir), day)


def station_routes(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each feed's stations and the lines that serve them on `day`."""
    return lines.station_routes(read_feeds(spark, data_dir), day)


def national_station_routes(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Deduplicate station-route rows across overlapping feeds, write them to Parquet and read them back."""
    output = create_scratch_run(spark, day).station_routes
    write_national_table(
        national.normalize_station_routes(station_routes(spark, data_dir, day)), output
    )
    return output.read_or_empty()


def dedup_lineage(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the deduplication outcome and reason for each input row of the national table."""
    return national.dedup_lineage(station_routes(spark, data_dir, day))
