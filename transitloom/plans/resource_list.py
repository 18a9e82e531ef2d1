"""Build the publishable network report from a completed run, or end to end from the catalog."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from transitloom.operators.report import network_report
from transitloom.plans.audit import accounted_for
from transitloom.plans.daily_run import try_read_catalog, run_daily
from transitloom.plans.run_folder import RunFolder
from transitloom.relational import empty_dataframe
from transitloom.sources.fetch import UrlOpener, fetch_archives, fetched_feeds


def build_network_report(
    spark: SparkSession, out_dir: str, run_date: date, *, needs_summary: bool = True
) -> DataFrame:
    """Write the report for `run_date` from the run's CSV files and read it back.

    The report depends only on those files, so it can run as a separate job. The catalog file is optional.
    Raises `FileNotFoundError` if the status or summary is missing, or if any input is partially written. A run with
    no valid feeds writes no summary, so callers that know the run completed can pass `needs_summary=False`.
    """
    run = RunFolder(spark, out_dir, run_date)
    status = run.status.read()
    summary = run.summary.read() if needs_summary else run.summary.read_or_empty()
    summary = summary.drop("resources_id").withColumnRenamed(
        "dataset_id", "resources_id"
    )
    run.report.write(network_report(run.catalog.read_or_empty(), summary, status))
    return run.report.read()


def generate_resource_list(
    spark: SparkSession,
    out_dir: str,
    run_date: date,
    catalog_entries: DataFrame | None,
    source: UrlOpener | DataFrame = UrlOpener(),
    *,
    fetch: bool = True,
    fresh: bool = False,
) -> DataFrame:
    """Fetch the catalog's archives from `source`, run the daily pipeline on them, and build the report.

    If `fetch` is False or no catalog is readable, the archives already in the folder are processed. `fresh`
    forces a full refresh, ignoring and overwriting the output of previous attempts. Download outcomes and
    run totals are also saved for `audit_run`.
    """
    run = RunFolder(spark, out_dir, run_date)
    fetched_ids = None
    with accounted_for(run):
        resources = try_read_catalog(catalog_entries) if fetch else None
        if resources is not None:
            outcomes = fetch_archives(resources, run.archives, source, refetch=fresh)
            run.downloads.write(outcomes)
            fetched_ids = fetched_feeds(outcomes)
        elif fresh:
            run.downloads.write_unless_empty(
                empty_dataframe(spark, run.downloads.schema)
            )
        run_daily(
            spark,
            out_dir,
            run_date,
            catalog_entries,
            resources=resources,
            only_feeds=fetched_ids,
            fresh=fresh,
        )
        return build_network_report(spark, out_dir, run_date, needs_summary=False)
