"""Backfill past runs from stored downloads, without downloading anything again."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.concurrency import run_concurrently
from transitloom.functions.columns import exprs
from transitloom.operators.status import SUCCESS
from transitloom.plans.daily_run import OUTPUTS, run_daily
from transitloom.plans.run_folder import RunFolder
from transitloom.relational import empty_dataframe, union_by_name
from transitloom.sources.archive_folder import restore_archives
from transitloom.sources.tables import run_dates

_COUNTED_SCHEMA = "run_date date, result string, stop_id string, freq_ppm_max bigint"


def rebuild_run(
    downloads: DataFrame,
    catalog_entries: DataFrame,
    out_dir: str,
    run_date: date,
    outputs: Collection[str] = OUTPUTS,
) -> RunFolder:
    """Restore the stored archives for `run_date` and rerun the daily job with that date's catalog."""
    spark = downloads.sparkSession
    date_filter = F.col("run_date") == run_date
    restore_archives(
        downloads.filter(date_filter), RunFolder(spark, out_dir, run_date).archives
    )
    return run_daily(
        spark, out_dir, run_date, catalog_entries.filter(date_filter), outputs=outputs
    )


def backfill_runs(
    downloads: DataFrame,
    catalog_entries: DataFrame,
    out_dir: str,
    max_concurrent_runs: int = 3,
) -> DataFrame:
    """Rebuild every date that has downloads and return per-date totals computed from the output files.

    Runs share no files, so filtering `downloads` to one date reprocesses it without affecting the others.
    """
    spark = downloads.sparkSession
    dates = run_dates(downloads)
    rebuild = partial(rebuild_run, downloads, catalog_entries, out_dir)
    run_concurrently(
        spark, (partial(rebuild, run_date) for run_date in dates), max_concurrent_runs
    )

    output_tables = [empty_dataframe(spark, _COUNTED_SCHEMA)]
    for run_date in dates:
        run = RunFolder(spark, out_dir, run_date)
        run_date_expr = f"DATE '{run_date}' AS run_date"
        output_tables.append(run.status.read().selectExpr(run_date_expr, "result"))
        output_tables.append(
            run.station_routes.read_or_empty().selectExpr(
                run_date_expr, "stop_id", "freq_ppm_max"
            )
        )
    totals = exprs(
        "count(result) AS n_archives",
        f"count_if(result = '{SUCCESS}') AS n_success",
        "count(stop_id) AS n_rows",
        "count(DISTINCT stop_id) AS n_stations",
        "coalesce(sum(freq_ppm_max), 0) AS peak_calls",
    )
    return union_by_name(output_tables).groupBy("run_date").agg(*totals)
