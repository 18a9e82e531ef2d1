"""Daily pipeline that builds the unified tables and the national table from a folder of zipped feeds."""

import logging
from collections.abc import Collection
from datetime import date
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from transitloom.concurrency import run_concurrently
from transitloom.functions.columns import exprs
from transitloom.model import GTFS_TABLES, MANIFEST_TABLE
from transitloom.operators.catalog import catalog_resources
from transitloom.operators.lines import station_routes
from transitloom.operators.national import normalize_station_routes
from transitloom.operators.status import feed_status
from transitloom.operators.summary import network_summary
from transitloom.plans.national_table import write_national_table
from transitloom.plans.progress import ProgressTracker, fingerprint
from transitloom.plans.run_folder import RunFolder
from transitloom.plans.unify import read_unified, unify_tables
from transitloom.relational import empty_dataframe, union_by_name
from transitloom.scratch import materialize
from transitloom.sources import filesystem
from transitloom.sources.archive_folder import discover_feeds
from transitloom.sources.archives import Archives, archive_blocks
from transitloom.sources.blocks import (
    materialize_feeds_lazily,
    read_blocks,
    write_blocks,
)

OUTPUTS = ("station_routes", "tables", "status", "summary", "catalog")

log = logging.getLogger(__name__)


def run_daily(
    spark: SparkSession,
    out_dir: str,
    run_date: date,
    catalog_entries: DataFrame | None = None,
    *,
    resources: DataFrame | None = None,
    only_feeds: DataFrame | None = None,
    outputs: Collection[str] = OUTPUTS,
    fresh: bool = False,
) -> RunFolder:
    """Process the archives at `<out_dir>/<run_date>/<dataset_id>/gtfs.zip` and write the run's outputs.

    Archives are decompressed and parsed once, and outputs are built from the persisted tables. The number of
    Spark jobs is independent of the number of feeds. A bad archive gets a status without affecting the others.

    A rerun executes only the steps that are incomplete or stale because the archives changed; `fresh` forces
    a full refresh. `outputs` selects a subset of `OUTPUTS`, and `only_feeds`, a DataFrame of `dataset_id`
    values, filters the archives. If no catalog is readable, the previous attempt's is kept unless `fresh` is set.
    Pass an existing `try_read_catalog` result as `resources` to avoid reading the catalog again.
    """
    if unknown := set(outputs) - set(OUTPUTS):
        raise ValueError(f"Unknown outputs {sorted(unknown)}; choose from {OUTPUTS}.")
    run = RunFolder(spark, out_dir, run_date)
    progress = ProgressTracker(spark, run.progress, fresh=fresh)

    listing = discover_feeds(spark, run.archives, run_date, only_feeds)
    input_hash = fingerprint(listing)
    blocks = archive_blocks(Archives(listing, run.archives))
    progress.ensure(
        "inflated",
        input_hash,
        [run.inflated],
        partial(write_blocks, blocks, run.inflated),
    )

    def persist_parsed_table(table: str, df: DataFrame) -> DataFrame:
        path = f"{run.parsed}/{table}"
        progress.ensure(
            f"parsed_{table}",
            input_hash,
            [path],
            partial(filesystem.write_output, df, path),
        )
        return spark.read.schema(df.schema).parquet(path)

    feeds = materialize_feeds_lazily(
        read_blocks(spark, run.inflated), persist_parsed_table
    )

    def write_station_routes() -> None:
        write_national_table(
            normalize_station_routes(station_routes(feeds, run_date)),
            run.station_routes,
        )

    def write_status() -> None:
        run.status.write(feed_status(feeds, run_date))

    def write_summary() -> None:
        run.save_summary(network_summary(feeds, run_date))

    def ensure_catalog() -> None:
        catalog_df = (
            try_read_catalog(catalog_entries) if resources is None else resources
        )
        if catalog_df is not None:
            progress.ensure(
                "catalog",
                fingerprint(catalog_df),
                [run.catalog.path],
                partial(run.save_catalog, catalog_df),
            )
        elif fresh:
            truncate_catalog = partial(
                run.catalog.write_unless_empty,
                empty_dataframe(spark, run.catalog.schema),
            )
            progress.ensure("catalog", "none", [run.catalog.path], truncate_catalog)

    table_paths = [
        *map(run.unified_table, GTFS_TABLES),
        *map(run.raw_table, (*GTFS_TABLES, MANIFEST_TABLE)),
    ]
    archive_steps = {
        "station_routes": ([run.station_routes.path], write_station_routes),
        "tables": (table_paths, partial(unify_tables, feeds, run)),
        "status": ([run.status.path], write_status),
        "summary": ([run.summary.path], write_summary),
    }
    steps = {
        name: partial(progress.ensure, name, input_hash, *step)
        for name, step in archive_steps.items()
    }
    steps["catalog"] = ensure_catalog
    run_concurrently(spark, (steps[name] for name in outputs))
    log.info(
        "The run of %s has its outputs in %s: %s.",
        run_date,
        out_dir,
        ", ".join(outputs),
    )
    return run


def try_read_catalog(entries: DataFrame | None) -> DataFrame | None:
    """Return the catalog resources, or None if the catalog is missing or unreadable, so the run can continue."""
    try:
        return None if entries is None else materialize(catalog_resources(entries))
    except (PySparkException, Py4JJavaError):
        log.exception("The catalog could not be read; going on without it.")
        return None


def count_rows_per_feed(run: RunFolder) -> DataFrame:
    """Return each feed's status and output row counts from a completed run's files, for reconciliation."""
    count_dfs = [
        run.status.read().selectExpr("*", "0 AS unified", "0 AS compiled"),
        run.station_routes.read_or_empty()
        .groupBy("dataset_id")
        .agg(*exprs("count(*) AS compiled")),
        *(
            df.groupBy("dataset_id").agg(*exprs("count(*) AS unified"))
            for df in read_unified(run).values()
        ),
    ]
    agg_exprs = exprs(
        "max(result) AS result",
        "sum(unified) AS unified_rows",
        "sum(compiled) AS station_rows",
    )
    return union_by_name(count_dfs).groupBy("dataset_id").agg(*agg_exprs)
