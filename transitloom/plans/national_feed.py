"""Publish all valid feeds as a single GTFS feed."""

from functools import partial

from pyspark.sql import DataFrame

from transitloom.analytics.conflation import conflate_feeds
from transitloom.concurrency import run_concurrently
from transitloom.model import MANIFEST_TABLE, TRIP_KEY, Feeds
from transitloom.plans.unify import valid_feeds
from transitloom.relational import union_by_name
from transitloom.sources.csv_files import write_csv
from transitloom.sources.filesystem import write_output


def write_national_feed(
    feeds: Feeds,
    resources: DataFrame,
    out_dir: str,
    fallback_url: str,
    timezone: str = "Europe/Paris",
) -> DataFrame:
    """Write the merged feed as `<table>.txt` CSV folders and return the lineage of every input trip.

    The lineage and the dropped stop times are written alongside the feed. GTFS requires a URL and a time
    zone for every agency, which `fallback_url` and `timezone` supply.
    """
    spark = resources.sparkSession
    valid = valid_feeds(feeds)
    merged = conflate_feeds(valid, resources, fallback_url, timezone)
    rejected_trips = (
        feeds["trips"]
        .filter("trip_id IS NOT NULL")
        .join(valid[MANIFEST_TABLE], "dataset_id", "left_anti")
    )
    lineage = union_by_name(
        [
            merged.lineage,
            rejected_trips.selectExpr(
                *TRIP_KEY, "'invalid feed' AS outcome"
            ).distinct(),
        ]
    )
    lineage_path = f"{out_dir}/trip_lineage.parquet"
    write_tasks = [
        *(
            partial(write_csv, df, f"{out_dir}/{table}.txt")
            for table, df in merged.tables.items()
        ),
        partial(write_output, lineage, lineage_path),
        partial(write_output, merged.dropped_calls, f"{out_dir}/dropped_calls.parquet"),
    ]
    run_concurrently(spark, write_tasks)
    return spark.read.schema(lineage.schema).parquet(lineage_path)
