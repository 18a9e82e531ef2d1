"""Publish the changes between feed editions so downstream consumers can load incrementally."""

from functools import partial

from pyspark.sql import DataFrame

from transitloom.concurrency import run_concurrently
from transitloom.model import Feeds
from transitloom.operators.record_changes import ChangeLog, record_changes
from transitloom.sources.filesystem import write_output


def write_change_log(editions: Feeds, out_dir: str) -> ChangeLog:
    """Write the `changes` and `records` tables, partitioned by run date, and read them back."""
    change_log = record_changes(editions)
    spark = change_log.changes.sparkSession

    def write_and_reload(name: str, df: DataFrame) -> DataFrame:
        write_output(df, f"{out_dir}/{name}", partition_by=["run_date"])
        return (
            spark.read.schema(df.schema)
            .parquet(f"{out_dir}/{name}")
            .select(*df.columns)
        )

    return ChangeLog(
        *run_concurrently(
            spark,
            (partial(write_and_reload, *item) for item in change_log._asdict().items()),
        )
    )
