"""Readers for feeds that are already unzipped to `<folder>/<dataset_id>/<table>.txt`."""

from collections.abc import Collection, Iterator, Sequence
from datetime import date
from functools import partial
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitloom.model import GTFS_TABLES, Feeds
from transitloom.sources.archive_folder import (
    ArchiveFolder,
    list_files,
    repartition_by_size,
)
from transitloom.sources.archives import gtfs_files
from transitloom.sources.blocks import (
    BLOCK_SCHEMA,
    EDITION_SCHEMA,
    load_blocks,
    split_records,
)
from transitloom.sources.tasks import map_partition_rows
from transitloom.sources.unzip import read_file, read_table

_FILE_EXTENSION = ".txt"
_BYTES_PER_TASK = 128 << 20


class FolderContents(NamedTuple):
    """All `records` with their file's `column_names`, and the `unreadable` files with their `error`."""

    records: DataFrame
    unreadable: DataFrame


def read_feed_folders(
    spark: SparkSession, root_dir: str, tables: Collection[str] | None = None
) -> FolderContents:
    """Read each text file as the table of the same name, including non-GTFS tables. Filter to `tables` if given."""
    folder = ArchiveFolder(spark, root_dir)
    include_names = (
        None if tables is None else [table + _FILE_EXTENSION for table in tables]
    )
    text_files = list_files(spark, folder, include_names).filter(
        F.col("file_name").endswith(_FILE_EXTENSION)
    )
    files = repartition_by_size(text_files, _BYTES_PER_TASK)

    def read_partition(files: Iterator[dict], max_blocks: int | None) -> Iterator[dict]:
        for file in files:
            name = file["file_name"]
            blocks = read_file(
                partial(folder.open, file["path"]),
                name.removesuffix(_FILE_EXTENSION),
                name,
            )
            yield from (
                {"dataset_id": file["dataset_id"]} | block
                for block in islice(blocks, max_blocks)
            )

    schema = f"dataset_id string, {BLOCK_SCHEMA}"
    all_blocks, first_blocks = (
        map_partition_rows(files, partial(read_partition, max_blocks=limit), schema)
        for limit in (None, 1)
    )
    return FolderContents(
        split_records(all_blocks.hint("rebalance")).select(
            "dataset_id", "table_name", "row_no", "column_names", "cells"
        ),
        first_blocks.filter("error IS NOT NULL").select(
            "dataset_id", "file_name", "error"
        ),
    )


def load_unzipped_feeds(
    spark: SparkSession,
    root_dir: str,
    run_date: date,
    tables: Sequence[str] = GTFS_TABLES,
) -> Feeds:
    """Read each subfolder as a feed, using the same parsing rules as for archives."""
    folder = ArchiveFolder(spark, root_dir)

    def read_partition(feeds: Iterator[dict]) -> Iterator[dict]:
        for feed in feeds:
            edition = {
                "dataset_id": feed["dataset_id"],
                "run_date": run_date,
                "copy": 0,
            }
            openers = {path: partial(folder.open, path) for path in feed["paths"]}
            for table in tables:
                yield from (edition | row for row in read_table(openers, table))

    files_by_feed = list_files(spark, folder, gtfs_files(tables)).groupBy("dataset_id")
    feeds = files_by_feed.agg(
        F.collect_list("path").alias("paths"), F.sum("n_bytes").alias("n_bytes")
    )
    return load_blocks(
        map_partition_rows(
            repartition_by_size(feeds, _BYTES_PER_TASK),
            read_partition,
            f"{EDITION_SCHEMA}, {BLOCK_SCHEMA}",
        )
    )
