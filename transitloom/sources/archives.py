"""Read zipped feeds into DataFrames of archive members, records and GTFS tables.

Deflate streams are not splittable, so each archive is decompressed by a single task. That task emits
blocks of complete records, which are redistributed across the cluster before being parsed into cells. This
parallelizes the expensive step even for very large feeds. The archives themselves are read in place
and never shuffled.
"""

import io
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import BinaryIO

from pyspark import TaskContext
from pyspark.sql import DataFrame

from transitloom.model import EDITION_KEY, FEED_KEY, GTFS_TABLES, Feeds
from transitloom.sources import unzip
from transitloom.sources.archive_folder import ArchiveFolder, size_and_digest
from transitloom.sources.blocks import (
    BLOCK_SCHEMA,
    EDITION_SCHEMA,
    MANIFEST_SCHEMA,
    load_blocks,
    load_records,
)
from transitloom.sources.tasks import map_partition_rows

_MEMBER_SCHEMA = "file_name string, member_path string, n_bytes bigint, sha256 string, extracted boolean"


@dataclass(frozen=True)
class Archives:
    """Archives keyed by `dataset_id` and `run_date`, read from `path` if `folder` is set, or else from `content`."""

    rows: DataFrame
    folder: ArchiveFolder | None = None

    @classmethod
    def from_table(cls, downloads: DataFrame) -> "Archives":
        """Create an instance from a downloads table, which may contain duplicates."""
        return cls(downloads.selectExpr(*EDITION_KEY, "content"))

    def scan(
        self, read_archive: Callable[[BinaryIO], Iterable[dict]], schema: str
    ) -> DataFrame:
        """Apply `read_archive` to each archive, prepending `dataset_id`, `run_date` and `copy` to its rows.

        Downloads are only deduplicated within a partition. `copy` holds the partition ID to distinguish the rest.
        """
        folder = self.folder

        def read_partition(archives: Iterator[dict]) -> Iterator[dict]:
            seen = set()
            for archive in archives:
                key = tuple(archive[name] for name in EDITION_KEY)
                if key in seen:
                    continue
                seen.add(key)
                edition = dict(
                    zip(EDITION_KEY, key), copy=TaskContext.get().partitionId()
                )
                with (
                    folder.open(archive["path"])
                    if folder
                    else io.BytesIO(archive["content"])
                ) as source:
                    yield from (edition | row for row in read_archive(source))

        return map_partition_rows(
            self.rows, read_partition, f"{EDITION_SCHEMA}, {schema}"
        )


def gtfs_files(tables: Sequence[str] = GTFS_TABLES) -> list[str]:
    """Return the candidate file names for the given tables."""
    return [name for table in tables for name in unzip.file_names(table)]


def archive_members(
    archives: Archives, files: Collection[str] | None = None
) -> DataFrame:
    """Return the size and digest of each requested file, or of every member if `files` is None.

    An archive that is corrupt or has no matching file produces one row with `extracted` set to false.
    """

    def describe_member(path: str, open_member: Callable[[], BinaryIO]) -> dict:
        with open_member() as stream:
            metadata = size_and_digest(stream)
        return {
            "file_name": unzip.file_name(path),
            "member_path": path,
            "extracted": True,
        } | metadata

    def read_members(source: BinaryIO) -> list[dict]:
        try:
            return [
                describe_member(*member)
                for member in unzip.ArchiveExtractor(source, files).members.items()
            ]
        except unzip.ExtractionFailed:
            return [{"extracted": False}]

    return archives.scan(read_members, _MEMBER_SCHEMA).drop("copy").distinct()


def _read_tables(source: BinaryIO, tables: Sequence[str]) -> Iterator[dict]:
    """Yield blocks and manifest rows. On corruption, a final error row invalidates earlier ones; see `blocks`."""
    try:
        extractor = unzip.ArchiveExtractor(source, gtfs_files(tables))
        for table in tables:
            yield from unzip.read_table(extractor.members, table)
        extractor.check_the_rest()
    except unzip.ExtractionFailed as error:
        yield {"error": str(error)}


def archive_manifest(
    archives: Archives, tables: Sequence[str] = GTFS_TABLES
) -> DataFrame:
    """Return one row per file with its header and record count, or an `error` if it is unreadable.

    An archive that fails extraction produces a single row with an error and a null table name.
    """

    def read_manifest(source: BinaryIO) -> list[dict]:
        entries = [row for row in _read_tables(source, tables) if "records" not in row]
        return [entry for entry in entries if "table_name" not in entry] or entries

    return archives.scan(read_manifest, MANIFEST_SCHEMA).drop("copy").distinct()


def archive_blocks(
    archives: Archives, tables: Sequence[str] = GTFS_TABLES
) -> DataFrame:
    """Return the archives' record blocks and manifest rows; see `transitloom.sources.blocks`."""
    return archives.scan(lambda source: _read_tables(source, tables), BLOCK_SCHEMA)


def archive_records(
    archives: Archives, tables: Sequence[str] = GTFS_TABLES
) -> DataFrame:
    """Return each record with its `row_no` and a `cells` array holding one value per header column."""
    return load_records(archive_blocks(archives, tables)).select(
        *EDITION_KEY, "table_name", "row_no", "cells"
    )


def load_feeds(
    archives: Archives,
    tables: Sequence[str] = GTFS_TABLES,
    key: Sequence[str] = FEED_KEY,
) -> Feeds:
    """Extract archives to scratch storage and load them as feeds. Use `key=EDITION_KEY` for multiple run dates."""
    return load_blocks(archive_blocks(archives, tables), key)
