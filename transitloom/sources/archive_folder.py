"""Storage for downloaded archives, laid out as `<dataset_id>/gtfs.zip` and accessed directly by executors."""

import hashlib
import io
import re
from collections.abc import Collection, Iterable, Iterator
from contextlib import AbstractContextManager
from datetime import date
from functools import cached_property
from typing import BinaryIO
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitloom.scratch import materialize
from transitloom.sources.filesystem import arrow_uri
from transitloom.sources.tasks import atomic_file, map_partition_rows, force_evaluation

ARCHIVE_NAME = "gtfs.zip"
CHUNK_BYTES = 1 << 20
# Text expands about tenfold when decompressed, so each task gets a tenth of the usual input split.
ZIPPED_BYTES_PER_TASK = 16 << 20

# Matches a percent-encoded dot, slash, backslash, null character or percent sign.
_ESCAPE_PATTERN = "%(?:2E|2F|5C|00|25)"


def size_and_digest(stream: BinaryIO) -> dict:
    """Read a stream to EOF and return its `n_bytes` and `sha256`."""
    return _digest_chunks(iter(lambda: stream.read(CHUNK_BYTES), b""))


def _digest_chunks(
    chunks: Iterable[bytes], copy_to: pa.NativeFile | None = None
) -> dict:
    digest, n_bytes = hashlib.sha256(), 0
    for chunk in chunks:
        if copy_to is not None:
            copy_to.write(chunk)
        digest.update(chunk)
        n_bytes += len(chunk)
    return {"n_bytes": n_bytes, "sha256": digest.hexdigest()}


def _encode_folder_name(dataset_id: str) -> str:
    """Percent-encode unsafe characters to prevent path traversal, since IDs are untrusted input."""
    return re.sub(
        rf"^\.|[/\\\x00]|(?={_ESCAPE_PATTERN})%",
        lambda match: f"%{ord(match[0]):02X}",
        dataset_id,
    )


def _decode_folder_name(folder_name: str) -> str:
    return re.sub(_ESCAPE_PATTERN, lambda match: unquote(match[0]), folder_name)


class ArchiveFolder:
    """Archive storage for one run date, on any file system accessible to both Spark and Arrow."""

    def __init__(self, spark: SparkSession, folder: str):
        self.uri = arrow_uri(spark, folder)

    @cached_property
    def _root(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.uri)

    def _locate(
        self, dataset_id: str, name: str = ARCHIVE_NAME
    ) -> tuple[fs.FileSystem, str]:
        filesystem, root = self._root
        return filesystem, f"{root}/{_encode_folder_name(dataset_id)}/{name}"

    def holds(self, dataset_id: str) -> bool:
        """Return whether the feed's archive exists."""
        filesystem, path = self._locate(dataset_id)
        return filesystem.get_file_info(path).is_file

    def open(self, path: str) -> BinaryIO:
        """Open a `path` from the file listing for random-access reads."""
        filesystem, _ = self._root
        input_file = filesystem.open_input_file(path)
        if input_file.size() > CHUNK_BYTES:
            return io.BufferedReader(input_file, CHUNK_BYTES)
        with input_file:
            return io.BytesIO(input_file.read())

    def describe(self, dataset_id: str) -> dict:
        """Return the size and digest of the feed's stored archive."""
        _, path = self._locate(dataset_id)
        with self.open(path) as stream:
            return size_and_digest(stream)

    def create(
        self, dataset_id: str, name: str = ARCHIVE_NAME
    ) -> AbstractContextManager[pa.NativeFile]:
        """Open a feed file for an atomic write. The file becomes visible only when closed without an error."""
        return atomic_file(*self._locate(dataset_id, name))

    def store(self, dataset_id: str, chunks: Iterable[bytes]) -> dict:
        """Write the feed's archive atomically and return its size and digest."""
        with self.create(dataset_id) as target:
            return _digest_chunks(chunks, copy_to=target)

    def subfolders(self) -> Iterator[dict]:
        """Yield the `dataset_id` and `path` of each feed's folder."""
        filesystem, root = self._root
        for entry in filesystem.get_file_info(
            fs.FileSelector(root, allow_not_found=True)
        ):
            if entry.type == fs.FileType.Directory:
                yield {
                    "dataset_id": _decode_folder_name(entry.base_name),
                    "path": entry.path,
                }

    def files(self, subfolder: str, names: Collection[str] | None) -> Iterator[dict]:
        """Yield the name, path, size and mtime of each file in a feed's folder, optionally filtered by `names`."""
        filesystem, _ = self._root
        for entry in filesystem.get_file_info(fs.FileSelector(subfolder)):
            if entry.is_file and (names is None or entry.base_name in names):
                yield dict(
                    file_name=entry.base_name,
                    path=entry.path,
                    n_bytes=entry.size,
                    modified=entry.mtime_ns,
                )


def list_files(
    spark: SparkSession, folder: ArchiveFolder, names: Collection[str] | None = None
) -> DataFrame:
    """Return one row per feed file. A single task finds the feed folders, then their files are listed in parallel.

    Spark's `binaryFile` source is unsuitable: it collects the listing on the driver, skips empty files (which
    also need a status), and does not support files over 2 GiB.
    """

    def list_feed_files(feeds: Iterator[dict]) -> Iterator[dict]:
        return (
            feed | file for feed in feeds for file in folder.files(feed["path"], names)
        )

    feeds = map_partition_rows(
        spark.range(1, numPartitions=1),
        lambda _: folder.subfolders(),
        "dataset_id string, path string",
    )
    schema = "dataset_id string, file_name string, path string, n_bytes bigint, modified bigint"
    return map_partition_rows(
        feeds.repartition(spark.sparkContext.defaultParallelism, "dataset_id"),
        list_feed_files,
        schema,
    )


def repartition_by_size(files: DataFrame, bytes_per_task: int) -> DataFrame:
    """Repartition a file listing, deriving the partition count from the sum of `n_bytes`."""
    files = materialize(files)
    n_partitions = (files.agg(F.sum("n_bytes")).first()[0] or 0) // bytes_per_task
    return files.repartition(
        max(files.sparkSession.sparkContext.defaultParallelism, n_partitions),
        *files.columns,
    )


def discover_feeds(
    spark: SparkSession,
    folder: ArchiveFolder,
    run_date: date,
    only_feeds: DataFrame | None = None,
) -> DataFrame:
    """Return one row per archive in the folder, optionally filtered to the `dataset_id` values in `only_feeds`."""
    archives = list_files(spark, folder, [ARCHIVE_NAME]).withColumn(
        "run_date", F.lit(run_date)
    )
    if only_feeds is not None:
        archives = archives.join(
            only_feeds.select("dataset_id").distinct(), "dataset_id"
        )
    return repartition_by_size(archives, ZIPPED_BYTES_PER_TASK)


def restore_archives(archives: DataFrame, folder: ArchiveFolder) -> None:
    """Write one date's stored archives (`dataset_id`, `content`) to the folder, skipping unchanged files."""

    def restore_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            dataset_id = row["dataset_id"]
            content = row["content"]
            if not folder.holds(dataset_id) or folder.describe(
                dataset_id
            ) != size_and_digest(io.BytesIO(content)):
                folder.store(dataset_id, [content])
            yield {"dataset_id": dataset_id}

    force_evaluation(
        map_partition_rows(
            archives.selectExpr("dataset_id", "content"),
            restore_partition,
            "dataset_id string",
        )
    )
