"""Parquet tables partitioned by feed, in the `dataset_id=<id>` layout of Spark's `partitionBy`.

Most feeds are small, so file count dominates the cost. Spark's built-in sink and source commit and list every
file on one node. Here Spark only distributes the rows or paths, and Arrow does the file I/O inside tasks.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from transitloom.scratch import materialize
from transitloom.sources import filesystem
from transitloom.sources.archive_folder import (
    ZIPPED_BYTES_PER_TASK,
    ArchiveFolder,
    list_files,
    repartition_by_size,
)
from transitloom.sources.tasks import atomic_file

_ROWS_PER_BATCH = 10_000
_ROWS_PER_TASK = 1_000_000
_MIN_FILES_PER_TASK = 100
_MAX_FILES_PER_TASK = 4_000
# Below this row count, dictionary encoding and column statistics cost more than they save.
_SMALL_FILE_ROWS = 500
# The Parquet writer makes many small writes; unbuffered, each would be a file system call.
_BUFFER_BYTES = 1 << 16
# The characters Spark percent-encodes in partition names, and its placeholder for an empty partition value.
_UNSAFE_CHARS_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_per_feed(df: DataFrame, path: str) -> None:
    """Overwrite a table partitioned by feed and write a `_SUCCESS` marker on completion, like `write_output`.

    Files are written atomically and named by Spark partition ID, so task retries are idempotent.
    """
    uri = filesystem.arrow_uri(df.sparkSession, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = fs.FileSystem.from_uri(uri)
        file_name = f"part-{TaskContext.get().partitionId():05d}.parquet"
        for feed, runs in groupby(_runs(batches), itemgetter(0)):
            with atomic_file(
                arrow_fs, f"{root}/{_partition_folder_name(feed)}/{file_name}"
            ) as sink:
                _write_parquet(map(itemgetter(1), runs), sink)
        yield from ()

    sorted_df = _repartition_by_feed(df).sortWithinPartitions("dataset_id")
    # Spark's sink receives no rows. It only prepares the folder before the tasks and writes `_SUCCESS` afterwards.
    filesystem.write_output(
        sorted_df.mapInArrow(write_partition, df.schema),
        path,
        partition_by=["dataset_id"],
    )


def read_per_feed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all feeds, with null for missing columns. Raises `FileNotFoundError` if the table is missing or incomplete."""
    if not filesystem.is_complete(spark, path):
        raise FileNotFoundError(
            f"{path} is missing or incomplete; run the job that writes it first."
        )
    folder = ArchiveFolder(spark, path)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def read_partition(
        path_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = fs.FileSystem.from_uri(folder.uri)
        # Declare the partition column's type so that a feed ID like "007" isn't inferred as the integer 7.
        partitioning = ds.HivePartitioning(
            pa.schema([("dataset_id", pa.string())]),
            null_fallback=_HIVE_DEFAULT_PARTITION,
        )
        for batch in path_batches:
            dataset = ds.dataset(
                batch["path"].to_pylist(),
                arrow_schema,
                "parquet",
                arrow_fs,
                partitioning,
                root,
            )
            yield from _coalesce_batches(
                dataset.to_batches(batch_size=_ROWS_PER_BATCH, use_threads=False)
            )

    part_files = (
        list_files(spark, folder)
        .where("startswith(file_name, 'part-')")
        .select("path", "n_bytes")
    )
    df = repartition_by_size(part_files, ZIPPED_BYTES_PER_TASK).mapInArrow(
        read_partition, spark_schema
    )
    # An empty partition value is read back as null. Feed IDs are never null, so restore the empty string.
    return df.fillna({"dataset_id": ""})


def _repartition_by_feed(df: DataFrame) -> DataFrame:
    """Repartition by feed, salting large feeds, with enough partitions for both the file count and the row count.

    The partition count is explicit because Spark would otherwise coalesce by size, ignoring the output file count.
    """
    feed_counts = materialize(df.groupBy("dataset_id").count())
    feed_counts = feed_counts.selectExpr(
        "*", f"ceil(count / {_ROWS_PER_TASK}) AS _n_files"
    )
    n_feeds, n_files, n_rows = (
        feed_counts.selectExpr("count(*)", "sum(_n_files)", "sum(count)")
        .fillna(0)
        .first()
    )
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism, n_files // _MIN_FILES_PER_TASK
    )
    n_partitions = max(
        parallelism, 1 + n_files // _MAX_FILES_PER_TASK, 1 + n_rows // _ROWS_PER_TASK
    )
    if n_files == n_feeds:
        return df.repartition(n_partitions, "dataset_id")
    large_feeds = F.broadcast(feed_counts.where("_n_files > 1").drop("count"))
    hashable_columns = (name for name, dtype in df.dtypes if "map<" not in dtype)
    salt = F.pmod(F.xxhash64(*hashable_columns), "_n_files")
    return (
        df.join(large_feeds, "dataset_id", "left")
        .repartition(n_partitions, "dataset_id", salt)
        .select(*df.columns)
    )


def _write_parquet(batches: Iterator[pa.RecordBatch], sink: pa.NativeFile) -> None:
    first_batches = list(islice(batches, 2))
    is_large = sum(batch.num_rows for batch in first_batches) >= _SMALL_FILE_ROWS
    options = {
        "store_schema": False,
        "use_dictionary": is_large,
        "write_statistics": is_large,
    }
    with (
        pa.BufferedOutputStream(sink, _BUFFER_BYTES) as buffered,
        pq.ParquetWriter(buffered, first_batches[0].schema, **options) as writer,
    ):
        for batch in chain(first_batches, batches):
            writer.write_batch(batch)


def _partition_folder_name(feed: str) -> str:
    return "dataset_id=" + _UNSAFE_CHARS_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", feed or _HIVE_DEFAULT_PARTITION
    )


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split each batch into runs of consecutive rows from one feed, yielding the feed ID and remaining columns."""
    for batch in batches:
        encoded_ids = pc.run_end_encode(batch["dataset_id"])
        data = batch.drop_columns("dataset_id")
        run_ends = encoded_ids.run_ends.to_pylist()
        for feed, start, end in zip(
            encoded_ids.values.to_pylist(), [0, *run_ends], run_ends
        ):
            yield feed, data.slice(start, end - start)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches, since each one costs Spark about as much as a full batch."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= _ROWS_PER_BATCH:
            yield pa.concat_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.concat_batches(buffer)
