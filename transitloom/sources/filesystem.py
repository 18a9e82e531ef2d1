"""Output and small-file helpers that use the same Hadoop file system as Spark."""

import re
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

_SUCCESS = "_SUCCESS"
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that Arrow can open on any node."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return re.sub(
        "^s3[an]:", "s3:", filesystem.makeQualified(hadoop_path).toUri().toASCIIString()
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file, or an empty string if it doesn't exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return ""
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    write_bytes(spark, path, [text.encode()])


def write_bytes(spark: SparkSession, path: str, chunks: Iterable[bytes]) -> None:
    """Stream byte chunks to a single file, overwriting it if it exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        for chunk in chunks:
            stream.write(chunk)
    finally:
        stream.close()


def write_output(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options,
) -> None:
    """Overwrite the output at `path` and write a `_SUCCESS` marker on completion.

    To guard against a mistyped path, raises `FileExistsError` if it contains files not written by Spark.
    """
    spark_prefixes = (
        "_",
        ".spark-staging",
        "part-",
        *(f"{name}=" for name in partition_by),
    )
    for name in list_directory(df.sparkSession, path):
        if not name.startswith(spark_prefixes):
            raise FileExistsError(f"{path} is not an earlier output: it holds {name}.")
    default_options = {"partitionOverwriteMode": "static", _SUCCESS_MARKER_KEY: True}
    df.write.save(
        path, file_format, "overwrite", [*partition_by], **(default_options | options)
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the path has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{path}/{_SUCCESS}")


def list_complete_outputs(spark: SparkSession, folder: str) -> list[str]:
    """List the names of completed Spark outputs directly under a folder; empty if it doesn't exist."""
    return [
        name
        for name in list_directory(spark, folder)
        if is_complete(spark, f"{folder}/{name}")
    ]


def list_directory(spark: SparkSession, folder: str) -> Iterator[str]:
    """List the entry names directly under a folder; empty if it doesn't exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = (
        filesystem.listStatus(hadoop_path) if filesystem.exists(hadoop_path) else []
    )
    return (entry.getPath().getName() for entry in entries)
