"""Scratch storage that survives executor loss, in the shared folder set by `spark.checkpoint.dir`."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Sequence
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_checkpoint_dir_lock = threading.Lock()
_working_tables: ContextVar[list[str]] = ContextVar("working_tables")


def _get_checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get(_CHECKPOINT_DIR_KEY, None)
                or _create_local_temp_folder(sc.master)
            )
        return sc.getCheckpointDir()


def _create_local_temp_folder(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that every machine of the cluster can reach."
        )
    return tempfile.mkdtemp(prefix="transitloom-")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path in shared scratch storage."""
    return f"{_get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage for reuse by multiple consumers or the next iteration."""
    _get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame) -> DataFrame:
    """Materialize as Parquet. Costs more than `materialize`, but gives Spark accurate sizes for join planning."""
    path = scratch_folder(df.sparkSession, "table")
    df.write.parquet(path)
    _working_tables.get([]).append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_bucketed(
    df: DataFrame, bucket_cols: Sequence[str], n_buckets: int
) -> DataFrame:
    """Materialize as bucketed Parquet so that joins, windows and aggregations on `bucket_cols` avoid a shuffle."""
    spark = df.sparkSession
    table_name = f"working_{uuid.uuid4().hex}"
    path = scratch_folder(spark, "table")
    df.repartition(n_buckets, *bucket_cols).write.bucketBy(
        n_buckets, *bucket_cols
    ).saveAsTable(table_name, "parquet", path=path)
    _working_tables.get([]).append(path)
    try:
        return spark.table(table_name)
    finally:
        # Dropping an external table keeps its files, and the returned DataFrame retains the bucketing metadata.
        spark.sql(f"DROP TABLE {table_name}")


def stored_result[**P](func: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to store its result and then delete the intermediate tables it stored."""

    @wraps(func)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        intermediate_paths: list[str] = []
        token = _working_tables.set(intermediate_paths)
        try:
            df = func(*args, **kwargs)
        finally:
            _working_tables.reset(token)
        result, spark = store(df), df.sparkSession
        for folder in map(spark._jvm.org.apache.hadoop.fs.Path, intermediate_paths):
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        return result

    return wrapper
