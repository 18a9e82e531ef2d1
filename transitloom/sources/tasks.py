"""Helpers for file and network I/O inside Python tasks."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_VALUES_PER_BATCH = 50_000
_CHARACTERS_PER_VALUE = 100
_BYTES_PER_COPY = 1 << 18


def map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's rows as dicts. Fields missing from its output are null."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (row for batch in batches for row in _iter_row_dicts(batch))
        buffer, n_values = [], 0
        for row in func(input_rows):
            buffer.append(row)
            n_values += sum(map(_estimate_value_size, row.values()))
            if n_values >= _VALUES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, n_values = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def _iter_row_dicts(batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield rows as dicts. A row may hold a whole archive, so convert large rows one at a time and small ones in bulk."""
    if batch.num_rows <= 1 or batch.nbytes <= _BYTES_PER_COPY:
        yield from batch.to_pylist()
    else:
        midpoint = batch.num_rows // 2
        yield from _iter_row_dicts(batch.slice(0, midpoint))
        yield from _iter_row_dicts(batch.slice(midpoint))


def _estimate_value_size(value: object) -> int:
    if isinstance(value, str):
        return 1 + len(value) // _CHARACTERS_PER_VALUE
    return len(value) if isinstance(value, list | tuple) else 1


def force_evaluation(df: DataFrame) -> None:
    """Compute every partition and discard the rows."""
    df.write.format("noop").mode("append").save()


@contextmanager
def atomic_file(arrow_fs: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write to a unique hidden temporary file and then rename it, so readers never see a partial file."""
    folder, _, name = path.rpartition("/")
    arrow_fs.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    sink = arrow_fs.open_output_stream(temp_path)
    try:
        with sink:
            yield sink
    except BaseException:
        arrow_fs.delete_file(temp_path)
        raise
    arrow_fs.move(temp_path, path)
