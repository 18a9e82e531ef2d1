"""Store blocks of CSV records, each with its file's header, and parse them into GTFS tables.

Spark's CSV source applies one header to all files, but headers vary between feeds. This module resolves
column indexes per block, so any number of different headers can be read in a single pass. Rows with
null `records` make up the manifest.

The manifest also identifies invalid blocks: those from an archive that turned out to be corrupt, and those
from a duplicate `copy` of a download.
"""

from collections.abc import Callable, Sequence
from functools import cache, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitloom.concurrency import run_concurrently
from transitloom.model import (
    EDITION_KEY,
    FEED_KEY,
    GTFS_COLUMNS,
    GTFS_TABLES,
    MANIFEST_TABLE,
    Feeds,
)
from transitloom.relational import empty_dataframe
from transitloom.scratch import scratch_folder, store
from transitloom.sources import filesystem
from transitloom.sources.unzip import CELL_PATTERN

EDITION_SCHEMA = "dataset_id string, run_date date, copy int"
MANIFEST_SCHEMA = "table_name string, file_name string, column_names array<string>, n_rows bigint, error string"
BLOCK_SCHEMA = f"{MANIFEST_SCHEMA}, first_row bigint, records array<string>"

_PARQUET_OPTIONS = {
    # Keep row groups small: these rows are large, and a reader holds a whole row group in memory.
    "parquet.block.size": 8 << 20,
    "parquet.block.row.count.limit": 256,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 16,
}


def split_records(blocks: DataFrame) -> DataFrame:
    """Return each record with its `row_no` and a `cells` array holding one value per header column."""
    indexed_df = blocks.selectExpr(
        "*", "sequence(0, size(column_names) - 1) AS indexes"
    )
    return _explode_records(indexed_df).selectExpr(
        "*", f"transform(indexes, i -> {_cell_value_sql('i')}) AS cells"
    )


def write_blocks(blocks: DataFrame, folder: str) -> None:
    """Write blocks to evenly sized files, with one partition per table and one for the manifest."""
    rebalanced_df = blocks.selectExpr(
        "*", f"IF(records IS NULL, '{MANIFEST_TABLE}', table_name) AS part"
    ).hint("rebalance")
    filesystem.write_output(
        rebalanced_df, folder, partition_by=["part"], **_PARQUET_OPTIONS
    )


def read_blocks(
    spark: SparkSession, folder: str, key: Sequence[str] = FEED_KEY
) -> Feeds:
    """Read the output of `write_blocks` as feeds. Feed filters are pushed down to skip blocks before parsing."""
    drop_invalid_rows = _build_invalid_row_filter(
        _read_part(spark, folder, MANIFEST_TABLE)
    )

    def load_table(table: str) -> DataFrame:
        valid_df = drop_invalid_rows(_read_part(spark, folder, table))
        return (
            valid_df.drop("copy", "first_row", "records")
            if table == MANIFEST_TABLE
            else _blocks_to_table(valid_df, table)
        )

    return Feeds(load_table, key)


def materialize_feeds_lazily(
    feeds: Feeds,
    store_table: Callable[[str, DataFrame], DataFrame] = lambda _, df: store(df),
) -> Feeds:
    """Return feeds whose tables are all parsed concurrently on first access and stored for reuse.

    `store_table` takes a table name and DataFrame and returns the stored DataFrame. It defaults to scratch storage.
    """
    tables = (*GTFS_TABLES, MANIFEST_TABLE)
    lock = Lock()

    @cache
    def materialize_tables() -> dict[str, DataFrame]:
        jobs = (partial(store_table, table, feeds[table]) for table in tables)
        return dict(
            zip(tables, run_concurrently(feeds[MANIFEST_TABLE].sparkSession, jobs))
        )

    def load_table(table: str) -> DataFrame:
        with lock:
            return materialize_tables()[table]

    return Feeds(load_table, feeds.key)


def load_blocks(blocks: DataFrame, key: Sequence[str] = FEED_KEY) -> Feeds:
    """Write blocks to scratch storage and read them back as feeds."""
    folder = scratch_folder(blocks.sparkSession, "blocks")
    write_blocks(blocks, folder)
    return read_blocks(blocks.sparkSession, folder, key)


def load_records(blocks: DataFrame) -> DataFrame:
    """Write blocks to scratch storage and apply `split_records` to the valid ones."""
    spark = blocks.sparkSession
    folder = scratch_folder(blocks.sparkSession, "blocks")
    filesystem.write_output(blocks, folder, **_PARQUET_OPTIONS)
    stored_df = spark.read.schema(blocks.schema).parquet(folder)
    return split_records(
        _build_invalid_row_filter(stored_df.filter("first_row IS NULL"))(stored_df)
    )


def _read_part(spark: SparkSession, folder: str, partition: str) -> DataFrame:
    path = f"{folder}/part={partition}"
    schema = f"{EDITION_SCHEMA}, {BLOCK_SCHEMA}"
    return (
        spark.read.schema(schema).parquet(path)
        if filesystem.exists(spark, path)
        else empty_dataframe(spark, schema)
    )


def _build_invalid_row_filter(manifest: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that drops rows from duplicate downloads and all but the error row of corrupt archives."""
    invalid_copies = store(
        manifest.groupBy(*EDITION_KEY, "copy")
        .agg(F.expr("count(table_name) BETWEEN 1 AND count(*) - 1 AS broke_off"))
        .selectExpr(
            "*",
            f"copy > min(copy) OVER (PARTITION BY {', '.join(EDITION_KEY)}) AS is_surplus",
        )
        .filter("broke_off OR is_surplus")
        .selectExpr(f"struct({', '.join(EDITION_KEY)}, copy) AS reading", "is_surplus")
    )
    is_invalid = F.expr(
        f"reading = struct({', '.join(EDITION_KEY)}, copy) AND (is_surplus OR table_name IS NOT NULL)"
    )
    return lambda df: df.join(invalid_copies, is_invalid, "left_anti")


def _blocks_to_table(blocks: DataFrame, table: str) -> DataFrame:
    """Parse blocks into a GTFS table. For tables with no known schema, such as `shapes`, all columns go in `extra`."""
    known_cols = GTFS_COLUMNS.get(table, ())
    extra_names_expr = (
        f"array_except(column_names, split('{','.join(known_cols)}', ','))"
    )
    indexed_df = blocks.selectExpr(
        "*",
        *(f"{_column_index_sql(repr(name))} AS {name}" for name in known_cols),
        f"{extra_names_expr} AS extra_names",
        f"transform({extra_names_expr}, name -> {_column_index_sql('name')}) AS extra_indexes",
    )
    return _explode_records(indexed_df).selectExpr(
        *EDITION_KEY,
        *(["row_no"] if table == "agency" else []),
        *(f"{_cell_value_sql(name)} AS {name}" for name in known_cols),
        f"map_from_arrays(extra_names, transform(extra_indexes, i -> {_cell_value_sql('i')})) AS extra",
    )


def _explode_records(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per record. Wrapping `raw_cells` in a generator stops filters re-evaluating it."""
    raw_cells_expr = f"""IF(contains(record, '"'),
        regexp_extract_all(concat(record, ','), r'{CELL_PATTERN}'), split(record, ','))"""
    return blocks.selectExpr("*", "posexplode(records) AS (offset, record)").selectExpr(
        "*",
        "first_row + offset AS row_no",
        f"explode(array({raw_cells_expr})) AS raw_cells",
    )


def _column_index_sql(name_expr: str) -> str:
    """Build SQL for a column's zero-based index in the block's header, or -1 if it is missing."""
    return f"int(array_position(column_names, {name_expr})) - 1"


def _cell_value_sql(index_expr: str) -> str:
    """Build SQL for a cell's value with quotes removed. Missing cells and unquoted empty cells become null."""
    return f"""replace(nullif(get(raw_cells, {index_expr}), ''), '"')"""
