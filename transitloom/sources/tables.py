"""Readers for the Parquet tables of catalog snapshots, downloaded archives and extracted feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitloom.model import GTFS_COLUMNS, MANIFEST_TABLE, Feeds

CATALOG_ENTRIES_SCHEMA = (
    "catalog_pos bigint, run_date date, fetched_at timestamp, doc string"
)
FEED_ARCHIVES_SCHEMA = (
    "dataset_id string, run_date date, fetched_at timestamp, url string, content binary"
)
FEED_FILES_SCHEMA = "dataset_id string, table_name string, column_names array<string>"


def gtfs_schema(table: str) -> str:
    """Return the DDL schema of a stored GTFS table."""
    position_fields = ["row_no bigint"] if table == "agency" else []
    return ", ".join(
        [
            "dataset_id string",
            *position_fields,
            *(f"{name} string" for name in GTFS_COLUMNS[table]),
        ]
    )


def read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """Read the extracted feeds from `feed_files` and the seven `gtfs_` tables."""

    def read_table(table: str) -> DataFrame:
        if table == MANIFEST_TABLE:
            return spark.read.schema(FEED_FILES_SCHEMA).parquet(
                f"{data_dir}/feed_files.parquet"
            )
        return spark.read.schema(gtfs_schema(table)).parquet(
            f"{data_dir}/gtfs_{table}.parquet"
        )

    return Feeds(read_table)


def read_catalog_entries(spark: SparkSession, data_dir: str, *dates: date) -> DataFrame:
    """Read the portal's JSON entries for the given run dates (default: all)."""
    entries = spark.read.schema(CATALOG_ENTRIES_SCHEMA).parquet(
        f"{data_dir}/catalog_entries.parquet"
    )
    return _filter_by_run_dates(entries, dates)


def read_feed_archives(spark: SparkSession, data_dir: str, *dates: date) -> DataFrame:
    """Read the zip files downloaded on the given run dates (default: all). The result may contain duplicates."""
    archives = spark.read.schema(FEED_ARCHIVES_SCHEMA).parquet(
        f"{data_dir}/feed_archives.parquet"
    )
    return _filter_by_run_dates(archives, dates)


def run_dates(df: DataFrame) -> list[date]:
    """Return the distinct run dates of catalog entries or downloads, in ascending order."""
    return sorted(row.run_date for row in df.select("run_date").distinct().collect())


def _filter_by_run_dates(df: DataFrame, dates: tuple[date, ...]) -> DataFrame:
    return df.filter(F.col("run_date").isin(*dates)) if dates else df
