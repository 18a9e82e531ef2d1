"""GTFS table schemas and `Feeds`, a container for the tables of multiple feeds."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# The ingested GTFS tables and the columns guaranteed to exist after loading. All are strings.
GTFS_COLUMNS = {
    "stops": (
        "stop_id",
        "stop_name",
        "stop_lat",
        "stop_lon",
        "location_type",
        "parent_station",
        "stop_desc",
    ),
    "routes": (
        "route_id",
        "agency_id",
        "route_short_name",
        "route_long_name",
        "route_type",
    ),
    "trips": ("trip_id", "route_id", "service_id", "direction_id", "trip_headsign"),
    "stop_times": (
        "trip_id",
        "arrival_time",
        "departure_time",
        "stop_id",
        "stop_sequence",
        "pickup_type",
        "drop_off_type",
    ),
    "agency": ("agency_id", "agency_name", "agency_url", "agency_lang"),
    "calendar": ("service_id", *WEEKDAYS, "start_date", "end_date"),
    "calendar_dates": ("service_id", "date", "exception_type"),
}
GTFS_TABLES = tuple(GTFS_COLUMNS)
MANIFEST_TABLE = "files"

# The primary key columns of each table.
TABLE_KEYS = {
    "agency": ("agency_id",),
    "stops": ("stop_id",),
    "routes": ("route_id",),
    "trips": ("trip_id",),
    "stop_times": ("trip_id", "stop_sequence"),
    "calendar": ("service_id",),
    "calendar_dates": ("service_id", "date"),
}

# GTFS ids are scoped to their feed, so every key starts with the feed id.
FEED_KEY = ("dataset_id",)
EDITION_KEY = ("dataset_id", "run_date")
STOP_KEY = ("dataset_id", "stop_id")
STATION_KEY = ("dataset_id", "station_id")
ROUTE_KEY = ("dataset_id", "route_id")
TRIP_KEY = ("dataset_id", "trip_id")
SERVICE_KEY = ("dataset_id", "service_id")
# Identifies a listing by its entry's position in the catalog and its position within that entry.
LISTING_KEY = ("catalog_pos", "resource_pos")

# A single date for all feeds, or a per-feed date expression over `Feeds.key`.
Day = date | Column


def normalize_header(cell: str) -> str:
    """Normalize a header cell to an ASCII column name: " Arrêt-Nom " becomes "arret_nom"."""
    base_chars = (
        char
        for char in unicodedata.normalize("NFKD", cell)
        if unicodedata.category(char)[0] != "M"
    )
    return "_".join(re.findall("[a-z0-9]+", "".join(base_chars).lower())) or "col"


class Feeds:
    """Multiple feeds unioned into one DataFrame per table: `feeds["stops"]`, `feeds["trips"]` and so on.

    After the union, a missing column looks the same as an all-null one, so `feeds["files"]` is a
    manifest with one row per file: `table_name`, and its header in `column_names` (null if the file
    was unreadable). A manifest row with a null table name marks an archive that yielded no files.

    Besides the columns in `GTFS_COLUMNS`, `agency` has `row_no`, the row number in the source file,
    and any table may have `extra`, a map of its remaining columns.

    `key` lists the columns that identify a feed: `FEED_KEY`, or `EDITION_KEY` when the tables contain
    downloads from multiple dates. Tables are loaded lazily.
    """

    def __init__(
        self, open_table: Callable[[str], DataFrame], key: Sequence[str] = FEED_KEY
    ):
        self._open_table = cache(open_table)
        self.key = tuple(key)

    def __getitem__(self, table: str) -> DataFrame:
        return self._open_table(table)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Feeds:
        """Apply `func`, usually a filter on the key, to the manifest and to every table."""
        return Feeds(lambda table: func(self[table]), self.key)

    @classmethod
    def from_tables(cls, tables: Mapping[str, DataFrame]) -> Feeds:
        """Build `Feeds` from DataFrames that each have a `dataset_id`, using their schemas as file headers."""
        spark = next(iter(tables.values())).sparkSession
        tables = {
            table: df.toDF(*map(normalize_header, df.columns))
            for table, df in tables.items()
        }
        empty_df = spark.createDataFrame([], "dataset_id string")
        conformed = {
            table: _conform_to_schema(tables.get(table, empty_df), table)
            for table in GTFS_TABLES
        }
        conformed[MANIFEST_TABLE] = reduce(
            DataFrame.union,
            (_build_manifest(df, table) for table, df in tables.items()),
        )
        return cls(conformed.__getitem__)


def _get_header_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name not in ("dataset_id", "row_no")]


def _build_manifest(df: DataFrame, table: str) -> DataFrame:
    return df.select(
        F.col("dataset_id").cast("string"),
        F.lit(table).alias("table_name"),
        F.lit(_get_header_columns(df)).cast("array<string>").alias("column_names"),
    ).distinct()


def _conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    def col_or_null(name: str, data_type: str = "string") -> Column:
        return (
            (df[name] if name in df.columns else F.lit(None))
            .cast(data_type)
            .alias(name)
        )

    extra_cols = [
        name for name in _get_header_columns(df) if name not in GTFS_COLUMNS[table]
    ]
    extra = F.map_from_arrays(
        F.lit(extra_cols), F.array(*map(col_or_null, extra_cols))
    ).cast("map<string,string>")
    return df.select(
        col_or_null("dataset_id"),
        col_or_null("row_no", "bigint"),
        *map(col_or_null, GTFS_COLUMNS[table]),
        extra.alias("extra"),
    )
