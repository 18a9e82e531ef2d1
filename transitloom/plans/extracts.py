"""Export the typed timetable as cleaned stop times and self-contained regional extracts."""

from functools import partial

from pyspark.sql import DataFrame

from transitloom.concurrency import run_concurrently
from transitloom.functions.columns import exprs
from transitloom.model import ROUTE_KEY, STATION_KEY, TRIP_KEY
from transitloom.operators.timetable import clean_stop_times, unusable_stop_times
from transitloom.relational import union_by_name
from transitloom.scratch import store
from transitloom.sources import filesystem

TILE_KEY = ("tile_lat", "tile_lon")

_EXTRACT_COLUMNS = {
    "stations": (*STATION_KEY, "station_name", "latitude", "longitude"),
    "routes": (*ROUTE_KEY, "mode"),
    "trips": (*TRIP_KEY, "route_id", "direction_id"),
    "calls": (*TRIP_KEY, "seq", "station_id", "arrival_s", "departure_s"),
}


def _write_tables(
    tables: dict[str, DataFrame], out_dir: str, partition_by: tuple[str, ...] = ()
) -> dict[str, DataFrame]:
    """Write each table to `<out_dir>/<name>` and read it back."""
    spark = next(iter(tables.values())).sparkSession

    def write_table(name: str) -> None:
        filesystem.write_output(
            tables[name], f"{out_dir}/{name}", partition_by=partition_by
        )

    run_concurrently(spark, (partial(write_table, name) for name in tables))
    return {
        name: spark.read.schema(df.schema).parquet(f"{out_dir}/{name}")
        for name, df in tables.items()
    }


def write_clean_stop_times(stop_times: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Write typed stop times to "clean", and invalid raw rows with their rejection reason to "quarantine"."""
    return _write_tables(
        {
            "clean": clean_stop_times(stop_times),
            "quarantine": unusable_stop_times(stop_times),
        },
        out_dir,
    )


def write_regional_extracts(timetable: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Write "stations", "routes", "trips" and "calls", partitioned by one-degree tile.

    Each tile contains a complete copy of every trip that stops in it, plus all records those trips reference.
    """
    tile_sql = "IF(latitude IS NULL, NULL, struct(int(floor(latitude)) AS tile_lat, int(floor(longitude)) AS tile_lon))"
    trip_tiles_sql = (
        f"collect_set({tile_sql}) OVER (PARTITION BY {', '.join(TRIP_KEY)}) AS tiles"
    )
    tiled_df = (
        timetable.drop("stop_id")
        .selectExpr("*", trip_tiles_sql)
        .selectExpr("* EXCEPT (tiles)", "inline(tiles)")
    )
    # Co-locate each feed's stop times so tasks can deduplicate stations map-side, before the shuffle.
    tiled_df = store(
        tiled_df.hint("rebalance", "dataset_id").sortWithinPartitions(
            *TILE_KEY, *TRIP_KEY, "seq"
        )
    )
    tables = {
        name: tiled_df.selectExpr(*columns, *TILE_KEY)
        for name, columns in _EXTRACT_COLUMNS.items()
    }
    # Rebalancing coalesces each small tile into one file and splits skewed tiles across several.
    rebalanced_tables = {
        name: (df if name == "calls" else df.distinct()).hint("rebalance", *TILE_KEY)
        for name, df in tables.items()
    }
    return _write_tables(rebalanced_tables, out_dir, TILE_KEY)


def extract_sizes(extracts: dict[str, DataFrame]) -> DataFrame:
    """Count the feeds, routes, trips, stations and stop times in each tile's extract."""
    table_names = ("routes", "trips", "stations", "calls")
    df = union_by_name(
        extracts[name].selectExpr(*TILE_KEY, "dataset_id", f"'{name}' AS kind")
        for name in table_names
    )
    count_exprs = (f"count_if(kind = '{name}') AS n_{name}" for name in table_names)
    return df.groupBy(*TILE_KEY).agg(
        *exprs("count(DISTINCT dataset_id) AS n_feeds", *count_exprs)
    )
