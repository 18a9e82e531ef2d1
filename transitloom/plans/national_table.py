"""Write the national station-route table from the current run or from previously stored tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from transitloom.operators.lines import STATION_ROUTE_COLUMNS, STATION_ROUTE_SCHEMA
from transitloom.operators.national import (
    HAS_LATITUDE,
    deduplicate_station_routes,
    union_station_routes,
)
from transitloom.plans.run_folder import RunFile
from transitloom.relational import empty_dataframe
from transitloom.scratch import materialize


def write_national_table(normalized_df: DataFrame, output: RunFile) -> None:
    """Deduplicate and write the result of `normalize_station_routes` or `union_station_routes`.

    Rows without a latitude are dropped. No new file is created for an empty result.
    """
    geolocated_df = materialize(normalized_df.filter(HAS_LATITUDE))
    if output.exists() or not geolocated_df.isEmpty():
        output.write(deduplicate_station_routes(geolocated_df))


def compile_stored_tables(
    spark: SparkSession, paths: Iterable[str], output_path: str
) -> DataFrame:
    """Merge Parquet station-route tables into one output and read it back.

    The inputs may overlap and may have different columns, column order and types. Missing columns are
    filled with nulls, and columns outside the national table's schema are dropped.
    """

    def read_and_align_schema(path: str) -> DataFrame:
        df = spark.read.parquet(path)
        source_exprs = {
            name: name if name in df.columns else "NULL"
            for name in STATION_ROUTE_COLUMNS
        }
        cast_exprs = (
            f"CAST({source_exprs[name]} AS {dtype}) AS {name}"
            for name, dtype in STATION_ROUTE_COLUMNS.items()
        )
        return df.selectExpr(*cast_exprs)

    output = RunFile(spark, output_path, STATION_ROUTE_SCHEMA)
    write_national_table(
        union_station_routes(
            [
                empty_dataframe(spark, STATION_ROUTE_SCHEMA),
                *map(read_and_align_schema, paths),
            ]
        ),
        output,
    )
    return output.read_or_empty()
