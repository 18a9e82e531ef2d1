"""Combine the station-route rows of all feeds into one national table.

Regional aggregates and community resources republish other feeds' networks under their own IDs, so the
same station and line often appear several times. Three deduplication rules remove these duplicates.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.functions.modes import OTHER_MODE, UNKNOWN_MODE
from transitloom.functions.text import language_tag
from transitloom.relational import first_per_group, union_by_name
from transitloom.scratch import materialize

# Below this fraction of all rows, the unknown mode is too rare to keep as a separate category.
RARE_MODE_SHARE = 0.001
# Duplicates are matched on a 0.001-degree grid (about 100 metres).
GRID_DECIMALS = 3

HAS_LATITUDE = "latitude IS NOT NULL"
STATION_LINE_KEY = ("stop_name_red", "route_short_name", "route_type")
_ROW_KEY = ("dataset_id", "stop_id", "route_id")
_DEDUP_ORDER = "freq_ppm_max DESC, dataset_id, stop_id, route_id, date_extraction DESC"


def grid_cell(coordinate: str, decimals: int = GRID_DECIMALS) -> str:
    """Return SQL for a coordinate's nearest grid index, rounding half to even and normalizing -0 to 0."""
    return f"rint({coordinate} * 1e{decimals}) + 0D"


def _get_dedup_rules(decimals: int) -> dict[str, list[str]]:
    """Return the key expressions for each deduplication rule, in the order the rules are applied."""
    return {
        "same_position": [*STATION_LINE_KEY, "latitude + 0D", "longitude + 0D"],
        "same_ids": ["stop_id", "stop_name_red", "route_id", "agency_id"],
        "same_cell": [
            *STATION_LINE_KEY,
            grid_cell("latitude", decimals),
            grid_cell("longitude", decimals),
        ],
    }


def normalize_station_routes(df: DataFrame) -> DataFrame:
    """Fill null frequencies with 0 and normalize language tags."""
    frequency = F.expr("coalesce(bigint(freq_ppm_max), 0)")
    return df.withColumns(
        {"freq_ppm_max": frequency, "agency_lang": language_tag("agency_lang")}
    )


def union_station_routes(tables: Iterable[DataFrame]) -> DataFrame:
    """Union station-route tables from any source by column name, normalize them and drop exact duplicates."""
    return normalize_station_routes(union_by_name(tables)).distinct()


def national_station_routes(
    station_routes: DataFrame,
    rare_mode_share: float = RARE_MODE_SHARE,
    grid_decimals: int = GRID_DECIMALS,
) -> DataFrame:
    """Build the national table from the output of `station_routes`."""
    return deduplicate_station_routes(
        materialize(normalize_station_routes(station_routes)),
        rare_mode_share,
        grid_decimals,
    )


def deduplicate_station_routes(
    normalized_df: DataFrame,
    rare_mode_share: float = RARE_MODE_SHARE,
    grid_decimals: int = GRID_DECIMALS,
) -> DataFrame:
    """Drop rows with a null latitude and keep the row with the highest peak frequency in each duplicate group.

    The input must have no exact duplicates. It is scanned twice, so it should be materialized.
    """
    df = _prepare_for_dedup(normalized_df, rare_mode_share)
    for dedup_key in _get_dedup_rules(grid_decimals).values():
        df = first_per_group(df, dedup_key, _DEDUP_ORDER)
    return df


def dedup_lineage(
    station_routes: DataFrame,
    rare_mode_share: float = RARE_MODE_SHARE,
    grid_decimals: int = GRID_DECIMALS,
) -> DataFrame:
    """Map each of one day's station-route rows to its deduplication `outcome` and the surviving national row."""
    df = materialize(
        station_routes.drop(
            "stop_name", "route_long_name", "stop_id_red", "route_id_red"
        )
    )
    row_id = f"struct({', '.join(_ROW_KEY)})"
    survivors = _prepare_for_dedup(df, rare_mode_share)
    # Each lineage row holds its original key and the columns of its current surviving row.
    lineage = survivors.selectExpr("*", f"{row_id} AS origin", "'kept' AS outcome")
    for rule, dedup_key in _get_dedup_rules(grid_decimals).items():
        join_key_expr = (
            "struct("
            + ", ".join(
                f"{key_expr} AS part_{i}" for i, key_expr in enumerate(dedup_key)
            )
            + ") AS copies"
        )
        survivors = materialize(first_per_group(survivors, dedup_key, _DEDUP_ORDER))
        lineage = (
            lineage.selectExpr("origin", "outcome", join_key_expr)
            .join(survivors.selectExpr("*", join_key_expr), "copies")
            .withColumn(
                "outcome",
                F.expr(
                    f"IF(outcome = 'kept' AND origin != {row_id}, '{rule}', outcome)"
                ),
            )
        )
    geolocated = lineage.selectExpr(
        "origin.*", "outcome", *(f"{name} AS kept_{name}" for name in _ROW_KEY)
    )
    return union_by_name(
        [
            geolocated,
            df.filter("latitude IS NULL").selectExpr(
                *_ROW_KEY, "'unlocated' AS outcome"
            ),
        ]
    )


def _prepare_for_dedup(df: DataFrame, rare_mode_share: float) -> DataFrame:
    return relabel_rare_mode(df.filter(HAS_LATITUDE), rare_mode_share)


def relabel_rare_mode(
    df: DataFrame, rare_mode_share: float = RARE_MODE_SHARE
) -> DataFrame:
    """Relabel the unknown mode as "autres" if its fraction of rows is strictly below `rare_mode_share`."""
    n_unknown, n_rows = df.selectExpr(
        f"count_if(route_type = '{UNKNOWN_MODE}')", "count(*)"
    ).first()
    if n_unknown == 0 or n_unknown / n_rows >= rare_mode_share:
        return df
    return df.replace(UNKNOWN_MODE, OTHER_MODE, "route_type")
