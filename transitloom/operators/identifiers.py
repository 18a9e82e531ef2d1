"""Make ids unique across feeds, so that their tables can be unioned and joined."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The id columns of each table. Primary and foreign keys get the same prefix.
ID_COLUMNS = {
    "stops": ("stop_id", "parent_station"),
    "routes": ("route_id", "agency_id"),
    "trips": ("trip_id", "route_id", "service_id"),
    "stop_times": ("trip_id", "stop_id"),
    "agency": ("agency_id",),
    "calendar": ("service_id",),
    "calendar_dates": ("service_id",),
}


def global_id(col_name: str) -> Column:
    """Return `<dataset_id>_<id>`, preserving nulls and an empty `parent_station` (meaning "no parent")."""
    prefixed_sql = f"concat(dataset_id, '_', {col_name})"
    return F.expr(
        f"IF({col_name} = '', '', {prefixed_sql})"
        if col_name == "parent_station"
        else prefixed_sql
    )


def prefix_ids(df: DataFrame, table: str) -> DataFrame:
    """Replace every id column of a GTFS table with its global id."""
    return df.withColumns({name: global_id(name) for name in ID_COLUMNS[table]})
