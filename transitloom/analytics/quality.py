"""Data quality checks on the raw tables, for reporting issues to feed publishers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.functions.columns import exprs
from transitloom.functions.geo import haversine_metres
from transitloom.model import (
    GTFS_COLUMNS,
    MANIFEST_TABLE,
    STOP_KEY,
    TABLE_KEYS,
    TRIP_KEY,
    Feeds,
)
from transitloom.operators.timetable import TRIP_WINDOW_SPEC, add_trip_end_flags
from transitloom.relational import union_by_name

# Each table's primary key, and the primary key that each of its foreign keys references.
_PRIMARY_KEYS = {
    table: key[0] for table, key in TABLE_KEYS.items() if table != "stop_times"
}
_FOREIGN_KEYS = {
    "stops": {"parent_station": "stop_id"},
    "routes": {"agency_id": "agency_id"},
    "trips": {"route_id": "route_id", "service_id": "service_id"},
    "stop_times": {"trip_id": "trip_id", "stop_id": "stop_id"},
}

MAX_SPEED_M_PER_S = 100
# Many feeds round times to whole minutes, so a leg's actual run time may be up to a minute longer.
TIMING_TOLERANCE_S = 60


def orphan_references(feeds: Feeds) -> DataFrame:
    """Count orphaned foreign keys per feed and `relation`, such as "trips.route_id".

    Foreign and primary keys are matched in one aggregation, so each table is read once and never joined.
    """

    def unpivot_keys(table: str) -> DataFrame:
        entries = [
            (kind, name, f"'{table}.{name}'")
            for name, kind in _FOREIGN_KEYS.get(table, {}).items()
        ]
        if table in _PRIMARY_KEYS:
            entries.append((_PRIMARY_KEYS[table], _PRIMARY_KEYS[table], "NULL"))
        stack_args = ", ".join(
            f"'{kind}', {name}, string({relation})" for kind, name, relation in entries
        )
        return feeds[table].selectExpr(
            "dataset_id", f"stack({len(entries)}, {stack_args}) AS (kind, id, relation)"
        )

    relations = [
        f"{table}.{name}" for table, names in _FOREIGN_KEYS.items() for name in names
    ]
    ref_counts = ", ".join(
        f"'{relation}', count_if(relation = '{relation}')" for relation in relations
    )
    return (
        union_by_name(map(unpivot_keys, GTFS_COLUMNS))
        .filter("id != ''")
        .groupBy("dataset_id", "kind", "id")
        .agg(
            *exprs(
                "bool_and(relation IS NOT NULL) AS undefined",
                f"map({ref_counts}) AS uses",
            )
        )
        .selectExpr(
            "dataset_id",
            "IF(undefined, id, NULL) AS orphan",
            "explode(uses) AS (relation, n_uses)",
        )
        .filter("n_uses > 0")
        .groupBy("dataset_id", "relation")
        .agg(
            *exprs(
                "sum(n_uses) AS n_refs",
                "sum(IF(orphan IS NULL, 0, n_uses)) AS n_orphans",
                "count(orphan) AS n_orphan_ids",
                "min(orphan) AS first_orphan",
            )
        )
    )


def conflicting_keys(feeds: Feeds) -> DataFrame:
    """Count null keys, duplicate rows and keys with conflicting rows per feed and table."""

    def select_key_and_content(table: str) -> DataFrame:
        key_cols = TABLE_KEYS[table]
        value_cols = (name for name in GTFS_COLUMNS[table] if name not in key_cols)
        has_key = " AND ".join(f"{name} IS NOT NULL" for name in key_cols)
        return feeds[table].selectExpr(
            "dataset_id",
            f"'{table}' AS table_name",
            f"IF({has_key}, array({', '.join(key_cols)}), NULL) AS key",
            f"IF({has_key}, array({', '.join(value_cols)}), NULL) AS content",
        )

    return (
        union_by_name(map(select_key_and_content, TABLE_KEYS))
        .groupBy("dataset_id", "table_name", "key")
        .agg(*exprs("count(*) AS n_rows", "count(DISTINCT content) AS n_versions"))
        .groupBy("dataset_id", "table_name")
        .agg(
            *exprs(
                "sum(n_rows) AS n_rows",
                "sum(IF(key IS NULL, n_rows, 0)) AS n_null_keys",
                "sum(IF(key IS NULL, 0, n_rows - n_versions)) AS n_repeats",
                "count_if(n_versions > 1) AS n_conflicts",
            )
        )
    )


def column_profile(feeds: Feeds) -> DataFrame:
    """Profile each column per feed and table: completeness, cardinality, length and whether the file declares it."""
    keys = ["dataset_id", "table_name", "column_name"]
    unpivoted = union_by_name(
        feeds[table]
        .unpivot("dataset_id", [*names], "column_name", "value")
        .withColumn("table_name", F.lit(table))
        for table, names in GTFS_COLUMNS.items()
    )
    metrics = {
        "n_rows": "sum(count)",
        "n_null": "sum(IF(value IS NULL, count, 0))",
        "n_empty": "sum(IF(value = '', count, 0))",
        "n_distinct": "count(value)",
        "max_length": "max(length(value))",
    }
    return (
        unpivoted.groupBy(*keys, "value")
        .count()
        .groupBy(*keys)
        .agg(*exprs(*(f"{expr} AS {name}" for name, expr in metrics.items())))
        .join(
            feeds[MANIFEST_TABLE]
            .filter("column_names IS NOT NULL")
            .select(*keys[:2], "column_names"),
            keys[:2],
            "left",
        )
        .selectExpr(
            *keys,
            "array_contains(column_names, column_name) IS TRUE AS declared",
            *metrics,
        )
    )


def trip_faults(calls: DataFrame, stops: DataFrame) -> DataFrame:
    """Count the calls that fail validation per trip and `fault`. Takes `clean_stop_times` and `clean_stops`."""
    prev_timed_call = (
        "last(IF(departure_s IS NULL, NULL, struct(departure_s, latitude, longitude)), true) "
        f"OVER ({TRIP_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    fault_conditions = {
        "single_call": "is_first AND is_last",
        "untimed_end": "(is_first OR is_last) AND arrival_s IS NULL",
        "leaves_early": "departure_s < arrival_s",
        "backwards": "run_s < 0",
        "too_fast": f"run_s >= 0 AND metres > {MAX_SPEED_M_PER_S} * (run_s + {TIMING_TOLERANCE_S})",
    }
    fault_exprs = ", ".join(
        f"IF({condition}, '{fault}', NULL)"
        for fault, condition in fault_conditions.items()
    )
    leg_cols = {
        "run_s": F.expr("arrival_s - previous.departure_s"),
        "metres": haversine_metres(
            "previous.latitude", "previous.longitude", "latitude", "longitude"
        ),
    }
    return (
        add_trip_end_flags(calls.join(stops, [*STOP_KEY], "left"))
        .selectExpr("*", f"{prev_timed_call} AS previous")
        .withColumns(leg_cols)
        .selectExpr(*TRIP_KEY, "seq", f"explode(array({fault_exprs})) AS fault")
        .filter("fault IS NOT NULL")
        .groupBy(*TRIP_KEY, "fault")
        .agg(*exprs("count(*) AS n_calls", "min(seq) AS first_seq"))
    )
