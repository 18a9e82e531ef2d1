"""Record-level change detection between consecutive editions of a feed."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.functions.columns import exprs
from transitloom.model import EDITION_KEY, GTFS_COLUMNS, TABLE_KEYS, Feeds
from transitloom.operators.validation import validate_feeds
from transitloom.relational import union_by_name
from transitloom.scratch import store

_KEY = (
    "dataset_id",
    "run_date",
    "previous_date",
    "table_name",
    "record_id",
    "record_sub_id",
)


class ChangeLog(NamedTuple):
    """A diff between editions: `changes` has one row per differing key, and `records` its distinct current records."""

    changes: DataFrame
    records: DataFrame


def record_changes(editions: Feeds) -> ChangeLog:
    """Diff each valid edition against its feed's previous valid one, so a corrupt download causes no false removals.

    A key is "added", "removed", or "changed" if its set of records differs. For changed keys, `changed_columns` lists
    the columns whose sets of values differ. Values are compared as raw strings; a missing column is treated as null.
    """
    comparison_records = union_by_name(
        _keyed_records(editions, table) for table in TABLE_KEYS
    ).join(_pair_consecutive_editions(editions), [*EDITION_KEY])
    key_window = f"OVER (PARTITION BY {', '.join(_KEY)})"
    diff_records = store(
        comparison_records.withColumn("run_date", F.col("compared"))
        # The aggregation and windows reuse this shuffle. It also co-locates a trip's stop times, improving compression.
        .repartition("dataset_id", "table_name", "record_id")
        .groupBy(*_KEY, "cells")
        .agg(*exprs("bool_or(NOT is_new) AS in_old", "bool_or(is_new) AS in_new"))
        .selectExpr(
            "*",
            f"count_if(in_old) {key_window} AS n_old",
            f"count_if(in_new) {key_window} AS n_new",
            f"bool_or(in_old != in_new) {key_window} AS differs",
            f"row_number() OVER (PARTITION BY {', '.join(_KEY)} ORDER BY record_id) = 1 AS is_first",
        )
        .filter("differs")
    ).withColumn("key", F.struct(*_KEY))
    diff_keys = diff_records.filter("is_first")

    # `cells` omits nulls, so a column contains a null whenever its cell count is below the key's record count.
    null_presence_differs = "(sum(old_cells) < n_old) != (sum(new_cells) < n_new)"
    changed_columns = (
        diff_records.filter("n_old > 0 AND n_new > 0")
        .selectExpr("* EXCEPT (cells)", "inline(cells) AS (name, value)")
        .groupBy("key", "n_old", "n_new", "name", "value")
        .agg(*exprs("count_if(in_old) AS old_cells", "count_if(in_new) AS new_cells"))
        .groupBy("key", "n_old", "n_new", "name")
        .agg(
            F.expr(
                f"bool_or(old_cells = 0 OR new_cells = 0) OR {null_presence_differs} AS differs"
            )
        )
        .filter("differs")
        .groupBy("key")
        .agg(F.expr("sort_array(collect_list(name)) AS names"))
    )
    changed_keys = diff_keys.filter("n_old > 0 AND n_new > 0").join(
        changed_columns, "key", "left"
    )
    return ChangeLog(
        union_by_name(
            [changed_keys, diff_keys.filter("n_old = 0 OR n_new = 0")]
        ).selectExpr(
            "key.*",
            "CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'removed' ELSE 'changed' END AS change",
            "coalesce(names, array()) AS changed_columns",
        ),
        diff_records.filter("in_new").selectExpr(
            "key.*", "map_from_entries(cells) AS record"
        ),
    )


def _keyed_records(editions: Feeds, table: str) -> DataFrame:
    """Return each record's key and its non-null `cells`, sorted by column name."""
    record_id, record_sub_id, *_ = *TABLE_KEYS[table], "NULL"
    map_args = ", ".join(f"'{name}', {name}" for name in GTFS_COLUMNS[table])
    return editions[table].selectExpr(
        *EDITION_KEY,
        f"'{table}' AS table_name",
        f"{record_id} AS record_id",
        f"string({record_sub_id}) AS record_sub_id",
        f"sort_array(filter(map_entries(map({map_args})) || map_entries(extra), cell -> cell.value IS NOT NULL)) AS cells",
    )


def _pair_consecutive_editions(editions: Feeds) -> DataFrame:
    """Assign each valid edition to the new side of its own date's comparison and the old side of the next one."""
    previous_date_expr = "lag(run_date) OVER (PARTITION BY dataset_id ORDER BY run_date) AS previous_date"
    pairs = (
        validate_feeds(editions)
        .filter("problem IS NULL")
        .selectExpr("dataset_id", "run_date AS compared", previous_date_expr)
    )
    return store(
        pairs.selectExpr(
            "*", "stack(2, compared, true, previous_date, false) AS (run_date, is_new)"
        )
    )
