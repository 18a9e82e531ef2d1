"""Helpers for comparing results regardless of row order and running the reference SQL queries."""

import json
from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime

import duckdb
from pyspark.sql import DataFrame

from tests.support import MONDAY
from tests.support.tables import SCHEMAS
from transitloom.queries.definitions import sql_definition

_JSON_COLUMNS = ("covered_area", "legal_owners")


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only the given columns."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=str
    )


def _normalize_value(column: str, value):
    if column in _JSON_COLUMNS and value is not None:
        return json.dumps(json.loads(f"[{value}]"))
    if isinstance(value, float):
        return float(f"{value:.7g}")
    if isinstance(value, datetime):
        return value.timestamp()
    return tuple(value) if isinstance(value, list) else value


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that rows match, including duplicate counts and column order but ignoring row order."""
    actual_counts, expected_counts = (
        Counter(
            tuple((name, _normalize_value(name, value)) for name, value in row.items())
            for row in rows
        )
        for rows in (actual, expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:2]}\n{len(missing)} missing: {missing[:2]}"


def run_reference_query(
    query_name: str, data_dir: str, run_date: date = MONDAY
) -> list[dict]:
    """Run a query's SQL definition in DuckDB against the tables in `data_dir`. `run_date` must be a Monday."""
    statement = sql_definition(query_name).replace(str(MONDAY), str(run_date))
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        result = conn.sql(statement.replace(f"{MONDAY:%Y%m%d}", f"{run_date:%Y%m%d}"))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
