"""Validate that feeds contain the mandatory GTFS files and ID columns.

Rules are evaluated over *facts*: rows of a feed key and a label, such as "stops" for a readable file or
"stops.stop_id" for a column. This lets any number of rules run in a single aggregation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.model import MANIFEST_TABLE, Feeds

FAILED_EXTRACT = "failed extract"
MISSING_PREFIX = "missing "
INVALID_SCHEMA = "invalid schema"

# Mandatory files and their mandatory columns. Missing files are reported in this order.
MANDATORY_COLUMNS = {
    "stops": ("stop_id",),
    "routes": ("route_id",),
    "trips": ("trip_id", "route_id"),
    "stop_times": ("trip_id", "stop_id"),
}


def has_facts(*facts: str) -> str:
    """Return a SQL aggregate expression that checks whether a feed has all the given facts."""
    return "(" + " AND ".join(f"bool_or(fact = '{fact}')" for fact in facts) + ")"


def manifest_facts(feeds: Feeds) -> DataFrame:
    """Derive each feed's facts from the manifest: "listed", "extracted", and its readable tables and their columns."""
    facts_expr = """concat(
        array('listed'),
        IF(table_name IS NULL, array(), array('extracted')),
        IF(column_names IS NULL, array(),
           array_append(transform(column_names, name -> concat(table_name, '.', name)), table_name)))"""
    return feeds[MANIFEST_TABLE].selectExpr(
        *feeds.key, f"explode({facts_expr}) AS fact"
    )


def validation_problem_sql() -> str:
    """Return a SQL aggregate expression over a feed's facts that yields its validation error, or null if valid."""
    missing_tables_sql = ", ".join(
        f"IF({has_facts(table)}, NULL, '{table}')" for table in MANDATORY_COLUMNS
    )
    column_facts = [
        f"{table}.{name}"
        for table, names in MANDATORY_COLUMNS.items()
        for name in names
    ]
    return f"""CASE
        WHEN NOT {has_facts("extracted")} THEN '{FAILED_EXTRACT}'
        WHEN NOT {has_facts(*MANDATORY_COLUMNS)} THEN concat('{MISSING_PREFIX}', concat_ws(',', {missing_tables_sql}))
        WHEN NOT {has_facts(*column_facts)} THEN '{INVALID_SCHEMA}'
    END"""


def validate_feeds(feeds: Feeds) -> DataFrame:
    """Return one row per feed with its validation error in `problem` (null if valid). Reads only the manifest."""
    return (
        manifest_facts(feeds)
        .groupBy(*feeds.key)
        .agg(F.expr(f"{validation_problem_sql()} AS problem"))
    )


def with_header(feeds: Feeds, table: str, df: DataFrame) -> DataFrame:
    """Add a `header` array with the column names of each feed's `table` file, empty if it is missing or unreadable."""
    headers = feeds[MANIFEST_TABLE].filter(
        f"table_name = '{table}' AND column_names IS NOT NULL"
    )
    return df.join(
        headers.selectExpr(*feeds.key, "column_names AS header"), [*feeds.key], "left"
    ).withColumn("header", F.expr("coalesce(header, array())"))
