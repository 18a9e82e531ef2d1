"""Determine each feed's status: whether it can be processed on a given day and, if not, why.

All feeds share one query plan, so errors cannot be caught per feed. Failure conditions are instead
detected up front from each feed's headers and a few row-level checks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.functions.columns import exprs
from transitloom.functions.parsing import GTFS_DATE
from transitloom.model import MANIFEST_TABLE, WEEKDAYS, Day, Feeds
from transitloom.operators.calendar import active_services, active_trips
from transitloom.operators.frequency import PEAK_HOURS, is_peak_call
from transitloom.operators.validation import (
    has_facts,
    manifest_facts,
    validation_problem_sql,
)
from transitloom.relational import union_by_name

SUCCESS = "success"
NO_STOPS = "no stops"
NO_SERVICES = "no services"
PROCESSING_ERROR = "processing error"

_UNUSABLE_CALENDAR = f"""
    {has_facts("calendar rows", "weekday column")}
        AND NOT {has_facts("calendar.start_date", "calendar.end_date", "calendar.service_id")}
    OR {has_facts("calendar_dates", "exceptions")} AND NOT {has_facts("calendar_dates.date")}
    OR {has_facts("calendar_dates", "exceptions on the day")}
        AND NOT {has_facts("calendar_dates.exception_type", "calendar_dates.service_id")}"""

_UNUSABLE_TIMETABLE = f"""
    NOT {has_facts("trips.service_id", "routes.route_type", "stops.stop_name", "stops.stop_lat", "stops.stop_lon")}
    OR NOT ({has_facts("routes.route_short_name")} OR {has_facts("routes.route_long_name")})
    OR {has_facts("peak event")} AND NOT {has_facts("stop_times.stop_sequence")}"""

_VALID_FEED_RESULT = f"""CASE
    WHEN NOT {has_facts("identified stop")} THEN '{NO_STOPS}'
    WHEN {_UNUSABLE_CALENDAR} THEN '{PROCESSING_ERROR}'
    WHEN NOT {has_facts("active service")} THEN '{NO_SERVICES}'
    WHEN {_UNUSABLE_TIMETABLE} THEN '{PROCESSING_ERROR}'
    ELSE '{SUCCESS}'
END"""


def feed_status(
    feeds: Feeds, day: Day, peak_hours: Sequence[int] = PEAK_HOURS
) -> DataFrame:
    """Return one row per feed in the manifest with its `result`. Feeds are evaluated independently."""
    return feed_status_from_peak_events(
        feeds, day, _peak_events_without_sequence(feeds, day, peak_hours)
    )


def feed_status_from_peak_events(
    feeds: Feeds, day: Day, peak_events: DataFrame
) -> DataFrame:
    """Compute `feed_status` using precomputed rows that identify the feeds with a peak event."""
    day = F.lit(day)
    weekday = F.lit(list(WEEKDAYS))[F.weekday(day)]
    calendar_files = feeds[MANIFEST_TABLE].filter("table_name = 'calendar'")
    fact_sources = {
        "identified stop": feeds["stops"].filter("stop_id IS NOT NULL"),
        "calendar rows": feeds["calendar"],
        "weekday column": calendar_files.filter(
            F.array_contains("column_names", weekday)
        ),
        "exceptions": feeds["calendar_dates"],
        "exceptions on the day": feeds["calendar_dates"].filter(
            F.col("date") == F.date_format(day, GTFS_DATE)
        ),
        "active service": active_services(_filter_readable_files(feeds), day),
        "peak event": peak_events,
    }
    row_facts = [
        df.selectExpr(*feeds.key, f"'{fact}' AS fact")
        for fact, df in fact_sources.items()
    ]
    return (
        union_by_name([manifest_facts(feeds), *row_facts])
        .groupBy(*feeds.key)
        .agg(
            *exprs(
                f"{has_facts('listed')} AS listed",
                f"coalesce({validation_problem_sql()}, {_VALID_FEED_RESULT}) AS result",
            )
        )
        .filter("listed")
        .drop("listed")
    )


def _filter_readable_files(feeds: Feeds) -> Feeds:
    """Exclude rows from files that are missing from the manifest or marked as unreadable."""

    def load_table(table: str) -> DataFrame:
        readable_files = feeds[MANIFEST_TABLE].filter(
            f"table_name = '{table}' AND column_names IS NOT NULL"
        )
        return feeds[table].join(readable_files, [*feeds.key], "left_semi")

    return Feeds(load_table, feeds.key)


def _peak_events_without_sequence(
    feeds: Feeds, day: Day, peak_hours: Sequence[int]
) -> DataFrame:
    """Return peak events for feeds with no `stop_sequence` column, the only feeds whose status depends on them."""
    feed_key = feeds.key
    feeds_without_sequence = feeds[MANIFEST_TABLE].filter(
        "table_name = 'stop_times' AND NOT array_contains(column_names, 'stop_sequence')"
    )
    return (
        feeds["stop_times"]
        .join(feeds_without_sequence, [*feed_key], "left_semi")
        .filter(is_peak_call(peak_hours))
        .join(
            active_trips(feeds, day).join(
                feeds_without_sequence, [*feed_key], "left_semi"
            ),
            [*feed_key, "trip_id"],
        )
        .selectExpr(*feed_key, "route_id", "stop_id")
        .join(feeds["stops"], [*feed_key, "stop_id"], "left_semi")
        .join(feeds["routes"], [*feed_key, "route_id"], "left_semi")
    )
