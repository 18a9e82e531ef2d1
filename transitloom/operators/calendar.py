"""Resolve which services and trips are active on each date.

A service runs on a date if a weekly pattern covers it or an exception adds it, unless an exception
removes it. Dates are compared as yyyyMMdd strings, so malformed bounds never raise.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.functions.parsing import GTFS_DATE, real_date
from transitloom.model import WEEKDAYS, Day, Feeds

_SERVICE_DATE_SQL = f"date_format(service_date, '{GTFS_DATE}')"


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    @classmethod
    def starting(cls, start_date: date, n_days: int) -> "Period":
        """Return the period of `n_days` days beginning on `start_date`."""
        return cls(start_date, start_date + timedelta(days=n_days - 1))

    @classmethod
    def timetable_year(cls, day: date) -> "Period":
        """Return the September-to-August year that contains `day`."""
        year = day.year if day.month >= 9 else day.year - 1
        return cls(date(year, 9, 1), date(year + 1, 8, 31))

    @property
    def n_days(self) -> int:
        """The number of days in the period."""
        return (self.last - self.first).days + 1


def active_services(feeds: Feeds, day: Day) -> DataFrame:
    """Return one row per feed and `service_id` active on `day`."""
    patterns = feeds["calendar"].withColumn("service_date", F.lit(day))
    exceptions = feeds["calendar_dates"].withColumn("service_date", F.lit(day))
    return _resolve_active_services(patterns, exceptions, feeds.key).drop(
        "service_date"
    )


def service_days(feeds: Feeds, period: Period) -> DataFrame:
    """Return one row per feed, `service_id` and active `service_date` within `period`."""
    exploded_dates = F.explode(F.sequence(F.lit(period.first), F.lit(period.last)))
    patterns = feeds["calendar"].withColumn("service_date", exploded_dates)
    exceptions = (
        feeds["calendar_dates"]
        .filter(f"date BETWEEN '{period.first:%Y%m%d}' AND '{period.last:%Y%m%d}'")
        .withColumn("service_date", real_date("date"))
    )
    return _resolve_active_services(patterns, exceptions, feeds.key)


def _resolve_active_services(
    patterns: DataFrame, exceptions: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    """Return the active services per `service_date`, applying additions and removals in one aggregation."""
    group_key = [*key, "service_id", "service_date"]
    scheduled = patterns.filter(
        f"array({', '.join(WEEKDAYS)})[weekday(service_date)] = '1' "
        f"AND {_SERVICE_DATE_SQL} BETWEEN start_date AND end_date"
    ).selectExpr(*group_key, "false AS removed")
    overrides = exceptions.filter(
        f"date = {_SERVICE_DATE_SQL} AND exception_type IN ('1', '2')"
    ).selectExpr(*group_key, "exception_type = '2' AS removed")
    return (
        scheduled.union(overrides)
        .filter("service_id IS NOT NULL")
        .groupBy(*group_key)
        .agg(F.expr("bool_or(removed) AS removed"))
        .filter("NOT removed")
        .drop("removed")
    )


def active_trips(feeds: Feeds, day: Day) -> DataFrame:
    """Return the rows of `trips` whose service is active on `day`."""
    return feeds["trips"].join(
        active_services(feeds, day), [*feeds.key, "service_id"], "left_semi"
    )


def active_routes(feeds: Feeds, day: Day) -> DataFrame:
    """Return the rows of `routes` that have an active trip on `day`."""
    return feeds["routes"].join(
        active_trips(feeds, day), [*feeds.key, "route_id"], "left_semi"
    )
