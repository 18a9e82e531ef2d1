"""Summarize the agencies and service period observed in each valid feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.functions.columns import exprs
from transitloom.functions.parsing import GTFS_DATE
from transitloom.model import Day, Feeds
from transitloom.operators.validation import validate_feeds, with_header


def agency_names(feeds: Feeds) -> DataFrame:
    """Return each feed's distinct agency names as a sorted, comma-separated string."""
    names = F.expr(
        "array_join(sort_array(collect_set(agency_name)), ', ') AS agency_name"
    )
    return feeds["agency"].groupBy(*feeds.key).agg(names)


def service_period(feeds: Feeds) -> DataFrame:
    """Return each feed's minimum and maximum calendar dates as strings, including service removal dates."""
    bounds = feeds["calendar"].selectExpr(
        *feeds.key, "explode(array(start_date, end_date)) AS date"
    )
    return (
        bounds.union(feeds["calendar_dates"].selectExpr(*feeds.key, "date"))
        .groupBy(*feeds.key)
        .agg(*exprs("min(date) AS date_min_observed", "max(date) AS date_max_observed"))
    )


def network_summary(feeds: Feeds, day: Day) -> DataFrame:
    """Return one row per valid feed, keyed by `resources_id`, regardless of its downstream status.

    `agency_name` is null if the feed lacks that column, and empty if the column has no values.
    `hors_periode` is true unless `day` is known to fall within the service period.
    """
    valid_feeds = validate_feeds(feeds).filter("problem IS NULL")
    return (
        with_header(feeds, "agency", valid_feeds)
        .join(agency_names(feeds), [*feeds.key], "left")
        .join(service_period(feeds), [*feeds.key], "left")
        .withColumn("stamp", F.date_format(F.lit(day), GTFS_DATE))
        .selectExpr(
            *feeds.key,
            "IF(array_contains(header, 'agency_name'), coalesce(agency_name, ''), NULL) AS agency_name",
            "date_min_observed",
            "date_max_observed",
            "coalesce(stamp NOT BETWEEN date_min_observed AND date_max_observed, true) AS hors_periode",
        )
        .withColumnRenamed("dataset_id", "resources_id")
    )
