"""Build the network report, which compares each resource's catalog metadata with its feed's contents."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.functions.parsing import ISO_DATE, real_date
from transitloom.model import LISTING_KEY
from transitloom.operators.catalog import match_aggregates
from transitloom.relational import union_by_name

NOT_DOWNLOADED = "not downloaded"
REPORT_DATE_FORMAT = "dd/MM/yyyy"

# Report columns in output order, as (name, data type, source expression).
_REPORT_COLUMNS = (
    ("dataset_id", "string", "datagouv_id"),
    ("resource_transport_id", "bigint", "resources_id"),
    ("resource_datagouv_id", "string", "resources_datagouv_id"),
    ("dataset_title", "string", "title"),
    ("resource_title", "string", "resources_title"),
    ("page_url", "string", "page_url"),
    ("resource_url", "string", "resources_url"),
    ("resource_original_url", "string", "resources_original_url"),
    ("resource_page_url", "string", "resources_page_url"),
    ("publisher_name", "string", "publisher_name"),
    (
        "resource_community_resource_publisher",
        "string",
        "resources_community_resource_publisher",
    ),
    ("resource_features", "string", "resources_features"),
    ("resource_modes", "string", "resources_modes"),
    ("stops_count", "bigint", "stops_count"),
    ("categorie_geo", "string", "categorie_geo"),
    ("covered_area", "string", "covered_area"),
    ("is_scolaire", "boolean", "is_scolaire"),
    ("is_saisonnier", "boolean", "is_saisonnier"),
    ("is_agregat", "boolean", "is_agregat"),
    ("offer_ids", "string", "offer_ids"),
    ("offer_names", "string", "offer_names"),
    ("legal_owners", "string", "legal_owners"),
    ("created_at", "string", "created_at"),
    ("updated", "string", "updated"),
    ("resource_extract_date", "string", "resources_extract_date"),
    ("agency_name", "string", "agency_name"),
    ("start_date", "string", f"date_format(first_observed, '{REPORT_DATE_FORMAT}')"),
    ("end_date", "string", f"date_format(last_observed, '{REPORT_DATE_FORMAT}')"),
    ("agregat_resources_id", "bigint", "agregat_resources_id"),
    ("extraction_status", "string", f"coalesce(result, '{NOT_DOWNLOADED}')"),
    ("service_dates_valid", "boolean", "NOT hors_periode"),
)
REPORT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype, _ in _REPORT_COLUMNS)


def _prepare_observed_summary(summary: DataFrame) -> DataFrame:
    observed_dates = {
        "first_observed": real_date("date_min_observed"),
        "last_observed": real_date("date_max_observed"),
    }
    return summary.withColumnRenamed("resources_id", "feed").withColumns(observed_dates)


def network_report(
    flat_catalog: DataFrame, summary: DataFrame, status: DataFrame
) -> DataFrame:
    """Return one row per listing with its observed agencies and dates, matching aggregate feed and status.

    Feeds missing from the catalog are excluded. If the catalog is empty, every summary row is reported
    instead, so a run without a catalog still reports the feeds it processed.
    """
    if flat_catalog.isEmpty():
        feed_ids = summary.selectExpr(
            "resources_id AS feed", "try_cast(resources_id AS bigint) AS resources_id"
        )
        listings = union_by_name([flat_catalog.limit(0), feed_ids]).selectExpr(
            "*", "bigint(NULL) AS agregat_resources_id"
        )
    else:
        offer_ids = F.expr("split(nullif(offer_ids, ''), ',')")
        matches = match_aggregates(
            flat_catalog.withColumn("offer_ids", offer_ids)
        ).drop("resources_id")
        listings = flat_catalog.join(matches, [*LISTING_KEY]).selectExpr(
            "*", "string(resources_id) AS feed"
        )
    return (
        listings.join(_prepare_observed_summary(summary), "feed", "left")
        .join(status.selectExpr("dataset_id AS feed", "result"), "feed", "left")
        .selectExpr(
            *(f"{source_expr} AS {name}" for name, _, source_expr in _REPORT_COLUMNS)
        )
    )


def declared_vs_observed(
    resources: DataFrame, summary: DataFrame, stops: DataFrame
) -> DataFrame:
    """Flag stale metadata by comparing each summarized listing's declared dates and stop count with its feed."""
    stop_counts = stops.groupBy(F.expr("dataset_id AS feed")).agg(
        F.expr("count(DISTINCT stop_id) AS n_stops")
    )
    declared_dates = {
        "first_declared": real_date("start_date", ISO_DATE),
        "last_declared": real_date("end_date", ISO_DATE),
    }
    return (
        resources.withColumns(declared_dates)
        .join(_prepare_observed_summary(summary), F.expr("feed = string(resources_id)"))
        .join(stop_counts, "feed", "left")
        .selectExpr(
            *LISTING_KEY,
            "resources_id",
            "stops_count AS declared_stops",
            "coalesce(n_stops, 0) AS observed_stops",
            "datediff(first_observed, first_declared) AS start_gap_days",
            "datediff(last_observed, last_declared) AS end_gap_days",
        )
        .selectExpr(
            "*",
            "(start_gap_days != 0 OR end_gap_days != 0 OR declared_stops != observed_stops) IS TRUE AS stale",
        )
    )


def run_metrics(
    status: DataFrame,
    station_routes: DataFrame,
    national: DataFrame,
    resources: DataFrame,
) -> DataFrame:
    """Return a run's control totals as (`metric`, `value`) rows."""
    listings = match_aggregates(resources).join(
        status, F.expr("dataset_id = string(resources_id)"), "left"
    )
    totals = [
        status.selectExpr("count(*) AS feeds"),
        station_routes.selectExpr("count(*) AS station_rows"),
        national.selectExpr("count(*) AS compiled_rows"),
        listings.selectExpr(
            "count(*) AS resources",
            "count_if(result IS NULL) AS not_downloaded",
            "count(agregat_resources_id) AS matched_aggregates",
        ),
    ]
    return unpivot_metrics(totals, status)


def unpivot_metrics(totals: Iterable[DataFrame], status: DataFrame) -> DataFrame:
    """Unpivot the single-row `totals` into (`metric`, `value`) rows and append the feed count per status."""
    status_counts = status.groupBy(F.expr("concat('status:', result) AS metric")).agg(
        F.expr("count(*) AS value")
    )
    return union_by_name(
        [
            *(df.unpivot([], df.columns, "metric", "value") for df in totals),
            status_counts,
        ]
    )
