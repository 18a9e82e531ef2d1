"""Track the latest listing of each resource from a stream of catalog entries."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from transitloom.functions.columns import exprs
from transitloom.operators.catalog import parse_listings
from transitloom.streaming.live_table import LiveTable

_LISTING_ATTRIBUTES = ("title", "resources_title", "resources_url", "resources_updated")


class LatestListings(LiveTable):
    """One row per resource ever listed. Late-arriving entries are included but never overwrite a newer listing."""

    SCHEMA = (
        "resources_id bigint, first_seen date, last_seen date, n_dates bigint, "
        + ", ".join(f"{name} string" for name in _LISTING_ATTRIBUTES)
    )
    KEY = ("resources_id",)

    def start(self, entries: DataFrame) -> StreamingQuery:
        """Start the streaming query over catalog entries."""
        latest_listings = (
            parse_listings(entries, "run_date")
            .filter("resources_id IS NOT NULL")
            .groupBy("resources_id")
            .agg(
                *exprs(
                    "collect_set(run_date) AS dates",
                    f"min(struct(-unix_date(run_date), catalog_pos, resource_pos, {', '.join(_LISTING_ATTRIBUTES)})) AS listing",
                )
            )
            .selectExpr(
                "resources_id",
                "array_min(dates) AS first_seen",
                "array_max(dates) AS last_seen",
                "bigint(size(dates)) AS n_dates",
                *(f"listing.{name}" for name in _LISTING_ATTRIBUTES),
            )
        )
        return self._maintain(latest_listings)
