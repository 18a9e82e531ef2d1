"""Monitor downloads while a run is in progress."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from transitloom.functions.columns import exprs
from transitloom.model import EDITION_KEY
from transitloom.operators.catalog import parse_listings
from transitloom.relational import union_by_name
from transitloom.streaming.live_table import LiveTable


class DownloadWindows(LiveTable):
    """Download count, total bytes and non-zip response count per sliding window over `fetched_at`."""

    SCHEMA = (
        "window_start timestamp, n_downloads bigint, n_bytes bigint, n_not_zip bigint"
    )
    KEY = ("window_start",)

    def start(
        self,
        downloads: DataFrame,
        window_duration: str = "1 hour",
        slide_duration: str = "15 minutes",
    ) -> StreamingQuery:
        """Start the streaming query over downloads. `content` is reduced to metrics and dropped before any shuffle."""
        window_totals = (
            downloads.selectExpr(
                *EDITION_KEY,
                "fetched_at",
                "length(content) AS size",
                "substring(content, 1, 2) = binary('PK') AS is_zip",
            )
            .dropDuplicates([*EDITION_KEY])
            .groupBy(F.window("fetched_at", window_duration, slide_duration))
            .agg(
                *exprs(
                    "count(*) AS n_downloads",
                    "sum(size) AS n_bytes",
                    "count_if(NOT is_zip) AS n_not_zip",
                )
            )
            .selectExpr(
                "window.start AS window_start", "n_downloads", "n_bytes", "n_not_zip"
            )
        )
        return self._maintain(window_totals)


class OverdueDownloads(LiveTable):
    """Each listed resource with its download time, flagged as overdue if the download is late or missing."""

    SCHEMA = "run_date date, resources_id bigint, listed_at timestamp, downloaded_at timestamp, overdue boolean"
    KEY = ("run_date", "resources_id")

    def start(
        self, entries: DataFrame, downloads: DataFrame, max_delay_hours: int = 4
    ) -> StreamingQuery:
        """Start the streaming query over catalog entries and downloads.

        A stream-stream outer join would need a watermark and couldn't update emitted rows, so this aggregates
        the union of the streams: either side may arrive first, and a late download updates the stored row.
        """
        listings = parse_listings(entries, "run_date", "fetched_at").filter(
            "resources_id IS NOT NULL"
        )
        streams = [
            listings.selectExpr(
                "string(resources_id) AS dataset_id",
                "run_date",
                "fetched_at AS listed_at",
            ),
            downloads.selectExpr(*EDITION_KEY, "fetched_at AS downloaded_at"),
        ]
        is_on_time = f"unix_micros(downloaded_at) - unix_micros(listed_at) <= {max_delay_hours * 3600 * 10**6}"
        download_status = (
            union_by_name(streams)
            .groupBy(*EDITION_KEY)
            .agg(
                *exprs(
                    "min(listed_at) AS listed_at", "min(downloaded_at) AS downloaded_at"
                )
            )
            .filter("listed_at IS NOT NULL")
            .selectExpr(
                "run_date",
                "bigint(dataset_id) AS resources_id",
                "listed_at",
                "downloaded_at",
                f"({is_on_time}) IS NOT TRUE AS overdue",
            )
        )
        return self._maintain(download_status)
