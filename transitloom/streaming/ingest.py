"""Ingest zipped feeds from a stream of downloads."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from transitloom.plans.feed_store import FeedStore
from transitloom.streaming.files import start_stream


def start_feed_ingest(
    downloads: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Merge a stream of downloads into the `FeedStore` in `folder` with exactly-once semantics.

    The store's ingestion receipts detect both duplicate downloads and replayed micro-batches, so the query
    itself is stateless.
    """

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        FeedStore(batch_df.sparkSession, folder).merge(batch_df)

    return start_stream(downloads, merge_batch, folder, trigger_interval)
