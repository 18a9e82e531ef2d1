"""GTFS tables that are updated incrementally across runs as new downloads arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitloom.concurrency import run_concurrently
from transitloom.model import EDITION_KEY, GTFS_COLUMNS
from transitloom.operators.identifiers import prefix_ids
from transitloom.operators.validation import validate_feeds
from transitloom.relational import first_per_group, union_by_name
from transitloom.scratch import store
from transitloom.sources.archives import Archives, load_feeds
from transitloom.sources.batch_table import BatchTable


class FeedStore:
    """Store of all valid downloads' rows, with globally unique IDs, and a commit log of processed downloads.

    Each batch writes its seven tables first and the commit log (`receipts`) last. Only committed rows are visible,
    so a feed is updated atomically across tables even if the job is interrupted. Supports one writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        key_schema = "dataset_id string, run_date date"
        self._receipts = BatchTable(
            spark, f"{folder}/receipts", f"{key_schema}, problem string"
        )
        self._tables = {}
        for table, columns in GTFS_COLUMNS.items():
            schema = ", ".join(
                [
                    key_schema,
                    *(f"{name} string" for name in columns),
                    "extra map<string,string>",
                ]
            )
            self._tables[table] = BatchTable(spark, f"{folder}/{table}", schema)

    def merge(self, downloads: DataFrame) -> None:
        """Validate and ingest downloads that are not yet in the commit log. Idempotent and order-independent."""
        new_downloads = downloads.join(self.receipts(), [*EDITION_KEY], "left_anti")
        if new_downloads.isEmpty():
            return
        batch_id = max(self._receipts.batches(), default=-1) + 1
        feeds = load_feeds(Archives.from_table(new_downloads), key=EDITION_KEY)
        validation_results = store(validate_feeds(feeds))
        rejected = validation_results.filter("problem IS NOT NULL")

        def write_table(table: str) -> None:
            self._tables[table].write(
                prefix_ids(
                    feeds[table].join(rejected, [*EDITION_KEY], "left_anti"), table
                ),
                batch_id,
            )

        run_concurrently(
            downloads.sparkSession,
            (partial(write_table, table) for table in self._tables),
        )
        self._receipts.write(validation_results, batch_id)

    def receipts(self) -> DataFrame:
        """Return one row per processed download. `problem` is the rejection reason, or null if valid."""
        return self._receipts.read().drop("batch")

    def landed(self, table: str) -> DataFrame:
        """Return a table's rows from all valid downloads."""
        return self._rows_of(self._receipts.read(), table)

    def current(self, table: str) -> DataFrame:
        """Return a table's rows from each feed's latest valid download, which is treated as a full snapshot."""
        valid_commits = self._receipts.read().filter("problem IS NULL")
        return self._rows_of(
            first_per_group(valid_commits, ["dataset_id"], "run_date DESC"), table
        )

    def row_counts(self, *tables: str) -> DataFrame:
        """Return the commit log with each download's row count in the given tables, as `n_<table>` columns."""
        counts = (
            union_by_name(
                self.landed(table).selectExpr(*EDITION_KEY, f"'{table}' AS table_name")
                for table in tables
            )
            .groupBy(*EDITION_KEY)
            .agg(
                *(
                    F.expr(f"count_if(table_name = '{table}') AS n_{table}")
                    for table in tables
                )
            )
        )
        return self.receipts().join(counts, [*EDITION_KEY], "left").fillna(0)

    def _rows_of(self, commits: DataFrame, table: str) -> DataFrame:
        committed_df = (
            self._tables[table]
            .read()
            .join(commits, [*EDITION_KEY, "batch"], "left_semi")
        )
        return committed_df.drop("batch").withColumn(
            "date_extraction", F.expr("string(run_date)")
        )
