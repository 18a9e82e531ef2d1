"""SCD Type 2 history of catalog resources, updated incrementally from snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitloom.model import LISTING_KEY
from transitloom.relational import first_per_group
from transitloom.sources.batch_table import BatchTable

# A change in any of these columns creates a new version.
TRACKED_COLUMNS = {
    "resources_title": "string",
    "resources_url": "string",
    "resources_updated": "string",
    "end_date": "string",
    "stops_count": "bigint",
}
_SCHEMA = (
    "resources_id bigint, version int, valid_from date, valid_to date, "
    + ", ".join(f"{name} {dtype}" for name, dtype in TRACKED_COLUMNS.items())
)


class CatalogHistory:
    """SCD Type 2 table with one row per resource and version, valid over [`valid_from`, `valid_to`)."""

    def __init__(self, spark: SparkSession, folder: str):
        self._versions = BatchTable(spark, folder, _SCHEMA)

    def read(self) -> DataFrame:
        """Return all versions. `valid_to` is null for current versions."""
        return first_per_group(
            self._versions.read(), ["resources_id", "version"], "batch DESC"
        ).drop("batch")

    def merge(self, resources: DataFrame, snapshot_date: date) -> None:
        """Merge a snapshot, closing changed or deleted versions and inserting new ones.

        Only the affected rows are written. Merging the same snapshot again is a no-op. An unmerged snapshot
        older than the latest one raises `ValueError`, since later versions would have to be renumbered.
        """
        batch_id = int(f"{snapshot_date:%Y%m%d}")
        merged_ids = self._versions.batches()
        if batch_id in merged_ids:
            return
        if merged_ids and batch_id < merged_ids[-1]:
            raise ValueError(
                f"The snapshot of {snapshot_date} is older than the latest one merged, {merged_ids[-1]}."
            )

        struct_sql = f"struct({', '.join(TRACKED_COLUMNS)})"
        incoming = first_per_group(
            resources.filter("resources_id IS NOT NULL"),
            ["resources_id"],
            ", ".join(LISTING_KEY),
        )
        latest = first_per_group(
            self._versions.read(), ["resources_id"], "version DESC, batch DESC"
        )
        version_rows_sql = f"""inline(array(
            struct(version, valid_from, DATE '{snapshot_date}' AS valid_to, stored AS tracked),
            struct(coalesce(version, 0) + 1 AS version, DATE '{snapshot_date}' AS valid_from,
                   date(NULL) AS valid_to, listed AS tracked)))"""
        changes = (
            latest.selectExpr(
                "resources_id",
                "version",
                "valid_from",
                f"IF(valid_to IS NULL, {struct_sql}, NULL) AS stored",
            )
            .join(
                incoming.selectExpr("resources_id", f"{struct_sql} AS listed"),
                "resources_id",
                "full",
            )
            .filter("NOT stored <=> listed")
            .select("resources_id", F.expr(version_rows_sql))
            .filter("tracked IS NOT NULL")
            .selectExpr(
                "resources_id", "version", "valid_from", "valid_to", "tracked.*"
            )
        )
        self._versions.write(changes, batch_id)
