"""Directory layout of a run, and schemas of the small files exchanged between jobs."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from transitloom.functions.nested import flatten_json, flatten_nested
from transitloom.functions.text import rtrim_space
from transitloom.operators.lines import STATION_ROUTE_SCHEMA
from transitloom.operators.report import REPORT_SCHEMA
from transitloom.relational import empty_dataframe
from transitloom.scratch import materialize
from transitloom.sources import filesystem
from transitloom.sources.archive_folder import ArchiveFolder
from transitloom.sources.csv_files import read_csv, write_csv
from transitloom.sources.fetch import OUTCOME_SCHEMA

STATUS_SCHEMA = "dataset_id string, result string"
SUMMARY_SCHEMA = (
    "resources_id string, agency_name string, date_min_observed string, date_max_observed string, "
    "hors_periode boolean"
)
FLAT_CATALOG_SCHEMA = """
    catalog_pos bigint, resource_pos int, id string, datagouv_id string, title string, slug string,
    page_url string, publisher_name string, resources_id bigint, resources_datagouv_id string,
    resources_title string, resources_type string, resources_updated string, resources_url string,
    resources_original_url string, resources_page_url string, resources_community_resource_publisher string,
    resources_features string, resources_modes string, start_date string, end_date string, stops_count bigint,
    categorie_geo string, covered_area string, is_scolaire boolean, is_saisonnier boolean, is_agregat boolean,
    offer_ids string, offer_names string, legal_owners string, created_at string, updated string,
    resources_extract_date string"""


@dataclass(frozen=True)
class RunFile:
    """A dated output with a fixed schema, stored as CSV or Parquet depending on its file extension."""

    spark: SparkSession
    path: str
    schema: str

    def exists(self) -> bool:
        """Return whether the output exists, even if only partially written."""
        return filesystem.exists(self.spark, self.path)

    def is_complete(self) -> bool:
        """Return whether the output was fully written."""
        return filesystem.is_complete(self.spark, self.path)

    def write(self, df: DataFrame) -> None:
        """Write the DataFrame, even if it is empty."""
        if self.path.endswith(".csv"):
            write_csv(df, self.path)
        else:
            filesystem.write_output(df, self.path)

    def write_unless_empty(self, df: DataFrame) -> None:
        """Write the DataFrame if it has rows. An existing output is always overwritten to avoid stale data."""
        if self.exists() or not df.isEmpty():
            self.write(df)

    def read(self) -> DataFrame:
        """Read the output, raising `FileNotFoundError` if it is missing or partially written."""
        if not self.is_complete():
            raise FileNotFoundError(
                f"{self.path} is missing or incomplete; run the job that writes it first."
            )
        if self.path.endswith(".csv"):
            return read_csv(self.spark, self.path, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def read_or_empty(self) -> DataFrame:
        """Read the output, or return an empty DataFrame if it is missing. A partial write raises, as in `read`."""
        return (
            self.read() if self.exists() else empty_dataframe(self.spark, self.schema)
        )


class RunFolder:
    """Paths and outputs for one run date within an output folder shared by multiple runs."""

    def __init__(self, spark: SparkSession, out_dir: str, run_date: date):
        self.spark = spark
        self.out_dir = str(out_dir)
        self.run_date = run_date
        date_str = f"{run_date:%Y%m%d}"
        self.archives = ArchiveFolder(spark, f"{out_dir}/{run_date}")
        self.inflated = f"{out_dir}/inflated/{run_date}"
        self.parsed = f"{out_dir}/parsed/{run_date}"
        self.progress = f"{out_dir}/progress/{run_date}"
        self.raw_tables = f"{out_dir}/raw_tables/{run_date}"
        self.unified_tables = f"{out_dir}/unified/{run_date}"
        self.downloads = RunFile(
            spark, f"{out_dir}/{date_str}_downloads.csv", OUTCOME_SCHEMA
        )
        self.totals = RunFile(
            spark, f"{out_dir}/{date_str}_totals.csv", "metric string, value bigint"
        )
        self.status = RunFile(
            spark, f"{out_dir}/{date_str}_resultats_extraction.csv", STATUS_SCHEMA
        )
        self.summary = RunFile(
            spark,
            f"{out_dir}/{date_str}_networks_raw.csv",
            f"{SUMMARY_SCHEMA}, dataset_id string",
        )
        self.catalog = RunFile(
            spark, f"{out_dir}/{date_str}_gtfs_datasets_raw.csv", FLAT_CATALOG_SCHEMA
        )
        self.report = RunFile(
            spark, f"{out_dir}/{date_str}_gtfs_resource_list.csv", REPORT_SCHEMA
        )
        self.station_routes = RunFile(
            spark, f"{out_dir}/all_stops_data_{date_str}.parquet", STATION_ROUTE_SCHEMA
        )

    def raw_table(self, table: str) -> str:
        """Return the path of a raw GTFS table, partitioned by feed."""
        return f"{self.raw_tables}/{table}"

    def unified_table(self, table: str) -> str:
        """Return the path of a unified GTFS table, which stores all feeds in the same files."""
        return f"{self.unified_tables}/{table}.parquet"

    def save_summary(self, summary: DataFrame) -> None:
        """Write the result of `network_summary` with strings right-trimmed and the untrimmed ID as `dataset_id`."""
        string_columns = (name for name, dtype in summary.dtypes if dtype == "string")
        summary_with_id = materialize(summary).selectExpr(
            "*", "resources_id AS dataset_id"
        )
        self.summary.write_unless_empty(
            summary_with_id.withColumns(
                {name: rtrim_space(name) for name in string_columns}
            )
        )

    def save_catalog(self, resources: DataFrame) -> None:
        """Flatten and write the result of `catalog_resources`."""
        json_columns = {
            name: flatten_json(name) for name in ("covered_area", "legal_owners")
        }
        self.catalog.write_unless_empty(
            flatten_nested(resources).withColumns(json_columns)
        )
