"""Record a run's control totals and audit completed runs from their output directories."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from transitloom.operators.report import unpivot_metrics
from transitloom.plans.run_folder import RunFolder
from transitloom.plans.unify import read_unified
from transitloom.relational import empty_dataframe, union_by_name
from transitloom.sources import filesystem

_FINISHED_STEP = "finished"


@contextmanager
def accounted_for(run: RunFolder) -> Iterator[None]:
    """Mark the run as started; on successful exit, write its control totals and mark it as finished.

    The wrapped block must write the run's report.
    """
    filesystem.write_text_file(run.spark, _resource_list_marker_path(run), "started")
    yield
    status = run.status.read()
    unified_tables = [df.select("dataset_id") for df in read_unified(run).values()]
    totals = [
        run.catalog.read_or_empty().selectExpr("count(*) AS resources"),
        run.downloads.read_or_empty().selectExpr(
            "count_if(NOT downloaded) AS not_downloaded",
            "count_if(downloaded) AS downloaded",
        ),
        status.selectExpr("count(*) AS feeds"),
        union_by_name(
            [empty_dataframe(run.spark, "dataset_id string"), *unified_tables]
        ).selectExpr("count(*) AS unified_rows"),
        run.station_routes.read_or_empty().selectExpr("count(*) AS compiled_rows"),
        run.report.read().selectExpr(
            "count(agregat_resources_id) AS matched_aggregates"
        ),
    ]
    run.totals.write(unpivot_metrics(totals, status).repartition(1))
    filesystem.write_text_file(
        run.spark, _resource_list_marker_path(run), _FINISHED_STEP
    )


def audit_run(spark: SparkSession, out_dir: str, run_date: date) -> DataFrame:
    """Return one row per failed download, with its `reason`, and one row per control total.

    Reads only the run's files. Raises `FileNotFoundError` if the run doesn't exist or its last attempt didn't finish.
    """
    run = RunFolder(spark, out_dir, run_date)
    if (
        filesystem.read_text_file(spark, _resource_list_marker_path(run))
        != _FINISHED_STEP
    ):
        raise FileNotFoundError(
            f"The run of {run_date} in {out_dir} is missing or unfinished."
        )
    columns = (
        "'failed_download' AS metric",
        "resources_id",
        "slug",
        "error AS reason",
        "1L AS value",
    )
    failures = (
        run.downloads.read_or_empty().filter("NOT downloaded").selectExpr(*columns)
    )
    return union_by_name([failures, run.totals.read()])


def _resource_list_marker_path(run: RunFolder) -> str:
    return f"{run.progress}/resource_list"
