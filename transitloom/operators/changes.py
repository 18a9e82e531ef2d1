"""Change detection between runs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.functions.columns import exprs
from transitloom.model import EDITION_KEY
from transitloom.operators.status import SUCCESS

_COMPARED_COLUMNS = ("stop_name", "route_type", "freq_ppm_max")


def changed_archives(archives: DataFrame, members: DataFrame) -> DataFrame:
    """Compare each download with its feed's previous one, so that unchanged feeds can be skipped.

    `members` is the result of `archive_members`. Only digests are shuffled, never archive bytes.
    """
    archive_digests = archives.selectExpr(
        *EDITION_KEY, "sha2(content, 256) AS digest"
    ).distinct()
    file_digests = members.groupBy(*EDITION_KEY).agg(
        F.expr(
            "sort_array(collect_set(IF(extracted, struct(file_name, sha256), NULL))) AS files"
        )
    )
    previous_sql = "lag(struct(run_date, digest, files)) OVER (PARTITION BY dataset_id ORDER BY run_date)"
    change_type_sql = """CASE
        WHEN previous IS NULL THEN 'new'
        WHEN digest = previous.digest THEN 'same'
        WHEN size(files) = 0 THEN 'unreadable'
        WHEN files = previous.files THEN 'repacked'
        ELSE 'changed'
    END"""
    changed_files_sql = "array_union(array_except(files, previous.files).file_name, array_except(previous.files, files).file_name)"
    return (
        archive_digests.join(file_digests, [*EDITION_KEY])
        .selectExpr("*", f"{previous_sql} AS previous")
        .selectExpr("*", f"{change_type_sql} AS change")
        .selectExpr(
            *EDITION_KEY,
            "previous.run_date AS previous_date",
            "change",
            f"IF(change = 'changed', sort_array({changed_files_sql}), array()) AS changed_files",
        )
    )


def station_route_changes(
    station_routes: DataFrame, status: DataFrame, old_date: date, new_date: date
) -> DataFrame:
    """Return the routes added, removed or changed at each station between two runs.

    Both inputs must cover both dates. Feeds that failed or were missing on either date are excluded,
    so that their routes aren't falsely reported as removed.
    """
    comparable_feeds = (
        status.filter(f"result = '{SUCCESS}'")
        .groupBy("dataset_id")
        .agg(
            F.expr(
                f"bool_or(run_date = DATE '{old_date}') AND bool_or(run_date = DATE '{new_date}') AS in_both"
            )
        )
        .filter("in_both")
    )
    values_sql = f"struct({', '.join(_COMPARED_COLUMNS)})"
    runs = {"old": old_date, "new": new_date}
    return (
        station_routes.groupBy("dataset_id", "stop_id", "route_id")
        .agg(
            *exprs(
                *(
                    f"max(IF(date_extraction = '{day}', {values_sql}, NULL)) AS {run}"
                    for run, day in runs.items()
                )
            )
        )
        .filter("NOT old <=> new")
        .join(comparable_feeds, "dataset_id")
        .selectExpr(
            "dataset_id",
            "stop_id",
            "route_id",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
            *(
                f"{run}.{name} AS {run}_{name}"
                for name in _COMPARED_COLUMNS
                for run in runs
            ),
        )
    )
