"""Tests for the output files of the daily job and the network report."""

import json
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.support import MONDAY
from tests.support.compare import collect_sorted_tuples
from tests.support.tables import unpack_feeds, write_tables, zip_feed
from tests.support.town import (
    N_RECORDS,
    TOWN_FEED,
    make_catalog_entry,
    download,
    town_feed_without,
)
from transitloom import (
    audit_run,
    build_network_report,
    generate_resource_list,
    run_daily,
)
from transitloom.__main__ import parse_arguments, run_job
from transitloom.operators.catalog import catalog_resources
from transitloom.plans import daily_run
from transitloom.plans.daily_run import count_rows_per_feed
from transitloom.plans.run_folder import STATUS_SCHEMA, SUMMARY_SCHEMA, RunFolder
from transitloom.relational import empty_dataframe
from transitloom.sources.blocks import write_blocks
from transitloom.sources.tables import CATALOG_ENTRIES_SCHEMA, FEED_ARCHIVES_SCHEMA

ARCHIVES = {
    "101": zip_feed(TOWN_FEED),
    "007": zip_feed(town_feed_without("stops.stop_lat")),
    "103": zip_feed(town_feed_without("trips")),
    "104": b"",
}
EXPECTED_RECONCILIATION = [
    ("007", "processing error", N_RECORDS, 0),
    ("101", "success", N_RECORDS, 4),
    ("103", "missing trips", 0, 0),
    ("104", "failed extract", 0, 0),
]


def place(out_dir: Path, archives: dict[str, bytes]) -> None:
    for dataset_id, content in archives.items():
        (out_dir / str(MONDAY) / dataset_id).mkdir(parents=True, exist_ok=True)
        (out_dir / str(MONDAY) / dataset_id / "gtfs.zip").write_bytes(content)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory) -> Path:
    """Return the output directory of a completed `resource-list` run, including its saved input catalog."""
    out_dir = tmp_path_factory.mktemp("finished")
    place(out_dir, ARCHIVES)
    entry = make_catalog_entry(
        0, {"id": 101}, {"id": 7}, {"id": 104}, title='Réseau "Test",\nsuite'
    )
    (out_dir / "catalog.json").write_text(json.dumps([json.loads(entry["doc"])]))
    run_command(spark, "resource-list", out_dir, "--no-fetch")
    return out_dir


def run_command(spark, job: str, out_dir: Path, *options: str) -> None:
    arguments = [
        job,
        str(out_dir),
        "--date",
        str(MONDAY),
        "--catalog",
        str(out_dir / "catalog.json"),
        *options,
    ]
    run_job(spark, parse_arguments(arguments))


def test_row_counts_reconcile_for_every_archive(spark, finished):
    assert (
        collect_sorted_tuples(count_rows_per_feed(RunFolder(spark, finished, MONDAY)))
        == EXPECTED_RECONCILIATION
    )


def test_report_has_one_row_per_catalog_resource(spark, finished):
    report_df = RunFolder(spark, finished, MONDAY).report.read()
    columns = (
        "resource_transport_id",
        "agency_name",
        "start_date",
        "extraction_status",
        "service_dates_valid",
    )
    assert collect_sorted_tuples(report_df, *columns) == [
        (101, "Réseau Test", "01/01/2025", "success", True),
        (104, None, None, "failed extract", None),
        (7, None, None, "not downloaded", None),
    ]
    assert report_df.first().dataset_title == 'Réseau "Test",\nsuite'


def test_rerunning_completed_run_modifies_no_files(spark, finished):
    mtimes_before = get_file_mtimes(finished)
    run_command(spark, "daily", finished)
    assert get_file_mtimes(finished) == mtimes_before


def test_portal_outage_preserves_previous_results(spark, finished):
    previous_report = collect_sorted_tuples(
        RunFolder(spark, finished, MONDAY).report.read()
    )
    assert (
        collect_sorted_tuples(
            generate_resource_list(spark, finished, MONDAY, catalog_entries=None)
        )
        == previous_report
    )
    assert (
        collect_sorted_tuples(count_rows_per_feed(RunFolder(spark, finished, MONDAY)))
        == EXPECTED_RECONCILIATION
    )


def test_query_runs_from_cli(spark, tmp_path):
    tables_dir = write_tables(tmp_path / "tables", unpack_feeds({"1": TOWN_FEED}))
    output_path = str(tmp_path / "services")
    run_job(
        spark,
        parse_arguments(
            [
                "query",
                "active_services",
                output_path,
                "--tables",
                tables_dir,
                "--date",
                "2025-06-01",
            ]
        ),
    )
    assert collect_sorted_tuples(spark.read.parquet(output_path)) == [("1", "OLD")]


def test_restart_recomputes_only_incomplete_outputs(spark, tmp_path, monkeypatch):
    def fail(*_):
        raise RuntimeError("stopped midway")

    place(tmp_path, ARCHIVES)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped midway"
    ):
        patch.setattr(daily_run, "station_routes", fail)
        run_daily(spark, tmp_path, MONDAY)
    # Simulate a partial status file left by an interrupted write.
    status_path = tmp_path / "20261026_resultats_extraction.csv"
    (status_path / "_SUCCESS").unlink()
    (status_path / "part-99999.csv").write_text("dataset_id,result\n101,succ")
    unified_mtimes = get_file_mtimes(tmp_path / "unified")

    assert (
        collect_sorted_tuples(count_rows_per_feed(run_daily(spark, tmp_path, MONDAY)))
        == EXPECTED_RECONCILIATION
    )
    assert get_file_mtimes(tmp_path / "unified") == unified_mtimes

    place(tmp_path, {"101": b"<html>", "007": b"<html>"})
    run = run_daily(spark, tmp_path, MONDAY)
    assert (
        collect_sorted_tuples(count_rows_per_feed(run), "unified_rows", "station_rows")
        == [(0, 0)] * 4
    )
    assert run.summary.read().isEmpty()


def test_empty_input_writes_only_status_file(spark, tmp_path):
    run = run_daily(spark, tmp_path, MONDAY, spark.range(1))
    assert run.status.read().isEmpty()
    assert [path.name for path in tmp_path.glob("*.*")] == [
        "20261026_resultats_extraction.csv"
    ]
    with pytest.raises(FileNotFoundError, match="networks_raw"):
        build_network_report(spark, tmp_path, MONDAY)
    assert build_network_report(spark, tmp_path, MONDAY, needs_summary=False).isEmpty()


def test_processes_only_fetched_archives_and_fresh_ignores_cached_downloads(
    spark, tmp_path
):
    place(
        tmp_path, {"1": b"left by an earlier attempt", "unlisted": zip_feed(TOWN_FEED)}
    )
    entry = make_catalog_entry(
        0, {"id": 1, "url": "https://a.example"}, {"id": 2, "url": "https://b.example"}
    )
    entries_df = spark.createDataFrame([entry], CATALOG_ENTRIES_SCHEMA)
    mirror_df = spark.createDataFrame(
        [download("x", ARCHIVES["103"], url="https://a.example")], FEED_ARCHIVES_SCHEMA
    )
    for fresh, expected_status in ((False, "failed extract"), (True, "missing trips")):
        report_df = generate_resource_list(
            spark, tmp_path, MONDAY, entries_df, mirror_df, fresh=fresh
        )
        assert collect_sorted_tuples(
            report_df, "resource_transport_id", "extraction_status"
        ) == [(1, expected_status), (2, "not downloaded")]
        assert collect_sorted_tuples(
            RunFolder(spark, tmp_path, MONDAY).status.read()
        ) == [("1", expected_status)]

    audit_df = audit_run(spark, tmp_path, MONDAY)
    assert collect_sorted_tuples(
        audit_df.filter("reason != ''"), "metric", "resources_id"
    ) == [("failed_download", 2)]
    assert dict(
        collect_sorted_tuples(audit_df.filter("reason IS NULL"), "metric", "value")
    ) == {
        "resources": 2,
        "downloaded": 1,
        "not_downloaded": 1,
        "feeds": 1,
        "status:missing trips": 1,
        "unified_rows": 0,
        "compiled_rows": 0,
        "matched_aggregates": 0,
    }
    with pytest.raises(PySparkException):
        generate_resource_list(
            spark, tmp_path, MONDAY, entries_df, mirror_df.drop("content")
        )
    with pytest.raises(FileNotFoundError, match="unfinished"):
        audit_run(spark, tmp_path, MONDAY)


def test_audit_totals_match_output_counts(spark, finished):
    totals = dict(
        collect_sorted_tuples(audit_run(spark, finished, MONDAY), "metric", "value")
    )
    assert (totals["feeds"], totals["unified_rows"], totals["compiled_rows"]) == (
        4,
        2 * N_RECORDS,
        4,
    )


def test_report_ignores_padded_feed_id_and_rejects_partially_written_catalog(
    spark, tmp_path
):
    run = RunFolder(spark, tmp_path, MONDAY)
    run.status.write(
        spark.createDataFrame([("12", "success"), ("12 ", "no stops")], STATUS_SCHEMA)
    )
    run.save_summary(
        spark.createDataFrame(
            [(feed_id, f"[{feed_id}]", None, None, True) for feed_id in ("12", "12 ")],
            SUMMARY_SCHEMA,
        )
    )
    run.save_catalog(
        catalog_resources(
            spark.createDataFrame(
                [make_catalog_entry(0, {"id": 12})], CATALOG_ENTRIES_SCHEMA
            )
        )
    )
    assert collect_sorted_tuples(
        build_network_report(spark, tmp_path, MONDAY),
        "agency_name",
        "extraction_status",
    ) == [("[12]", "success")]
    Path(run.catalog.path, "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError, match="gtfs_datasets_raw"):
        build_network_report(spark, tmp_path, MONDAY)


def test_report_requires_status_and_summary_but_not_catalog(spark, tmp_path):
    run = RunFolder(spark, tmp_path, MONDAY)
    with pytest.raises(FileNotFoundError, match="resultats_extraction"):
        build_network_report(spark, tmp_path, MONDAY)
    run.status.write(
        spark.createDataFrame([("5", "success"), ("manual", "no stops")], STATUS_SCHEMA)
    )
    with pytest.raises(FileNotFoundError, match="networks_raw"):
        build_network_report(spark, tmp_path, MONDAY)
    summaries = [
        ("5", "Bus", "20260230", " 20261231", False),
        ("manual", "", None, None, True),
    ]
    run.save_summary(spark.createDataFrame(summaries, SUMMARY_SCHEMA))
    report_df = build_network_report(spark, tmp_path, MONDAY)
    assert collect_sorted_tuples(
        report_df,
        "resource_transport_id",
        "agency_name",
        "start_date",
        "end_date",
        "extraction_status",
    ) == [
        (5, "Bus", None, "31/12/2026", "success"),
        (None, "", None, None, "no stops"),
    ]


def test_small_feed_blocks_are_written_to_one_file_with_small_row_groups(
    spark, tmp_path
):
    blocks_df = spark.range(3_000).selectExpr(
        "string(id) AS dataset_id", "'stops' AS table_name", "array('x') AS records"
    )
    write_blocks(blocks_df, str(tmp_path))
    (metadata,) = map(pq.read_metadata, tmp_path.glob("part=stops/part-*"))
    assert metadata.num_rows == 3_000
    assert (
        max(metadata.row_group(i).num_rows for i in range(metadata.num_row_groups))
        == 256
    )


def test_restart_reparses_only_incomplete_tables(spark, tmp_path):
    place(tmp_path, ARCHIVES)
    parsed_dir = Path(run_daily(spark, tmp_path, MONDAY, outputs=["summary"]).parsed)
    stop_times_mtimes = get_file_mtimes(parsed_dir / "stop_times")
    # Simulate a partial table left by an interrupted write.
    (parsed_dir / "stops" / "_SUCCESS").unlink()
    (parsed_dir / "stops" / "part-99999.parquet").write_bytes(b"PAR1")

    run = run_daily(spark, tmp_path, MONDAY, outputs=["status"])
    assert collect_sorted_tuples(run.status.read()) == [
        row[:2] for row in EXPECTED_RECONCILIATION
    ]
    assert (
        stop_times_mtimes
        and get_file_mtimes(parsed_dir / "stop_times") == stop_times_mtimes
    )


def test_audited_run_parses_catalog_once(spark, tmp_path, monkeypatch):
    parse_spy = Mock(wraps=catalog_resources)
    monkeypatch.setattr(daily_run, "catalog_resources", parse_spy)
    entries_df = spark.createDataFrame(
        [make_catalog_entry(0, {"id": 1, "url": "https://a.example"})],
        CATALOG_ENTRIES_SCHEMA,
    )
    generate_resource_list(
        spark,
        tmp_path,
        MONDAY,
        entries_df,
        empty_dataframe(spark, FEED_ARCHIVES_SCHEMA),
    )
    totals = dict(
        collect_sorted_tuples(audit_run(spark, tmp_path, MONDAY), "metric", "value")
    )
    assert (totals["resources"], totals["not_downloaded"]) == (1, 1)
    assert parse_spy.call_count == 1
