"""Tests for query plan and scratch storage properties required to run the jobs on a cluster."""

import re
from types import SimpleNamespace

import pytest

from tests.support import MONDAY
from tests.support.compare import collect_sorted_tuples
from tests.support.town import TOWN_FEED
from transitloom.operators.lines import station_routes
from transitloom.queries import archives, catalog, lines
from transitloom.scratch import scratch_folder, store, stored_result
from transitloom.sources.filesystem import exists, write_output

# Simulate a large cluster: disable automatic broadcast joins and make AQE split skewed partitions.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def at_scale(spark):
    for key, value in LARGE_SCALE_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_SCALE_CONF:
        spark.conf.unset(key)


@pytest.fixture
def plans_of(spark, awkward_dir, monkeypatch, capsys):
    """Return a function that runs a query and returns its result with the checkpoint and final query plans."""
    dataframe_class = type(spark.range(1))
    original_checkpoint = dataframe_class.checkpoint

    def explain_and_checkpoint(df):
        df.explain("formatted")
        return original_checkpoint(df)

    def run_query(query):
        result_df = query(spark, awkward_dir)
        result_df.explain("formatted")
        return result_df, capsys.readouterr().out

    monkeypatch.setattr(dataframe_class, "checkpoint", explain_and_checkpoint)
    return run_query


def test_station_routes_scans_stop_times_once_without_python_udfs(plans_of):
    _, plans = plans_of(lines.station_routes)
    (read_schema,) = re.findall(
        r"gtfs_stop_times.parquet\]\n.*\nReadSchema: (.*)", plans
    )
    assert "departure_time" not in read_schema
    assert not re.search("Python|Arrow|SinglePartition", plans)


def test_run_date_filter_is_pushed_down_to_calendar_scans(plans_of):
    _, plans = plans_of(lines.active_services)
    assert (
        "EqualTo(monday,1)" in plans
        and "EqualTo(date,20261026)" in plans
        and "tuesday" not in plans
    )


def test_duplicate_join_keys_are_counted_without_row_explosion(make_feeds):
    n = 3000
    duplicate_key_feed = TOWN_FEED | {
        "stops": "stop_id,stop_name,stop_lat,stop_lon\n"
        + "".join(f"Q2,Gare {i},1,1\n" for i in range(n)),
        "routes": "route_id,agency_id,route_long_name,route_type\n"
        + "".join(f"T,A,{i},0\n" for i in range(n)),
        "agency": "agency_id,agency_name\n" + "".join(f"A,{i}\n" for i in range(n)),
    }
    assert collect_sorted_tuples(
        station_routes(make_feeds({"1": duplicate_key_feed}), MONDAY), "freq_ppm_max"
    ) == [(n**4,)]


def test_write_output_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write_output(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_write_output_detects_unrelated_file_among_many_part_files(spark, tmp_path):
    for i in range(2500):
        (tmp_path / f"part-{i}").touch()
    for name in "abcd":
        (tmp_path / name).touch()
        with pytest.raises(FileExistsError, match=f"holds {name}"):
            write_output(spark.range(1), str(tmp_path))
        (tmp_path / name).unlink()


@pytest.mark.parametrize(
    "query",
    [archives.archive_members, archives.archive_tables, archives.changed_archives],
)
def test_archive_bytes_are_not_shuffled(plans_of, query):
    exchange_inputs = re.findall(r"\) Exchange\n(Input.*)", plans_of(query)[1])
    assert exchange_inputs and not any(
        re.search("content#|first#", columns) for columns in exchange_inputs
    )


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch_folder(spark, "test")


def test_stored_result_deletes_only_its_own_scratch_tables(spark):
    input_df = store(spark.range(3))
    scratch_files = []

    @stored_result
    def double_ids(df):
        scratch_df = store(df.selectExpr("2 * id AS id"))
        scratch_files.extend(scratch_df.inputFiles())
        return scratch_df

    assert (
        collect_sorted_tuples(double_ids(input_df)) == [(0,), (2,), (4,)]
        and input_df.count() == 3
    )
    assert scratch_files and not any(exists(spark, path) for path in scratch_files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "test")
