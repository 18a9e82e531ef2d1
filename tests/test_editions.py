"""Tests for jobs that read data from earlier runs: feed editions, catalog responses and station-by-route tables."""

import io
import json
from datetime import timedelta
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import MONDAY
from tests.support.compare import collect_sorted_tuples
from tests.support.tables import zip_feed
from tests.support.town import download
from transitloom.model import EDITION_KEY
from transitloom.plans.change_log import write_change_log
from transitloom.plans.national_table import compile_stored_tables
from transitloom.sources import portal
from transitloom.sources.archives import Archives, load_feeds
from transitloom.sources.tables import FEED_ARCHIVES_SCHEMA

JSON_VALUES = st.recursive(
    st.none()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text('a"\\],é\n'),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text("k]"), children, max_size=3),
    max_leaves=6,
)


def test_change_log_diffs_consecutive_valid_editions(spark, tmp_path):
    old_feed = {
        "stops": "stop_id,stop_name,zone\nsame,A,\ngone,B,\nblanked,,\nswap,X,1\nswap,Y,2\ngrown,G,1\n,nameless,\n",
        "routes": "route_id\nr\n",
        "trips": "trip_id,route_id\nt,r\n",
        "stop_times": "trip_id,stop_id,stop_sequence\nt,same,1\n",
    }
    new_feed = old_feed | {
        "stops": 'zone,stop_name,stop_id\n,A,same\n,A,same\n,"",blanked\n2,X,swap\n1,Y,swap\n'
        "1,G,grown\n,G,grown\n,other,\n",
        "routes": "route_id,colour\nr,\n",
        "stop_times": "trip_id,stop_id,stop_sequence\nt,same,01\n",
    }
    days = [MONDAY + timedelta(weeks=week) for week in range(3)]
    rows = [
        download("1", content, day)
        for content, day in zip(
            (zip_feed(old_feed), b"<html>", zip_feed(new_feed)), days
        )
    ]
    editions = load_feeds(
        Archives.from_table(spark.createDataFrame(rows * 2, FEED_ARCHIVES_SCHEMA)),
        key=EDITION_KEY,
    )
    changes_df, records_df = write_change_log(editions, str(tmp_path))

    assert (
        collect_sorted_tuples(
            changes_df.filter("previous_date IS NULL"), "run_date", "change"
        )
        == [(MONDAY, "added")] * 9
    )
    incremental_df = changes_df.filter("previous_date IS NOT NULL")
    assert set(collect_sorted_tuples(incremental_df, "previous_date", "run_date")) == {
        (days[0], days[2])
    }
    assert collect_sorted_tuples(
        incremental_df, "record_id", "record_sub_id", "change", "changed_columns"
    ) == [
        ("blanked", None, "changed", ["stop_name"]),
        ("gone", None, "removed", []),
        ("grown", None, "changed", ["zone"]),
        ("swap", None, "changed", []),
        ("t", "01", "added", []),
        ("t", "1", "removed", []),
        (None, None, "changed", ["stop_name"]),
    ]
    assert collect_sorted_tuples(
        records_df.filter("record_sub_id = '01'"), "record"
    ) == [({"stop_id": "same", "stop_sequence": "01", "trip_id": "t"},)]
    assert (tmp_path / "changes" / f"run_date={days[2]}").is_dir()


@given(st.lists(JSON_VALUES, max_size=4), st.integers(1, 9), st.sampled_from([None, 1]))
def test_json_array_parser_handles_any_chunk_boundary_and_rejects_malformed_input(
    values, chunk_chars, indent
):
    text = json.dumps(values, indent=indent)
    with patch.object(portal, "CHUNK_CHARS", chunk_chars):
        assert [
            json.loads(element)
            for element in portal.iter_json_array_elements(io.StringIO(f" {text}\n"))
        ] == values
        for malformed in (
            text[:-1],
            text[: len(text) // 2],
            text + "]",
            text[:-1] + ",]",
            "{}",
        ):
            with pytest.raises(ValueError, match="JSON array"):
                list(portal.iter_json_array_elements(io.StringIO(malformed)))


def test_truncated_response_is_reported_and_yields_no_entries(spark, tmp_path):
    (tmp_path / "2026-10-26.json").write_text('[7,\n {"id":  "a"}]')
    (tmp_path / "2026-10-19.json").write_text('[{"id": "b"}, {"id"')
    (tmp_path / "notes.txt").write_text("not a response")
    entries_df, unreadable_df = portal.read_saved_responses(spark, str(tmp_path))
    assert collect_sorted_tuples(entries_df) == [(1, MONDAY, '{"id":  "a"}')]
    assert collect_sorted_tuples(unreadable_df, "file_name") == [("2026-10-19.json",)]


def test_compiles_stored_tables_with_different_schemas(spark, tmp_path):
    tables = {
        "a": (
            [("s", "gare", 48.0, 3), ("t", "port", 49.0, None)],
            "stop_id string, stop_name_red string, latitude double, freq_ppm_max int",
        ),
        "b": (
            [(48.0, "gare", "copy", "x"), (49.0, "port", "t", "y")],
            "latitude double, stop_name_red string, stop_id string, note string",
        ),
        "empty": ([], "stop_id string"),
    }
    for name, table in tables.items():
        spark.createDataFrame(*table).write.parquet(str(tmp_path / name))
    compiled_df = compile_stored_tables(
        spark, [str(tmp_path / name) for name in tables], str(tmp_path / "all.parquet")
    )
    assert (
        collect_sorted_tuples(compiled_df, "stop_id", "freq_ppm_max")
        == [("s", 3), ("t", 0)]
        and len(compiled_df.columns) == 19
    )
    assert compile_stored_tables(
        spark, [str(tmp_path / "empty")], str(tmp_path / "none.parquet")
    ).isEmpty()
    assert not (tmp_path / "none.parquet").exists()
