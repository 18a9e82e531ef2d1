"""Tests that read back and validate the merged national feed and the regional extracts."""

import csv
from pathlib import Path

from tests.support import MONDAY
from tests.support.compare import collect_sorted_tuples
from tests.support.tables import operating_dates
from tests.support.town import make_catalog_entry
from transitloom.operators.catalog import catalog_resources
from transitloom.plans.extracts import (
    TILE_KEY,
    write_clean_stop_times,
    write_regional_extracts,
)
from transitloom.plans.national_feed import write_national_feed
from transitloom.queries.inputs import load_catalog_resources, load_timetable
from transitloom.sources.tables import CATALOG_ENTRIES_SCHEMA, read_feeds

PORTAL_URL = "https://portal.example"

# A synthetic local feed, and an aggregate feed that republishes it with different IDs, spellings and coordinates.
LOCAL_FEED = {
    "agency": "agency_id,agency_name,agency_url\nA,Bus du Bourg,https://bourg.example\n",
    "stops": "stop_id,stop_name,stop_lat,stop_lon,parent_station\n"
    "G,Gare de Saint-Denis,48.9,2.3,\nG1,Quai 1,48.9001,2.3,G\nP,Place du Marché,48.91,2.3,\nZ,Zoo,n/a,2.3,\n",
    "routes": "route_id,agency_id,route_short_name,route_type\nR,A,L1,3\n",
    "trips": "trip_id,route_id,service_id\nearly,R,MON\nlate,R,MON\nstub,R,MON\nlost,ghost,MON\n",
    "stop_times": "trip_id,stop_sequence,stop_id,arrival_time,drop_off_type\n"
    "early,1,G1,7:00:00,\nearly,2,P,7:10:00,2\nlate,1,G1,25:00:00,\nlate,2,Z,25:05:00,\nlate,3,P,25:10:00,\n"
    "stub,1,G1,8:00:00,\nstub,2,Z,8:05:00,\n",
    "calendar_dates": "service_id,date,exception_type\nMON,20261026,1\n",
}
AGGREGATE_FEED = {
    "stops": "stop_id,stop_name,stop_lat,stop_lon\n"
    "a,GARE ST DENIS,48.9004,2.3\nb,Place du Marhcé,48.91,2.3003\nfar,Place du Marché,45,5\nz,Zoo,48.905,2.3\n",
    "routes": "route_id,route_short_name,route_type\nx,l1,700\ny,Express,2\n",
    "trips": "trip_id,route_id,service_id\ncopy,x,TUE\nfuller,x,MON\nown,y,MON\n",
    "stop_times": "trip_id,stop_sequence,stop_id,arrival_time\n"
    "copy,0,a,07:00:00\ncopy,5,b,07:10:00\nown,1,a,09:00:00\nown,2,far,12:00:00\n"
    "fuller,1,a,25:00:00\nfuller,2,z,25:05:00\nfuller,3,b,25:10:00\n",
    "calendar_dates": "service_id,date,exception_type\nTUE,20261027,1\nMON,20261026,1\n",
}


def read_feed(folder: Path) -> dict[str, list[dict]]:
    def read_csv_rows(part_file: Path) -> list[dict]:
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            return list(csv.DictReader(csv_file))

    return {
        table_dir.stem: [
            row
            for part_file in table_dir.glob("*.csv")
            for row in read_csv_rows(part_file)
        ]
        for table_dir in folder.glob("*.txt")
    }


def get_column_values(feed: dict, table: str, column: str) -> list[str]:
    return sorted(row[column] for row in feed[table])


def assert_publishable(feed: dict[str, list[dict]]) -> None:
    relationships = [
        ("agency", "routes"),
        ("routes", "trips"),
        ("trips", "stop_times"),
        ("stops", "stop_times"),
    ]
    for parent_table, child_table in relationships:
        key_column = f"{parent_table.removesuffix('s')}_id"
        assert get_column_values(feed, parent_table, key_column) == sorted(
            set(get_column_values(feed, child_table, key_column))
        )
    assert get_column_values(feed, "calendar", "service_id") == sorted(
        set(get_column_values(feed, "trips", "service_id"))
    )
    assert feed["stops"] and all(
        all(row.values())
        for table in ("stops", "agency", "calendar")
        for row in feed[table]
    )


def test_national_feed_deduplicates_trips_and_prefers_operator_attributes(
    spark, make_feeds, tmp_path
):
    entries = [
        make_catalog_entry(0, {"id": 1}, tags=["agrégat_region"]),
        make_catalog_entry(1, {"id": 2}),
    ]
    resources_df = catalog_resources(
        spark.createDataFrame(entries, CATALOG_ENTRIES_SCHEMA)
    )
    lineage_df = write_national_feed(
        make_feeds({"1": AGGREGATE_FEED, "2": LOCAL_FEED}),
        resources_df,
        str(tmp_path),
        PORTAL_URL,
    )
    assert collect_sorted_tuples(lineage_df, "trip_id", "outcome") == [
        ("copy", "copy"),
        ("early", "kept"),
        ("fuller", "kept"),
        ("late", "copy"),
        ("lost", "unknown route"),
        ("own", "kept"),
        ("stub", "too few located calls"),
    ]

    feed = read_feed(tmp_path)
    assert_publishable(feed)
    assert get_column_values(feed, "stops", "stop_name") == [
        "Gare de Saint-Denis",
        "Place du Marché",
        "Place du Marché",
        "Zoo",
    ]
    assert get_column_values(feed, "routes", "route_short_name") == ["Express", "L1"]
    assert sorted(map(sorted, operating_dates(feed).values())) == [
        ["20261026"],
        ["20261026", "20261027"],
    ]
    assert get_column_values(feed, "agency", "agency_url") == [
        "https://bourg.example",
        PORTAL_URL,
    ]
    dropped_calls_df = spark.read.parquet(str(tmp_path / "dropped_calls.parquet"))
    assert collect_sorted_tuples(dropped_calls_df, "trip_id", "stop_id") == [
        ("late", "Z"),
        ("stub", "Z"),
    ]
    assert collect_sorted_tuples(
        lineage_df.filter("n_dropped_calls = 1"), "trip_id"
    ) == [("late",), ("stub",)]
    national_trip_ids = dict(
        collect_sorted_tuples(lineage_df, "trip_id", "national_trip_id")
    )
    assert national_trip_ids["copy"] == national_trip_ids["early"]
    stop_times = {
        (row["trip_id"], row["arrival_time"], row["drop_off_type"])
        for row in feed["stop_times"]
    }
    assert {
        (national_trip_ids["early"], "07:10:00", "2"),
        (national_trip_ids["late"], "25:10:00", ""),
    } < stop_times


def test_edge_case_feeds_merge_into_publishable_feed(spark, awkward_dir, tmp_path):
    feeds = read_feeds(spark, awkward_dir)
    resources_df = load_catalog_resources(spark, awkward_dir, MONDAY)
    lineage_df = write_national_feed(feeds, resources_df, str(tmp_path), PORTAL_URL)
    feed = read_feed(tmp_path)
    assert_publishable(feed)
    retained_trips = collect_sorted_tuples(
        lineage_df.filter("outcome = 'kept'"), "national_trip_id"
    )
    assert [trip_id for (trip_id,) in retained_trips] == get_column_values(
        feed, "trips", "trip_id"
    )
    source_trips_df = (
        feeds["trips"]
        .filter("trip_id IS NOT NULL")
        .select("dataset_id", "trip_id")
        .distinct()
    )
    assert collect_sorted_tuples(
        lineage_df, "dataset_id", "trip_id"
    ) == collect_sorted_tuples(source_trips_df)


def test_trips_with_same_endpoints_merge_only_if_intermediate_stop_times_agree(
    spark, make_feeds, tmp_path
):
    intermediate_calls = {
        "one": "H,7:10:00",
        "two": "L,7:10:00",
        "blank": "L,",
        "slower": "H,7:20:00",
    }
    source_feed = {
        "stops": "stop_id,stop_name,stop_lat,stop_lon\nG,Gare,48,2\nH,Hopital,48.1,2\nL,Lycee,48.2,2\nP,Port,48.3,2\n",
        "routes": "route_id,route_short_name,route_type\n1,1,3\n2,2,3\n",
        "trips": "trip_id,route_id,service_id\none,1,MON\nslower,1,MON\ntwo,2,TUE\nblank,2,LATER\n",
        "stop_times": "trip_id,stop_sequence,stop_id,arrival_time\n"
        + "".join(
            f"{trip_id},1,G,7:00:00\n{trip_id},2,{call}\n{trip_id},3,P,7:30:00\n"
            for trip_id, call in intermediate_calls.items()
        ),
        "calendar_dates": "service_id,date,exception_type\nMON,20261026,1\nTUE,20261027,1\nLATER,20310906,1\n",
    }
    resources_df = catalog_resources(spark.createDataFrame([], CATALOG_ENTRIES_SCHEMA))
    lineage_df = write_national_feed(
        make_feeds({"1": source_feed}), resources_df, str(tmp_path), PORTAL_URL
    )
    assert dict(collect_sorted_tuples(lineage_df, "trip_id", "outcome")) == {
        "one": "kept",
        "slower": "kept",
        "two": "kept",
        "blank": "copy",
    }
    feed = read_feed(tmp_path)
    assert_publishable(feed)
    assert get_column_values(feed, "routes", "route_short_name") == ["1", "2"]
    assert get_column_values(feed, "stops", "stop_name") == [
        "Gare",
        "Hopital",
        "Lycee",
        "Port",
    ]
    dates_by_trip = {
        trip_id: operating_dates(feed)[service_id]
        for trip_id, service_id in collect_sorted_tuples(
            lineage_df, "trip_id", "national_service_id"
        )
    }
    assert (dates_by_trip["one"], dates_by_trip["two"]) == (
        {"20261026"},
        {"20261027", "20310906"},
    )


def test_regional_extracts_have_referential_integrity_per_tile(
    spark, awkward_dir, tmp_path
):
    extracts = write_regional_extracts(
        load_timetable(spark, awkward_dir, MONDAY), str(tmp_path)
    )
    for child_table, parent_table in (
        ("calls", "stations"),
        ("calls", "trips"),
        ("trips", "routes"),
    ):
        key_columns = (*TILE_KEY, "dataset_id", f"{parent_table.removesuffix('s')}_id")
        assert collect_sorted_tuples(
            extracts[parent_table], *key_columns
        ) == collect_sorted_tuples(
            extracts[child_table].select(*key_columns).distinct()
        )
    assert (tmp_path / "calls" / "tile_lat=-17" / "tile_lon=-180").is_dir()


def test_invalid_stop_times_are_quarantined_with_reason(make_feeds, tmp_path):
    stop_times_csv = (
        "trip_id,stop_id,stop_sequence\nt,a, 01 \n,b,2\nt,,3\nt,d,\nt,e,2.0\n"
    )
    outputs = write_clean_stop_times(
        make_feeds({"1": {"stop_times": stop_times_csv}})["stop_times"], str(tmp_path)
    )
    assert collect_sorted_tuples(outputs["clean"], "stop_id", "seq") == [("a", 1)]
    assert collect_sorted_tuples(outputs["quarantine"], "stop_id", "reason") == [
        ("b", "no trip"),
        ("d", "no sequence"),
        ("e", "malformed sequence"),
        (None, "no stop"),
    ]
