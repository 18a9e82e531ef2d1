"""Tests for the station-route table and its national compilation, using hand-computed expected rows."""

from datetime import timedelta

import pytest

from tests.support import MONDAY
from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.support.tables import parse_file
from tests.support.town import TOWN_FEED, town_feed_without
from transitloom import Feeds
from transitloom.operators.calendar import active_routes, active_services
from transitloom.operators.frequency import peak_frequency
from transitloom.operators.lines import STATION_ROUTE_SCHEMA, station_routes
from transitloom.operators.national import (
    dedup_lineage,
    relabel_rare_mode,
    national_station_routes,
    union_station_routes,
)
from transitloom.scratch import materialize

FEED_VARIANTS = {
    "101": TOWN_FEED,
    "no-position": town_feed_without("stops.stop_lat"),
    "no-sequence": town_feed_without("stop_times.stop_sequence"),
    "no-agency-link": town_feed_without("routes.agency_id"),
    "no-agency": town_feed_without("routes.agency_id", "agency"),
    "bus-only": TOWN_FEED
    | {"routes": TOWN_FEED["routes"].replace("T,A,T1,tram centre,0\n", "")},
    "null-or-zero": TOWN_FEED
    | {
        "stop_times": TOWN_FEED["stop_times"]
        + "t1,07:00:00,Q1,1,,0\nt1,07:00:00,Q1,1,0,0\n"
    },
    "two-agencies": TOWN_FEED | {"agency": TOWN_FEED["agency"] + "A,Autre,fr\n"},
}


@pytest.fixture(scope="module")
def lines(make_feeds):
    return materialize(station_routes(make_feeds(FEED_VARIANTS), MONDAY))


def collect_station_rows(df, dataset_id: str, *columns: str) -> list[tuple]:
    return collect_sorted_tuples(
        df.filter(f"stop_id = '{dataset_id}_SA:GARE'"), *columns
    )


def test_station_routes_match_expected_rows(lines):
    columns = "stop_id route_id stop_name_red route_short_name route_type freq_ppm_max ligne_ad ligne_ad_partiel"
    assert collect_sorted_tuples(
        lines.filter("dataset_id = '101'"), *columns.split()
    ) == [
        ("101_GHOST", "101_B", None, "ligne verte", "bus", 1, False, True),
        ("101_M1", "101_B", "av parc", "ligne verte", "bus", 2, False, True),
        ("101_M1", "101_T", "av parc", "T1", "tramway", 0, False, False),
        ("101_M2", "101_B", "av parc", "ligne verte", "bus", 1, False, True),
        ("101_M2", "101_D", "av parc", "D", "bus TAD", 0, True, False),
        ("101_SA:GARE", "101_T", "gare st denis", "T1", "tramway", 2, False, False),
    ]


def test_rows_are_formatted_for_publication(lines):
    columns = (
        "stop_name",
        "route_long_name",
        "latitude",
        "stop_id_red",
        "route_id_red",
        "date_extraction",
    )
    assert collect_station_rows(lines, "101", *columns) == [
        ("Gare De Saint-Denis", "Tram Centre", 48.9351, "GARE", "101_T", "2026-10-26")
    ]


def test_failing_feeds_yield_no_rows(lines):
    assert lines.filter("dataset_id IN ('no-position', 'no-sequence')").isEmpty()


def test_routes_without_agency_id_default_to_first_agency(lines):
    assert collect_station_rows(
        lines, "no-agency-link", "agency_id", "agency_lang"
    ) == [("no-agency-link_A", "fr-FR")]
    assert collect_station_rows(lines, "no-agency", "agency_id", "agency_lang") == [
        ("", None)
    ]


def test_tram_does_not_remove_bus_in_another_feed(lines):
    assert collect_station_rows(
        lines, "bus-only", "route_short_name", "route_type"
    ) == [("T1", "bus")]


def test_frequency_counts_conflicting_rows_but_not_exact_duplicates(lines):
    assert collect_station_rows(lines, "null-or-zero", "freq_ppm_max") == [(3,)]
    assert collect_station_rows(
        lines, "two-agencies", "freq_ppm_max", "agency_name"
    ) == [(4, "Autre")]


def test_date_and_peak_hours_are_configurable(make_feeds):
    feeds = make_feeds({"101": TOWN_FEED})
    tuesday = MONDAY + timedelta(days=1)
    assert collect_sorted_tuples(active_services(feeds, MONDAY), "service_id") == [
        ("ADD",),
        ("WK",),
    ]
    assert collect_sorted_tuples(active_routes(feeds, tuesday), "route_id") == [("T",)]
    frequency_df = peak_frequency(feeds, MONDAY, peak_hours=[9]).filter(
        "freq_ppm_max > 0"
    )
    assert collect_sorted_tuples(frequency_df, "station_id", "route_id") == [
        ("M1", "T")
    ]


def test_feeds_accepts_user_provided_dataframes(spark, lines):
    tables = {}
    for table, text in FEED_VARIANTS["no-agency"].items():
        columns, records = parse_file(text)
        schema = ", ".join(
            f"` {name.title()}` string" for name in ["dataset_id", *columns]
        )
        tables[table] = spark.createDataFrame(
            [["no-agency", *record] for record in reversed(records)], schema
        )
    actual_df = station_routes(Feeds.from_tables(tables), MONDAY)
    assert_same_rows(
        collect_dicts(actual_df),
        collect_dicts(lines.filter("dataset_id = 'no-agency'")),
    )


def test_national_compilation_matches_expected_rows_and_is_idempotent(lines):
    national_df = national_station_routes(lines.filter("dataset_id = '101'"))
    assert collect_sorted_tuples(national_df, "stop_id", "route_id", "agency_lang") == [
        ("101_M1", "101_B", "FR"),
        ("101_M1", "101_T", "FR"),
        ("101_M2", "101_D", "FR"),
        ("101_SA:GARE", "101_T", "FR"),
    ]
    assert_same_rows(
        collect_dicts(national_station_routes(national_df)), collect_dicts(national_df)
    )


def test_dedup_lineage_resolves_duplicates_transitively(spark):
    cases = [
        # Input: feed, stop, latitude, longitude, frequency. Expected: outcome, feed of the retained row.
        ("a", "s1", 48.9401, 2.0, 1, "same_position", "d"),
        ("b", "s2", 48.9401, 2.0, 2, "same_ids", "d"),
        ("c", "s2", 10.0001, 2.0, 3, "same_cell", "d"),
        ("d", "s3", 10.0004, 2.0, 4, "kept", "d"),
        ("e", "s4", 10.0006, 2.0, 1, "kept", "e"),
        ("f", "s5", None, 2.0, 9, "unlocated", None),
        ("g", "s6", -0.0004, None, 1, "kept", "g"),
        ("h", "s7", 0.0005, None, 1, "same_cell", "g"),
    ]
    columns = ("dataset_id", "stop_id", "latitude", "longitude", "freq_ppm_max")
    df = spark.createDataFrame(
        [dict(zip(columns, case), route_id="r") for case in cases], STATION_ROUTE_SCHEMA
    )
    lineage = collect_sorted_tuples(
        dedup_lineage(df), "dataset_id", "outcome", "kept_dataset_id"
    )
    assert lineage == [(case[0], *case[5:]) for case in cases]
    assert collect_sorted_tuples(national_station_routes(df), "dataset_id") == [
        ("d",),
        ("e",),
        ("g",),
    ]


@pytest.mark.parametrize(
    ("n_rows", "label"), [(1000, "non renseigné"), (1001, "autres")]
)
def test_unknown_mode_is_relabeled_only_strictly_below_threshold(spark, n_rows, label):
    df = spark.range(n_rows).selectExpr(
        "IF(id = 0, 'non renseigné', 'bus') AS route_type"
    )
    assert collect_sorted_tuples(
        relabel_rare_mode(df).filter("route_type != 'bus'")
    ) == [(label,)]


def test_tables_with_different_schemas_are_unioned_by_name(spark):
    narrow_df = spark.createDataFrame(
        [("s", None, "fr")], "stop_id string, freq_ppm_max int, agency_lang string"
    )
    wide_df = spark.createDataFrame(
        [("fr-FR", "s", 0, None), ("", "t", 2, "r")],
        "agency_lang string, stop_id string, freq_ppm_max long, x string",
    )
    assert collect_sorted_tuples(union_station_routes([narrow_df, wide_df])) == [
        ("s", 0, "FR", None),
        ("t", 2, None, "r"),
    ]
