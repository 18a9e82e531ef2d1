"""Tests for supply and quality metrics, using synthetic timetables small enough to verify by hand."""

import pytest

from tests.support import MONDAY
from tests.support.compare import collect_sorted_tuples
from tests.support.network import TIMETABLE_SCHEMA
from tests.support.town import TOWN_FEED
from transitloom.analytics import overlap, quality, service, supply
from transitloom.operators.calendar import Period
from transitloom.operators.timetable import interpolate_stop_times

NATIONAL_SCHEMA = (
    "dataset_id string, stop_id string, route_id string, route_type string, freq_ppm_max bigint, ligne_ad boolean, "
    "latitude double, longitude double"
)
NATIONAL_ROWS = [
    ("1", "a", "r", "bus", 4, False, 48.005, 2.005),
    ("1", "a", "s", "train", 2, False, 48.005, 2.005),
    ("2", "b", "t", "bus", 0, True, 48.005, 2.015),
    ("2", "c", "t", "bus", 2, True, 0.0, 0.0),
]


def make_trip_rows(
    trip_id: str, *stop_times: tuple, feed: str = "1", mode: str = "bus"
) -> list[tuple]:
    """Build timetable rows from (station, arrival[, departure]) tuples. The first word of `trip_id` is the route ID."""
    return [
        (
            feed,
            trip_id,
            seq,
            trip_id.split()[0],
            None,
            mode,
            station,
            station,
            station,
            48.0,
            2.0,
            times[0],
            times[-1],
        )
        for seq, (station, *times) in enumerate(stop_times)
    ]


@pytest.fixture
def timetable(spark):
    return lambda *trips: spark.createDataFrame(
        [row for rows in trips for row in rows], TIMETABLE_SCHEMA
    )


def test_headways_use_distinct_departures(timetable):
    start_times = (0, 600, 600, 1800)
    df = timetable(
        *(
            make_trip_rows(f"r {i}", ("A", start), ("B", start + 99))
            for i, start in enumerate(start_times)
        )
    )
    # The mean wait is (600² + 1200²) / (2 × 1800). The terminus has no departures.
    assert collect_sorted_tuples(service.route_headways(df)) == [
        ("1", "r", None, "A", 3, 600, 900, 1200, 500)
    ]


def test_transfer_wait_must_be_two_to_twenty_minutes(timetable):
    arrivals = (
        make_trip_rows(f"in {time}", ("A", 0), ("X", time))
        for time in (880, 881, 2100, 3800)
    )
    departures = (
        make_trip_rows(f"out {time}", ("X", time), ("B", 9000))
        for time in (1000, 2081, 5000)
    )
    # The waits are 120, 1200, 2900 (too long) and 1200 seconds.
    assert collect_sorted_tuples(
        service.timed_transfers(timetable(*arrivals, *departures))
    ) == [("1", "X", "in", "out", 4, 3, 840)]


def test_vehicle_is_available_immediately_on_arrival(timetable):
    intervals = [(0, 100), (100, 300), (200, 400), (300, 500), (250, 250)]
    df = timetable(
        *(
            make_trip_rows(f"r {start}", ("A", start), ("B", end))
            for start, end in intervals
        )
    )
    assert collect_sorted_tuples(service.peak_vehicles(df)) == [("1", "bus", 4, 2, 200)]


def test_detects_each_trip_fault_type(spark, timetable):
    # The stops are 11,120 m apart, so travel at 100 m/s takes 52 seconds more than the one-minute tolerance.
    stop_rows = [("1", "A", 48.0, 2.0), ("1", "B", 48.1, 2.0)]
    stops_df = spark.createDataFrame(
        stop_rows,
        "dataset_id string, stop_id string, latitude double, longitude double",
    )
    stop_times_df = timetable(
        make_trip_rows("sound", ("A", 0), ("unknown", None), ("B", 52)),
        make_trip_rows("fast", ("A", 0), ("B", 51)),
        make_trip_rows("back", ("A", 100), ("A", None), ("B", 99, 98)),
        make_trip_rows("alone", ("A", None)),
    ).select("dataset_id", "trip_id", "seq", "stop_id", "arrival_s", "departure_s")
    assert collect_sorted_tuples(
        quality.trip_faults(stop_times_df, stops_df),
        "trip_id",
        "fault",
        "n_calls",
        "first_seq",
    ) == [
        ("alone", "single_call", 1, 0),
        ("alone", "untimed_end", 1, 0),
        ("back", "backwards", 1, 2),
        ("back", "leaves_early", 1, 2),
        ("fast", "too_fast", 1, 1),
    ]


def test_missing_times_are_linearly_interpolated_and_rounded_down(timetable):
    times = [(None,), (0, 10), (None,), (None,), (20,), (None,), (15,), (None,)]
    interpolated_df = interpolate_stop_times(
        timetable(make_trip_rows("t", *(("A", *time) for time in times)))
    )
    assert [
        time for _, time in collect_sorted_tuples(interpolated_df, "seq", "arrival_s")
    ] == [None, 0, 13, 16, 20, 17, 15, None]


def test_daily_supply_applies_calendar_patterns_and_exceptions(make_feeds):
    supply_df = supply.daily_supply(
        make_feeds({"1": TOWN_FEED}), Period.starting(MONDAY, 2)
    )
    assert [row[2:] for row in collect_sorted_tuples(supply_df)] == [
        (7, 4, 10),
        (1, 1, 1),
    ]


def test_supply_cube_recomputes_counts_at_each_level(spark):
    resource_rows = [(5, 0, 1, "region"), (2, 0, 1, "commune")]
    schema = "catalog_pos bigint, resource_pos int, resources_id bigint, categorie_geo string"
    cube_df = supply.supply_cube(
        spark.createDataFrame(NATIONAL_ROWS, NATIONAL_SCHEMA),
        spark.createDataFrame(resource_rows, schema),
    )
    assert collect_sorted_tuples(cube_df.filter("level != 'both'")) == [
        ("all", None, None, 4, 2, 3, 3, 2, 0.5),
        ("geo", "commune", None, 2, 1, 1, 2, 3, 0),
        ("geo", None, None, 2, 1, 2, 1, 1, 1),
        ("mode", None, "bus", 3, 2, 3, 2, 2, 2 / 3),
        ("mode", None, "train", 1, 1, 1, 1, 2, 0),
    ]


def test_grid_coverage_includes_neighbouring_cells(spark):
    cells = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(
            supply.grid_coverage(spark.createDataFrame(NATIONAL_ROWS, NATIONAL_SCHEMA))
        )
    }
    assert len(cells) == 12
    assert [cells[4800, lon] for lon in range(199, 203)] == [
        (0, 0, 6, 4),
        (1, 6, 6, 4),
        (1, 0, 6, 4),
        (0, 0, 0, 0),
    ]


def test_duplicate_trips_match_on_normalized_station_names(timetable):
    df = timetable(
        make_trip_rows("own", ("Gare de Saint-Denis", 0), ("Port", 60), feed="9"),
        make_trip_rows("copy", ("GARE ST DENIS", 0), ("Le Port", 60), feed="10"),
        make_trip_rows("later", ("Gare de Saint-Denis", 0), ("Port", 61)),
        make_trip_rows("train", ("Gare de Saint-Denis", 0), ("Port", 60), mode="train"),
    )
    assert collect_sorted_tuples(overlap.duplicate_trips(df)) == [
        ("10", "copy", "10", "copy", 2),
        ("9", "own", "10", "copy", 2),
    ]


@pytest.mark.parametrize("sets_per_share", [1000, 1])
def test_finds_similar_routes_of_any_length(timetable, monkeypatch, sets_per_share):
    def make_route_rows(
        route_id: str, feed: str, station_numbers: range
    ) -> list[tuple]:
        station_names = (
            route_id + "".join("bcdfghjklm"[int(digit)] for digit in str(number))
            for number in station_numbers
        )
        return make_trip_rows(
            route_id, *((station, 0) for station in station_names), feed=feed
        )

    monkeypatch.setattr(overlap, "_SETS_PER_SHARE", sets_per_share)
    pairs = {
        "short": (range(4), range(1, 5)),
        "mixed": (range(36), range(60)),
        "long": (range(80), range(20, 100)),
        "apart": (range(35), range(60)),
    }
    df = timetable(
        *(
            make_route_rows(name, feed, stations)
            for name, pair in pairs.items()
            for feed, stations in zip("12", pair)
        )
    )
    actual = collect_sorted_tuples(
        overlap.similar_routes(df), "route_id", "n_shared", "jaccard"
    )
    assert actual == [("long", 60, 0.6), ("mixed", 36, 0.6), ("short", 3, 0.6)]
