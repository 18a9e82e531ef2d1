"""Tests comparing sketch-based estimates with exact values computed in plain Python."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.support import MONDAY
from tests.support.compare import collect_dicts, collect_sorted_tuples
from transitloom.analytics.estimates import (
    approx_distinct_supply,
    approx_speed_quantiles,
    approx_station_reach,
)
from transitloom.operators.timetable import trip_legs
from transitloom.queries.inputs import load_timetable


@pytest.fixture(scope="module", params=["awkward", "large"])
def timetable(request, spark, data_root, awkward_dir):
    data_dir = awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")
    return load_timetable(spark, data_dir, MONDAY).checkpoint()


def assert_close(pairs: list[tuple[int, int]], worst: float) -> None:
    assert all(
        abs(estimate - exact) <= max(3, worst * exact) for estimate, exact in pairs
    )
    assert sum(
        abs(estimate - exact) <= max(1, 0.05 * exact) for estimate, exact in pairs
    ) >= 0.9 * len(pairs)


def test_distinct_supply(timetable):
    groups = defaultdict(list)
    departures_df = timetable.select(
        "dataset_id", "station_id", "trip_id", "mode", "departure_s"
    ).dropna()
    for stop_time in collect_dicts(departures_df):
        for group_key in (
            (stop_time["mode"], stop_time["departure_s"] // 3600 % 24),
            (stop_time["mode"], None),
            (None, None),
        ):
            groups[group_key].append(stop_time)
    rows = collect_dicts(approx_distinct_supply(timetable))
    assert {(row["mode"], row["hour"]): row["n_calls"] for row in rows} == {
        key: len(groups[key]) for key in groups
    }
    pairs = [
        (
            row[estimate_col],
            len(
                {
                    (stop_time["dataset_id"], stop_time[id_col])
                    for stop_time in groups[row["mode"], row["hour"]]
                }
            ),
        )
        for row in rows
        for estimate_col, id_col in (
            ("approx_stations", "station_id"),
            ("approx_trips", "trip_id"),
        )
    ]
    assert_close(pairs, worst=0.10)


def test_speed_quantiles(timetable):
    legs_df = trip_legs(timetable)
    groups = defaultdict(list)
    for leg in collect_dicts(
        legs_df.select("mode", "depart_s", "metres", "run_s")
        .dropna()
        .filter("run_s > 0")
    ):
        groups[leg["mode"], leg["depart_s"] // 3600 % 24].append(
            3.6 * leg["metres"] / leg["run_s"]
        )
    rows = collect_sorted_tuples(approx_speed_quantiles(legs_df))
    assert len(rows) == len(groups)
    for mode, hour, n_legs, *quantiles in rows:
        speeds = sorted(groups[mode, hour])
        assert n_legs == len(speeds) and quantiles == sorted(quantiles)
        for probability, speed in zip((0.1, 0.5, 0.9), quantiles):
            ranks = range(
                bisect_left(speeds, speed) + 1, bisect_right(speeds, speed) + 1
            )
            assert (
                min(abs(rank - probability * n_legs) for rank in ranks)
                <= 0.01 * n_legs + 1
            )


def test_station_reach(timetable):
    stations_by_route = defaultdict(set)
    adjacency = defaultdict(set)
    for feed, station, route in collect_sorted_tuples(
        timetable.select("dataset_id", "station_id", "route_id").distinct()
    ):
        stations_by_route[feed, route].add((feed, station))
    for stations in stations_by_route.values():
        for station in stations:
            adjacency[station] |= stations
    rows = collect_sorted_tuples(approx_station_reach(timetable))
    pairs = []
    assert len(rows) == len(adjacency)
    for feed, station, *estimates in rows:
        assert [1, *estimates] == sorted([1, *estimates])
        reachable = {(feed, station)}
        for estimate in estimates:
            reachable = set().union(*(adjacency[node] for node in reachable))
            pairs.append((estimate, len(reachable)))
    assert_close(pairs, worst=0.15)


def test_station_reach_with_skewed_hub(spark):
    spokes_df = spark.range(10_000).selectExpr(
        "'feed' AS dataset_id",
        "string(id) AS route_id",
        "explode(array('hub', concat('a', id), concat('b', id))) AS station_id",
    )
    reach_df = (
        approx_station_reach(spokes_df)
        .selectExpr("station_id = 'hub'", "reach_1", "reach_2", "reach_3")
        .distinct()
    )
    for is_hub, *estimates in collect_sorted_tuples(reach_df):
        assert_close(
            list(zip(estimates, (20_001 if is_hub else 3, 20_001, 20_001))), worst=0.15
        )
