"""Tests comparing iterative graph algorithms with brute-force reference results."""

import math
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from tests.support import MONDAY
from tests.support.compare import collect_sorted_tuples
from tests.support.network import TIMETABLE_SCHEMA, SyntheticNetwork
from transitloom.analytics.hierarchy import stop_hierarchy_roots
from transitloom.analytics.network import station_pagerank
from transitloom.queries.inputs import load_timetable

NETWORK = SyntheticNetwork(seed=2)


@pytest.fixture(scope="module")
def timetable(spark):
    return spark.createDataFrame(NETWORK.rows, TIMETABLE_SCHEMA).checkpoint()


def collect_by_station(df, column: str) -> dict:
    return {
        (feed_id, station_id): value
        for feed_id, station_id, value in collect_sorted_tuples(
            df, "dataset_id", "station_id", column
        )
    }


@pytest.fixture(scope="module")
def both_timetables(spark, sample_dir, timetable):
    """Return the union of the synthetic and sample timetables, and each trip's (station, arrival, departure) calls."""
    combined_df = timetable.union(
        load_timetable(spark, sample_dir, MONDAY)
    ).checkpoint()
    calls_by_trip = defaultdict(list)
    for call in combined_df.orderBy("seq").collect():
        calls_by_trip[call.dataset_id, call.trip_id].append(
            ((call.dataset_id, call.station_id), call.arrival_s, call.departure_s)
        )
    return combined_df, list(calls_by_trip.values())


def test_pagerank_matches_reference_implementation(both_timetables):
    timetable_df, trips = both_timetables
    edges = [
        (a[0], b[0]) for calls in trips for a, b in pairwise(calls) if a[0] != b[0]
    ]
    stations = {call[0] for calls in trips for call in calls}
    out_degree = Counter(src for src, _ in edges)
    stations_per_feed = Counter(feed_id for feed_id, _ in stations)
    scores = {station: 1 / stations_per_feed[station[0]] for station in stations}
    for _ in range(20):
        contributions, dangling_mass = Counter(), Counter()
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degree[src]
        for station in stations - out_degree.keys():
            dangling_mass[station[0]] += scores[station]
        scores = {
            node: (0.15 + 0.85 * dangling_mass[node[0]]) / stations_per_feed[node[0]]
            + 0.85 * contributions[node]
            for node in stations
        }
    assert collect_by_station(station_pagerank(timetable_df), "score") == pytest.approx(
        scores
    )


def test_stops_without_root_are_marked_dangling(spark):
    rows = [("feed", "a", "ghost"), ("feed", "b", "a")]
    stops_df = spark.createDataFrame(
        rows, "dataset_id string, stop_id string, station_id string"
    )
    assert (
        collect_sorted_tuples(stop_hierarchy_roots(stops_df), "outcome")
        == [("dangling",)] * 2
    )


def test_deep_hierarchies_resolve_to_root_dangling_or_cycle(spark):
    def make_chain(prefix: str, top_parent_id: str) -> list[tuple]:
        return [
            (
                "feed",
                f"{prefix}{level}",
                f"{prefix}{level - 1}" if level else top_parent_id,
            )
            for level in range(300)
        ]

    rows = [
        *make_chain("rooted", "rooted0"),
        *make_chain("loose", "nowhere"),
        *make_chain("ring", "ring6"),
        ("other", "x", "rooted0"),
    ]
    stops_df = spark.createDataFrame(
        rows, "dataset_id string, stop_id string, station_id string"
    )
    expected = [("x", "dangling", None, None)]
    for level in range(300):
        expected.append((f"rooted{level}", "root", "rooted0", level))
        expected += [
            (f"loose{level}", "dangling", None, None),
            (f"ring{level}", "cycle", None, None),
        ]
    assert collect_sorted_tuples(
        stop_hierarchy_roots(stops_df).drop("dataset_id")
    ) == sorted(expected, key=str)
