"""Tests comparing spatial joins with brute-force pairwise results computed in plain Python."""

from itertools import combinations
from random import Random

import pytest

from tests.support.compare import collect_sorted_tuples
from tests.support.network import reference_components, group_by_label, metres
from transitloom.analytics import nearest
from transitloom.analytics.components import connected_components
from transitloom.analytics.nearest import find_nearest_target

SCHEMA = "node string, latitude double, longitude double"


@pytest.fixture(scope="module")
def places() -> dict[str, tuple[float, float]]:
    """Generate scattered points plus clusters in a town, on the equator, across the antimeridian and at both poles."""
    rng, coordinates = Random(3), []
    for _ in range(120):
        lat_offset = rng.uniform(-0.02, 0.02)
        lon_offset = rng.uniform(-0.02, 0.02)
        random_lon = rng.uniform(-180, 180)
        coordinates += [
            (48.85 + lat_offset, 2.35 + lon_offset),
            (lat_offset, lon_offset),
            (-16.5 + lat_offset, (lon_offset + 360) % 360 - 180),
        ]
        coordinates += [
            (90 - abs(lat_offset), random_lon),
            (abs(lon_offset) - 90, random_lon),
            (rng.uniform(-90, 90), random_lon),
        ]
    coordinates += [
        (90.0, 0.0),
        (90.0, 120.0),
        (0.0, 180.0),
        (0.0, -180.0),
        *coordinates[:20],
    ]
    return {f"n{i}": lat_lon for i, lat_lon in enumerate(coordinates)}


@pytest.fixture(scope="module")
def points(spark, places):
    return spark.createDataFrame(
        [(node, *lat_lon) for node, lat_lon in places.items()]
        + [("nowhere", None, None)],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def close_pairs(places) -> list[tuple[str, str]]:
    return sorted(
        (
            (a, b)
            for a, b in combinations(sorted(places), 2)
            if metres(places[a], places[b]) <= 300
        ),
        key=str,
    )


@pytest.mark.parametrize(
    ("targets", "targets_per_cell"),
    [("node LIKE '%1' OR node LIKE '%4'", 2), ("latitude BETWEEN 48 AND 49", 32)],
)
def test_finds_nearest_target_at_any_distance(
    points, places, monkeypatch, targets, targets_per_cell
):
    monkeypatch.setattr(nearest, "TARGETS_PER_CELL", targets_per_cell)
    target_ids = [
        node for (node,) in collect_sorted_tuples(points.filter(targets), "node")
    ]
    matches = collect_sorted_tuples(
        find_nearest_target(points, points.filter(targets), ["node"]),
        "node",
        "target.node",
        "metres",
    )
    assert len(matches) == len(places)
    for node, nearest_id, distance in matches:
        distances = {
            target_id: metres(places[node], places[target_id])
            for target_id in target_ids
        }
        min_distance = min(distances.values())
        assert nearest_id == min(
            target_id
            for target_id in target_ids
            if distances[target_id] <= min_distance + 1e-6
        )
        assert distance == pytest.approx(min_distance, abs=1e-6)


def test_nearest_target_is_null_without_targets(points, places):
    assert collect_sorted_tuples(
        find_nearest_target(points, points.limit(0), ["node"]), "target", "metres"
    ) == [(None, None)] * len(places)


@pytest.mark.parametrize("links_per_task", [150, 1_000_000])
def test_connected_components_handles_chains_stars_and_isolated_nodes(
    spark, links_per_task
):
    rng = Random(5)
    nodes = [f"{i:04}" for i in range(1500)]
    shuffled_nodes = rng.sample(nodes[500:1000], 500)
    edges = [*zip(nodes[:499], nodes[1:500]), *zip(shuffled_nodes, shuffled_nodes[1:])]
    edges += [(leaf, "1199") for leaf in nodes[1000:1200]] + [
        rng.choices(nodes[1200:], k=2) for _ in range(120)
    ]
    components_df = connected_components(
        spark.createDataFrame([(node,) for node in nodes], "node string"),
        spark.createDataFrame(
            [*edges, ("0001", None)], "node string, other_node string"
        ),
        links_per_task,
    )
    assert group_by_label(
        collect_sorted_tuples(components_df, "node", "component")
    ) == reference_components(nodes, edges)
