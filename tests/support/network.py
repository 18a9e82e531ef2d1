"""A single-day timetable in plain Python, used to validate network analyses against brute-force results."""

import math
from collections import defaultdict
from random import Random

TIMETABLE_SCHEMA = (
    "dataset_id string, trip_id string, seq int, route_id string, direction_id string, mode string, stop_id string, "
    "station_id string, station_name string, latitude double, longitude double, arrival_s int, departure_s int"
)


def metres(origin: tuple[float, float], destination: tuple[float, float]) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*origin, *destination))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(min(1, math.sin((lat2 - lat1) / 2) ** 2 + lon_term)))
    )


def reference_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_node.values()))


def group_by_label(pairs) -> set[frozenset]:
    """Group (member, label) pairs by label and return the member sets."""
    groups = defaultdict(set)
    for member, label in pairs:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


class SyntheticNetwork:
    """Three synthetic feeds in one town, with null stop times, missing coordinates and non-monotonic times."""

    def __init__(self, seed: int):
        rng = Random(seed)
        coordinates = {
            (feed, f"s{station_no}"): (
                (48 + rng.random() / 40, 2 + rng.random() / 30) if station_no else None
            )
            for feed in "abc"
            for station_no in range(16)
        }
        self.rows, self.trips = [], []
        for route_no in range(18):
            feed, mode = "abc"[route_no % 3], "train" if route_no == 0 else "bus"
            route_stations = [
                (feed, f"s{rng.randrange(16)}")
                for _ in range(rng.randint(1, 3) + 2 * bool(route_no))
            ]
            for trip_no in range(5):
                departure, stop_times = rng.randrange(24_600, 31_200, 60), []
                for seq, station in enumerate(route_stations):
                    arrival = departure + rng.choice((0, 60, 120, 180, 240, 240, -60))
                    departure = arrival + rng.choice((0, 0, 0, 60, 60, -60))
                    times = (arrival, departure) if rng.random() > 0.1 else (None, None)
                    stop_times.append((station, *times))
                    ids = (
                        feed,
                        f"t{route_no}.{trip_no}",
                        3 * seq,
                        f"r{route_no}",
                        None,
                        mode,
                        station[1],
                        station[1],
                    )
                    self.rows.append(
                        (*ids, None, *(coordinates[station] or (None, None)), *times)
                    )
                self.trips.append(stop_times)
        self.stations = {
            stop_time[0] for stop_times in self.trips for stop_time in stop_times
        }
        self.rail = {stop_time[0] for stop_time in self.trips[0]}
        geolocated = [station for station in self.stations if coordinates[station]]
        distances = {
            (a, b): metres(coordinates[a], coordinates[b])
            for a in geolocated
            for b in geolocated
            if a != b
        }
        self.walks = {
            pair: distance for pair, distance in distances.items() if distance <= 300
        }

    def timed_trips(self) -> list[list[tuple]]:
        return [
            [stop_time for stop_time in stop_times if stop_time[1] is not None]
            for stop_times in self.trips
        ]
