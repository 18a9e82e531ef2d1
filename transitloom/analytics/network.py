"""Graph analytics on one day's station network. Every function takes the result of `day_timetable`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.analytics.components import connected_components
from transitloom.analytics.proximity import proximity_links
from transitloom.analytics.stations import WALKING_DISTANCE_M, node_name
from transitloom.functions.columns import exprs
from transitloom.model import STATION_KEY
from transitloom.operators.timetable import TRIP_WINDOW_SPEC
from transitloom.relational import partitioned, union_by_name
from transitloom.scratch import materialize, store

_STEPS_PER_CHECKPOINT = 5


def _count_transitions(timetable: DataFrame, *station_cols: str) -> DataFrame:
    """Count transitions from each station to `next_station`, which is null at trip ends and for self-loops."""
    next_station = f"nullif(lead(station_id) OVER ({TRIP_WINDOW_SPEC}), station_id) AS next_station"
    return (
        timetable.selectExpr("*", next_station)
        .groupBy(*STATION_KEY, *station_cols, "next_station")
        .count()
    )


def network_components(
    timetable: DataFrame, walk_m: float = WALKING_DISTANCE_M
) -> DataFrame:
    """Find each station's connected component over ride and walking edges, labelled by its smallest station key."""
    transitions = materialize(_count_transitions(timetable, "latitude", "longitude"))
    node = f"{node_name('station_id')} AS node"
    stations = transitions.selectExpr(
        *STATION_KEY, "latitude", "longitude", node
    ).distinct()
    ride_edges = transitions.selectExpr(
        node, f"{node_name('next_station')} AS other_node"
    )
    edges = ride_edges.union(proximity_links(stations, walk_m))
    members = materialize(
        connected_components(stations, edges).selectExpr(*STATION_KEY, "component")
    )
    components = members.groupBy("component").agg(
        *exprs("min(struct(dataset_id, station_id)) AS head", "count(*) AS n_stations")
    )
    return members.join(components, "component").selectExpr(
        *STATION_KEY,
        "head.dataset_id AS component_dataset_id",
        "head.station_id AS component_station_id",
        "n_stations",
    )


def station_pagerank(
    timetable: DataFrame, n_steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each station's PageRank `score` within its feed, with edges weighted by the day's leg count.

    Teleport and dangling-node mass is redistributed uniformly over the feed. A score is therefore a weighted
    sum of the mass reaching the station from a uniform distribution in 0, 1, 2 and more hops. Each step takes
    one join, and the weights are derived from each feed's totals at the end, since its scores sum to 1.
    """
    transitions = materialize(_count_transitions(timetable))
    stations = transitions.groupBy(*STATION_KEY).agg(
        F.expr("sum(IF(next_station IS NULL, 0, count)) AS outgoing")
    )
    ride_edges = transitions.filter("next_station IS NOT NULL").join(
        stations, [*STATION_KEY]
    )
    # A self-loop with a null share carries forward each station's mass columns since the last checkpoint.
    edges = ride_edges.selectExpr(
        *STATION_KEY, "next_station", f"{damping}D * count / outgoing AS share"
    ).union(stations.selectExpr(*STATION_KEY, "station_id", "NULL"))
    mass = stations.selectExpr(*STATION_KEY, "1D AS after_0")
    mass_cols = [f"after_{hops}" for hops in range(n_steps + 1)]
    checkpoints, n_saved_cols = [mass], 1
    with partitioned(materialize(edges), STATION_KEY) as edges:
        for step in range(1, n_steps + 1):
            carry_aggs = (
                f"max(IF(share IS NULL, {name}, NULL)) AS {name}"
                for name in mass_cols[n_saved_cols:step]
            )
            mass = (
                edges.join(mass, [*STATION_KEY])
                .groupBy("dataset_id", F.expr("next_station AS station_id"))
                .agg(
                    *exprs(
                        *carry_aggs,
                        f"coalesce(sum(share * after_{step - 1}), 0) AS after_{step}",
                    )
                )
            )
            if (n_steps - step) % _STEPS_PER_CHECKPOINT == 0:
                mass, n_saved_cols = materialize(mass), step + 1
                checkpoints.append(mass)

    mass = materialize(
        union_by_name(checkpoints)
        .groupBy(*STATION_KEY)
        .agg(*(F.max(name).alias(name) for name in mass_cols))
    )
    teleport = f"(1 - {_dot_product('weights', 'slice(totals, 2, size(weights))')}) / totals[0]"
    weights = f"aggregate(totals, CAST(array() AS array<double>), (weights, _) -> array({teleport}) || weights)"
    feeds = mass.groupBy("dataset_id").agg(
        F.array(*map(F.sum, mass_cols)).alias("totals")
    )
    feeds = store(feeds.selectExpr("dataset_id", f"{weights} AS weights"))
    score = _dot_product("weights", f"array({', '.join(mass_cols)})")
    return mass.join(feeds, "dataset_id").selectExpr(*STATION_KEY, f"{score} AS score")


def _dot_product(left: str, right: str) -> str:
    return f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (total, term) -> total + term)"
