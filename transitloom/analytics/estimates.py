"""Nationwide statistics from mergeable sketches, whose size is independent of group size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.functions.columns import exprs
from transitloom.functions.parsing import hour_of_day
from transitloom.functions.text import slugify
from transitloom.model import ROUTE_KEY, STATION_KEY
from transitloom.relational import union_by_name
from transitloom.scratch import materialize


def approx_distinct_supply(timetable: DataFrame, precision: int = 14) -> DataFrame:
    """Count calls and estimate distinct stations and trips per mode and hour, per mode, and overall.

    Subtotals merge the hourly HyperLogLog sketches, so every call is hashed once. The default precision
    gives a standard error under 1%.
    """
    id_cols = {"stations": "station_id", "trips": "trip_id"}
    sketches = (
        f"hll_sketch_agg(xxhash64(dataset_id, {col}), {precision}) AS {name}"
        for name, col in id_cols.items()
    )
    estimates = (
        f"hll_sketch_estimate(hll_union_agg({name})) AS approx_{name}"
        for name in id_cols
    )
    return (
        timetable.filter("departure_s IS NOT NULL")
        .groupBy("mode", hour_of_day("departure_s").alias("hour"))
        .agg(*exprs("count(*) AS n_calls", *sketches))
        .rollup("mode", "hour")
        .agg(*exprs("sum(n_calls) AS n_calls", *estimates))
    )


def approx_speed_quantiles(legs: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p10, p50 and p90 of `trip_legs` speeds per mode and hour, with relative rank error 1/`accuracy`."""
    quantiles = f"approx_percentile(3.6D * metres / run_s, array(0.1, 0.5, 0.9), {accuracy}) AS kmh"
    return (
        legs.filter("run_s > 0 AND metres IS NOT NULL")
        .groupBy("mode", hour_of_day("depart_s").alias("hour"))
        .agg(*exprs("count(*) AS n_legs", quantiles))
        .selectExpr(
            "mode",
            "hour",
            "n_legs",
            "kmh[0] AS p10_kmh",
            "kmh[1] AS p50_kmh",
            "kmh[2] AS p90_kmh",
        )
    )


def frequent_name_tokens(stops: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the tokens that make up at least `min_share` of all `n_tokens` tokens in `clean_stops` names.

    Partial aggregation before the shuffle makes exact counts as cheap as a sketch.
    """
    counts = materialize(
        stops.select(slugify("stop_name").alias("slug"))
        .selectExpr("explode(split(slug, ' ')) AS token")
        .filter("token != ''")
        .groupBy("token")
        .agg(F.expr("count(*) AS approx_count"))
    )
    total = counts.selectExpr("sum(approx_count)").scalar()
    return counts.withColumn("n_tokens", total).filter(
        f"approx_count >= {min_share} * n_tokens"
    )


def approx_station_reach(
    timetable: DataFrame, max_rides: int = 3, precision: int = 13
) -> DataFrame:
    """Estimate how many stations are reachable from each station within n rides, as `reach_1`, `reach_2`, etc.

    HyperLogLog sketches are propagated between routes and their stations, so the cost scales with the
    number of station-route pairs rather than the number of stations reached.
    """
    edges = materialize(
        timetable.selectExpr(*STATION_KEY, "route_id").distinct()
    ).dropna()

    def propagate_sketches(
        sketches: DataFrame, src_key: Sequence[str], dst_key: Sequence[str]
    ) -> DataFrame:
        return (
            edges.join(sketches, [*src_key])
            .groupBy(*dst_key)
            .agg(F.expr("hll_union_agg(sketch) AS sketch"))
        )

    ride_counts = range(1, max_rides + 1)
    routes = edges.groupBy(*ROUTE_KEY).agg(
        F.expr(f"hll_sketch_agg(xxhash64(station_id), {precision}) AS sketch")
    )
    estimates = []
    for rides in ride_counts:
        stations = propagate_sketches(routes, ROUTE_KEY, STATION_KEY)
        estimates.append(
            stations.selectExpr(
                *STATION_KEY,
                f"{rides} AS rides",
                "hll_sketch_estimate(sketch) AS reach",
            )
        )
        routes = propagate_sketches(stations, STATION_KEY, ROUTE_KEY)
    cumulative_max_aggs = (
        f"max(reach) FILTER (WHERE rides <= {rides}) AS reach_{rides}"
        for rides in ride_counts
    )
    return (
        union_by_name(estimates).groupBy(*STATION_KEY).agg(*exprs(*cumulative_max_aggs))
    )
