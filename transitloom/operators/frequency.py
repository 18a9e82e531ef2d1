"""Compute morning-peak frequencies and on-demand flags in a single pass over the stop times.

A route's frequency at a station is its maximum number of peak calls per platform and stop sequence.
Taking the maximum avoids double-counting the two directions, or the two ends of a loop.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitloom.functions.columns import exprs
from transitloom.functions.parsing import clock_hour
from transitloom.model import WEEKDAYS, Day, Feeds
from transitloom.operators.calendar import Period, service_days
from transitloom.operators.events import (
    STATION_ATTRIBUTES,
    platforms,
    route_variants,
    trip_routes,
)

# The morning peak lasts from 07:00:00 to 08:59:59.
PEAK_HOURS = (7, 8)

_ON_DEMAND_CONDITION = "drop_off_type <=> '2'"


def is_peak_call(peak_hours: Sequence[int] = PEAK_HOURS) -> Column:
    """Return a predicate for stop times that arrive in peak hours with a regular pickup or drop-off (no booking)."""
    is_regular = F.expr(
        "coalesce(pickup_type, '0') = '0' OR coalesce(drop_off_type, '0') = '0'"
    )
    return is_regular & clock_hour("arrival_time").isin(*peak_hours)


def mark_peak_calls(
    stop_times: DataFrame, key: Sequence[str], peak_hours: Sequence[int] = PEAK_HOURS
) -> DataFrame:
    """Project stop times to the columns needed to compute frequencies.

    Only peak calls need to stay distinct, so `peak_position` and `peak_call` are null for all others.
    Partial aggregation can then collapse those others to one row per route and stop before the shuffle.
    """
    return stop_times.withColumn("in_peak", is_peak_call(peak_hours)).selectExpr(
        *key,
        "trip_id",
        "stop_id",
        f"{_ON_DEMAND_CONDITION} AS on_demand",
        "IF(in_peak, stop_sequence, NULL) AS peak_position",
        "IF(in_peak, struct(trip_id, arrival_time, pickup_type, drop_off_type), NULL) AS peak_call",
    )


def _platform_counts(feeds: Feeds, day: Day, peak_hours: Sequence[int]) -> DataFrame:
    return (
        mark_peak_calls(feeds["stop_times"], feeds.key, peak_hours)
        .join(trip_routes(feeds, day), [*feeds.key, "trip_id"])
        .groupBy(*feeds.key, "route_id", "stop_id", "peak_position")
        .agg(
            *exprs(
                "count(DISTINCT peak_call) AS n_peak",
                "bool_and(on_demand) AS all_on_demand",
                "bool_or(on_demand) AS any_on_demand",
            )
        )
    )


def station_route_pairs(
    feeds: Feeds, day: Day, peak_hours: Sequence[int] = PEAK_HOURS
) -> DataFrame:
    """Return one row per station and route with a stop event on `day`.

    Each row has the station's attributes, flags for whether all or any calls are on demand, and
    `n_peak`, the frequency before weighting by the route's row count in `route_agencies`.
    """
    return (
        _platform_counts(feeds, day, peak_hours)
        .join(platforms(feeds), [*feeds.key, "stop_id"])
        .groupBy(*feeds.key, "station_id", "route_id", *STATION_ATTRIBUTES)
        .agg(
            *exprs(
                "max(n_peak * stop_copies) AS n_peak",
                "bool_and(all_on_demand) AS all_on_demand",
                "bool_or(any_on_demand) AS any_on_demand",
            )
        )
    )


def max_platform_frequency(
    counts: DataFrame, stops: DataFrame, variants: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Aggregate `n_peak` per route, stop and stop sequence into `freq_ppm_max` per station, route and route type.

    `stops` and `variants` are the results of `platforms` and `route_variants`.
    """
    return (
        counts.join(stops, [*key, "stop_id"])
        .join(variants, [*key, "route_id"])
        .groupBy(*key, "station_id", "route_id", "route_type")
        .agg(F.expr("max(n_peak * stop_copies * route_copies) AS freq_ppm_max"))
    )


def peak_frequency(
    feeds: Feeds, day: Day, peak_hours: Sequence[int] = PEAK_HOURS
) -> DataFrame:
    """Compute `freq_ppm_max` per station, route and raw route type served on `day`; 0 if only served off-peak."""
    counts = _platform_counts(feeds, day, peak_hours)
    return max_platform_frequency(
        counts, platforms(feeds), route_variants(feeds), feeds.key
    )


def weekly_peak_frequency(
    feeds: Feeds, start_date: date, peak_hours: Sequence[int] = PEAK_HOURS
) -> DataFrame:
    """Compute `freq_mon` to `freq_sun` for the seven days from `start_date`; null on days with no calls.

    Each trip's active weekdays are encoded as a bitmask, so the stop times are scanned once, not seven times.
    """
    key = feeds.key
    freq_cols = [f"freq_{weekday[:3]}" for weekday in WEEKDAYS]
    services = (
        service_days(feeds, Period.starting(start_date, len(WEEKDAYS)))
        .groupBy(*key, "service_id")
        .agg(F.expr("bit_or(shiftleft(1, weekday(service_date))) AS days"))
    )
    trips = (
        feeds["trips"]
        .join(services, [*key, "service_id"])
        .groupBy(*key, "trip_id", "route_id")
        .agg(F.expr("bit_or(days) AS days"))
    )
    daily_count_exprs = (
        f"sum(int(peak_call IS NOT NULL)) FILTER (WHERE bit_get(days, {bit}) = 1) AS {name}"
        for bit, name in enumerate(freq_cols)
    )
    return (
        mark_peak_calls(feeds["stop_times"], key, peak_hours)
        .join(trips, [*key, "trip_id"])
        .drop("trip_id", "on_demand")
        .distinct()
        .groupBy(*key, "route_id", "stop_id", "peak_position")
        .agg(*exprs(*daily_count_exprs))
        .join(platforms(feeds), [*key, "stop_id"])
        .join(route_variants(feeds), [*key, "route_id"])
        .groupBy(*key, "station_id", "route_id")
        .agg(
            *exprs(
                *(
                    f"max({name} * stop_copies * route_copies) AS {name}"
                    for name in freq_cols
                )
            )
        )
    )


def on_demand_flags(calls: DataFrame, key: Sequence[str]) -> DataFrame:
    """Aggregate `all_on_demand` and `any_on_demand` into each route's `ligne_ad` and `ligne_ad_partiel`."""
    return calls.groupBy(*key, "route_id").agg(
        *exprs(
            "bool_and(all_on_demand) AS ligne_ad",
            "bool_or(any_on_demand) AND NOT bool_and(all_on_demand) AS ligne_ad_partiel",
        )
    )


def on_demand_routes(feeds: Feeds, day: Day) -> DataFrame:
    """Flag whether all or only some drop-offs require booking, for each route with a stop event on `day`."""
    calls = (
        feeds["stop_times"]
        .join(trip_routes(feeds, day), [*feeds.key, "trip_id"])
        .groupBy(*feeds.key, "route_id", "stop_id")
        .agg(
            *exprs(
                f"bool_and({_ON_DEMAND_CONDITION}) AS all_on_demand",
                f"bool_or({_ON_DEMAND_CONDITION}) AS any_on_demand",
            )
        )
        .join(feeds["stops"], [*feeds.key, "stop_id"], "left_semi")
    )
    return on_demand_flags(calls, feeds.key).join(
        feeds["routes"], [*feeds.key, "route_id"], "left_semi"
    )
