"""Content-based duplicate detection for trips, routes and whole networks."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.functions.columns import exprs
from transitloom.functions.text import reduce_name
from transitloom.model import ROUTE_KEY, TRIP_KEY
from transitloom.operators.national import STATION_LINE_KEY, grid_cell
from transitloom.relational import salt_skewed_join
from transitloom.scratch import materialize

# Routes with more station names than this use single names as blocking keys, to avoid generating too many pairs.
_MAX_NAMES_TO_PAIR = 40
# Blocking keys with more name sets than this are salted across several tasks.
_SETS_PER_SHARE = 1_000


def duplicate_trips(timetable: DataFrame) -> DataFrame:
    """Find the day's duplicate trips and map each to the canonical copy to keep.

    Duplicates match on mode, call count, start and end times, terminus names and approximate origin.
    """
    endpoint_cols = {
        "depart_s": F.expr("origin.departure_s"),
        "arrive_s": F.expr("destination.arrival_s"),
        "origin_name": reduce_name("origin.station_name"),
        "destination_name": reduce_name("destination.station_name"),
        "area_lat": F.expr("floor(origin.latitude * 10)"),
        "area_lon": F.expr("floor(origin.longitude * 10)"),
    }
    dedup_key = ["mode", "n_calls", *endpoint_cols]
    trips = materialize(
        timetable.groupBy(*TRIP_KEY, "mode")
        .agg(
            *exprs(
                "count(*) AS n_calls",
                "min_by(struct(departure_s, station_name, latitude, longitude), seq) AS origin",
                "max_by(struct(arrival_s, station_name), seq) AS destination",
            )
        )
        .filter("n_calls >= 2")
        .withColumns(endpoint_cols)
        .selectExpr(*TRIP_KEY, *dedup_key)
        .dropna()
    )
    duplicate_groups = (
        trips.groupBy(*dedup_key)
        .agg(*exprs("min(struct(dataset_id, trip_id)) AS kept", "count(*) AS n_copies"))
        .filter("n_copies > 1")
    )
    return trips.join(duplicate_groups, dedup_key).selectExpr(
        *TRIP_KEY,
        "kept.dataset_id AS kept_dataset_id",
        "kept.trip_id AS kept_trip_id",
        "n_copies",
    )


def feed_overlap(station_routes: DataFrame) -> DataFrame:
    """For each ordered pair of feeds sharing lines at stations, compute the containment of the first in the second.

    Shared elements are pre-aggregated by the set of feeds that publish them. Pairs are generated once per
    set rather than once per element, and every generated pair appears in the result.
    """
    footprints = materialize(
        station_routes.selectExpr(
            "dataset_id",
            *STATION_LINE_KEY,
            f"{grid_cell('latitude')} AS lat",
            f"{grid_cell('longitude')} AS lon",
        )
        .dropna()
        .distinct()
    )
    feed_sizes = footprints.groupBy("dataset_id").count()
    return (
        footprints.groupBy(*STATION_LINE_KEY, "lat", "lon")
        .agg(F.expr("sort_array(collect_list(dataset_id)) AS publishers"))
        .filter("size(publishers) > 1")
        .groupBy("publishers")
        .count()
        .selectExpr("*", "explode(publishers) AS dataset_id")
        .repartition("dataset_id")
        .selectExpr("dataset_id", "explode(publishers) AS other_dataset_id", "count")
        .filter("dataset_id != other_dataset_id")
        .groupBy("dataset_id", "other_dataset_id")
        .agg(F.expr("sum(count) AS n_shared"))
        .join(feed_sizes.toDF("dataset_id", "n_own"), "dataset_id")
        .join(feed_sizes.toDF("other_dataset_id", "n_other"), "other_dataset_id")
        .selectExpr(
            "dataset_id",
            "other_dataset_id",
            "n_own",
            "n_other",
            "n_shared",
            "n_shared / n_own AS containment",
        )
    )


def similar_routes(
    timetable: DataFrame, min_jaccard: float = 0.6, min_names: int = 4
) -> DataFrame:
    """Find all cross-feed route pairs whose sets of normalised station names meet the Jaccard threshold."""
    route_station_names = materialize(
        timetable.selectExpr(*ROUTE_KEY, "station_name")
        .distinct()
        .select(*ROUTE_KEY, reduce_name("station_name").alias("name"))
        .filter("name != ''")
        .distinct()
    )
    routes = materialize(
        route_station_names.join(route_station_names.groupBy("name").count(), "name")
        .groupBy(*ROUTE_KEY)
        .agg(F.expr("sort_array(collect_list(struct(count, name))).name AS names"))
        .filter(f"size(names) >= {min_names}")
        .selectExpr("*", "unhex(md5(to_json(names))) AS set_id")
    )
    matches = _find_similar_sets(
        materialize(routes.selectExpr("set_id", "names").distinct()),
        min_jaccard,
        min_names,
    )
    others = routes.selectExpr(
        "set_id AS other_set_id",
        "dataset_id AS other_dataset_id",
        "route_id AS other_route_id",
    )
    return (
        matches.join(routes, "set_id")
        # Filter feed pairs before joining routes, so that duplicates within one feed are never paired.
        .join(others.drop("other_route_id").distinct(), "other_set_id")
        .filter("dataset_id < other_dataset_id")
        .join(others, ["other_set_id", "other_dataset_id"])
        .selectExpr(
            *ROUTE_KEY, "other_dataset_id", "other_route_id", "n_shared", "jaccard"
        )
    )


def _find_similar_sets(sets: DataFrame, min_jaccard: float, min_size: int) -> DataFrame:
    """Run an exact Jaccard similarity self-join on distinct sets whose `names` are sorted by ascending frequency.

    Uses prefix filtering: similar sets differ in a bounded number of names, so they must share one name in
    their prefixes, and two if the prefixes are extended by one. Only those sets are compared, so very common
    names generate no candidates. Name pairs are far more selective blocking keys and are used for small sets.
    """
    max_paired_size = (
        _MAX_NAMES_TO_PAIR if math.ceil(min_jaccard * min_size) >= 2 else 0
    )
    max_missing = f"int(size - ceil({min_jaccard} * size))"
    single_keys = (
        f"transform(slice(names, 1, {max_missing} + 1), name -> xxhash64(name))"
    )
    pair_keys = f"""flatten(transform(slice(names, 1, {max_missing} + 2),
        (name, i) -> transform(slice(names, 1, i), rarer -> xxhash64(rarer, name))))"""
    keys = f"""concat(
        IF(size <= {max_paired_size}, {pair_keys}, array()), IF(size > {min_jaccard} * {max_paired_size}, {single_keys}, array()))"""
    left = sets.selectExpr("*", "size(names) AS size").selectExpr(
        "set_id", "size", f"explode_outer({keys}) AS key"
    )
    right = left.toDF("other_set_id", "other_size", "key")
    left, right = salt_skewed_join(left, right, ["key"], ["set_id"], _SETS_PER_SHARE)
    return (
        left.join(right, ["key", "share"])
        .filter(
            f"least(size, other_size) >= {min_jaccard} * greatest(size, other_size)"
        )
        .selectExpr("set_id", "other_set_id", "size + other_size AS total_size")
        .distinct()
        .join(sets, "set_id")
        .join(sets.toDF("other_set_id", "other_names"), "other_set_id")
        .selectExpr(
            "*", "bigint(size(array_intersect(names, other_names))) AS n_shared"
        )
        .filter(f"n_shared >= {min_jaccard} * (total_size - n_shared)")
        .selectExpr(
            "set_id",
            "other_set_id",
            "n_shared",
            "n_shared / (total_size - n_shared) AS jaccard",
        )
    )
