"""Models that impute missing feed data. Each is fitted on a training split and is reproducible."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.analytics.proximity import pairs_within
from transitloom.analytics.training import (
    SEED,
    classify,
    assign_train_test_split,
    repartition_deterministically,
)
from transitloom.concurrency import run_concurrently
from transitloom.functions.columns import exprs
from transitloom.functions.modes import UNKNOWN_MODE
from transitloom.functions.parsing import hour_of_day
from transitloom.functions.text import reduce_name, slugify
from transitloom.model import ROUTE_KEY, STATION_KEY, STOP_KEY, TRIP_KEY
from transitloom.operators.timetable import TRIP_WINDOW_SPEC, add_trip_end_flags
from transitloom.scratch import materialize

# Braking and accelerating at a stop take about as long as covering this distance.
_STOPPING_COST_M = 100
_MIN_LEGS_PER_ESTIMATE = 30
_K_MEANS_STARTS = 3


def predict_route_mode(legs: DataFrame) -> DataFrame:
    """Predict each route's mode from the speed, spacing, dwell times and frequency of its `trip_legs`."""
    dwell = f"depart_s - lag(arrive_s) OVER ({TRIP_WINDOW_SPEC}) AS dwell_s"
    # Round to integers so that each median works on a small histogram, however many legs a route has.
    feature_exprs = (
        "median(IF(run_s > 0, rint(20 * ln(1 + metres / run_s)), NULL))",
        "median(rint(20 * ln(1 + metres)))",
        "median(dwell_s)",
        "count_if(is_first)",
        "count(*) / count_if(is_first)",
        "min(depart_s)",
        "max(depart_s)",
    )
    features = ", ".join(f"coalesce(double({expr}), -1)" for expr in feature_exprs)
    routes = materialize(
        add_trip_end_flags(legs)
        .selectExpr("*", dwell)
        .groupBy(*ROUTE_KEY, "mode")
        .agg(F.expr(f"array({features}) AS features"))
        .withColumn(
            "split", assign_train_test_split(f"mode != '{UNKNOWN_MODE}'", "route_id")
        )
    )
    return classify(routes, ROUTE_KEY, "mode").selectExpr(
        *ROUTE_KEY, "mode", "split", "predicted AS predicted_mode"
    )


def predict_run_times(legs: DataFrame) -> DataFrame:
    """Predict the run time of each `trip_legs` row with a known distance from its distance, mode and hour.

    The model is the median pace of training legs with the same distance band, mode and hour. Groups with
    too few samples fall back to dropping the hour, then the mode, then the band. Medians are robust to
    outliers and can be fitted in one aggregation.
    """
    feature_cols = ["band", "mode", "hour"]
    legs = materialize(
        legs.filter("metres IS NOT NULL").select(
            *exprs(
                *TRIP_KEY,
                "seq",
                "run_s",
                "mode",
                f"metres + {_STOPPING_COST_M} AS effort",
            ),
            F.expr(f"floor(4 * ln(metres + {_STOPPING_COST_M})) AS band"),
            hour_of_day("depart_s").alias("hour"),
            assign_train_test_split("run_s > 0", "route_id").alias("split"),
        )
    )
    # At most 50 bands, 6 modes and 24 hours: small enough to broadcast at any scale.
    paces = materialize(
        legs.filter("split = 'train'")
        .groupBy(
            *feature_cols, F.expr("rint(100 * ln(run_s / effort)) / 100 AS log_pace")
        )
        .count()
        .rollup(*feature_cols)
        .agg(
            *exprs(
                "exp(percentile(log_pace, 0.5, count)) AS pace",
                "sum(count) AS legs",
                "grouping_id() AS ignored",
            )
        )
        .filter(f"legs >= {_MIN_LEGS_PER_ESTIMATE} OR band IS NULL")
    )
    pace_cols = []
    for n_ignored in range(len(feature_cols)):
        join_key = feature_cols[: len(feature_cols) - n_ignored]
        pace_cols.append(f"pace_{n_ignored}")
        estimates = paces.filter(f"bit_count(ignored) = {n_ignored}").selectExpr(
            *join_key, f"pace AS {pace_cols[-1]}"
        )
        legs = legs.join(F.broadcast(estimates), join_key, "left")
    pace = F.coalesce(*pace_cols, paces.filter("band IS NULL").select("pace").scalar())
    return legs.select(
        *TRIP_KEY,
        "seq",
        "run_s",
        "split",
        (pace * F.col("effort")).alias("predicted_s"),
    )


def predict_same_station(stops: DataFrame, radius_m: float = 400) -> DataFrame:
    """Predict a same-station `score` for each pair of nearby `clean_stops` rows within a feed.

    Parent stops are excluded. Labels come from declared parents, while features use only names and
    coordinates, so the model generalises to feeds that declare no parents.
    """
    stops = materialize(stops)
    parents = stops.filter("station_id != stop_id").selectExpr(
        "dataset_id", "station_id AS stop_id"
    )
    leaf_stops = materialize(
        stops.join(parents, [*STOP_KEY], "left_anti")
        .withColumns({"name": reduce_name("stop_name"), "slug": slugify("stop_name")})
        .selectExpr(
            *STOP_KEY,
            "nullif(station_id, stop_id) AS parent",
            "name",
            "slug",
            "latitude",
            "longitude",
        )
    )
    feature_exprs = (
        "metres",
        "levenshtein(name, other_name) / greatest(1, length(name), length(other_name))",
        "int(slug = other_slug)",
        "int(contains(slug, other_slug) OR contains(other_slug, slug))",
        "least(length(name), length(other_name))",
    )
    pair_key = [*STOP_KEY, "other_stop_id"]
    pairs = materialize(
        pairs_within(leaf_stops, radius_m, ["stop_id"], same=["dataset_id"])
        .selectExpr(
            *pair_key,
            "parent = other_parent AS same_station",
            f"array({', '.join(f'coalesce(double({expr}), -1)' for expr in feature_exprs)}) AS features",
        )
        .withColumn(
            "split", assign_train_test_split("same_station IS NOT NULL", "stop_id")
        )
    )
    score = "IF(size(chances) = 2, chances['true'], NULL) AS score"
    return classify(pairs, pair_key, "same_station").selectExpr(
        *pair_key, "same_station", "split", score
    )


def station_profile_clusters(profile: DataFrame, n_clusters: int = 6) -> DataFrame:
    """Cluster stations with k-means on their 24 hourly shares from `station_hourly_profile`.

    `distance` is the Euclidean distance from a station's shares to its cluster centroid.
    """
    hours = range(24)
    shares = ", ".join(f"sum(IF(hour = {hour}, share, 0))" for hour in hours)
    stations = materialize(
        profile.groupBy(*STATION_KEY).agg(F.expr(f"array({shares}) AS shares"))
    )
    # Many stations have identical shares, so fit on distinct vectors weighted by their counts.
    vectors = materialize(stations.groupBy("shares").count())
    n_vectors = vectors.count()
    if n_vectors < 2:
        return stations.selectExpr(*STATION_KEY, "0 AS cluster_no", "0D AS distance")

    features = array_to_vector("shares")
    train_df = materialize(
        repartition_deterministically(vectors, ["shares"], n_vectors).withColumn(
            "features", features
        )
    )
    members = _fit_best_k_means(train_df, min(n_clusters, n_vectors)).transform(
        stations.withColumn("features", features)
    )
    centroids = members.groupBy("cluster_no").agg(
        F.expr(
            f"array({', '.join(f'avg(shares[{hour}])' for hour in hours)}) AS centre"
        )
    )
    squared_distance = " + ".join(
        f"pow(shares[{hour}] - centre[{hour}], 2)" for hour in hours
    )
    return members.join(F.broadcast(centroids), "cluster_no").selectExpr(
        *STATION_KEY, "cluster_no", f"sqrt({squared_distance}) AS distance"
    )


def _fit_best_k_means(train_df: DataFrame, n_clusters: int) -> KMeansModel:
    """Return the lowest-cost model across several seeds, since a single run can converge on a few outliers."""
    params = {
        "k": n_clusters,
        "weightCol": "count",
        "predictionCol": "cluster_no",
        "maxIter": 50,
        "tol": 1e-3,
    }
    fits = (
        partial(KMeans(seed=SEED + offset, **params).fit, train_df)
        for offset in range(_K_MEANS_STARTS)
    )
    # Round the cost so that floating-point noise from summation order can't break ties between equal fits.
    return min(
        run_concurrently(train_df.sparkSession, fits),
        key=lambda model: float(f"{model.summary.trainingCost:.8g}"),
    )
