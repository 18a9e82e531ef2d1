"""Tests for model accuracy on the test split, reproducibility and label leakage."""

from collections import Counter, defaultdict
from hashlib import md5
from itertools import combinations
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import MONDAY
from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.support.network import metres
from transitloom.analytics import models
from transitloom.analytics.service import station_hourly_profile
from transitloom.analytics.training import assign_train_test_split
from transitloom.operators.timetable import trip_legs
from transitloom.queries.inputs import load_timetable, load_typed_stops


@pytest.fixture(scope="module")
def timetable(spark, data_root):
    return load_timetable(spark, str(data_root / "sf0.1"), MONDAY).checkpoint()


@pytest.fixture(scope="module")
def legs(timetable):
    return trip_legs(timetable).checkpoint()


@pytest.fixture(scope="module")
def awkward_timetable(spark, awkward_dir):
    return load_timetable(spark, awkward_dir, MONDAY).checkpoint()


def compute_class_recalls(
    rows: list[dict], label_column: str, predict, least: int
) -> list[float]:
    test_rows = [row for row in rows if row["split"] == "test"]
    frequent_labels = [
        label
        for label, count in Counter(row[label_column] for row in test_rows).items()
        if count >= least
    ]
    return [
        mean(predict(row) == label for row in test_rows if row[label_column] == label)
        for label in frequent_labels
    ]


def overwrite_test_route_column(legs_df, column: str, value_expr: str):
    is_test = assign_train_test_split("true", "route_id") == "test"
    return legs_df.withColumn(
        column, F.when(is_test, F.expr(value_expr)).otherwise(F.col(column))
    ).repartition(3)


def test_route_mode_model_meets_recall_threshold_without_label_leakage(legs):
    rows = collect_dicts(models.predict_route_mode(legs))
    for row in rows:
        is_test = (
            md5(f"{row['dataset_id']}|{row['route_id']}".encode()).hexdigest()[0]
            in "0123"
        )
        assert row["split"] == (
            "unlabelled"
            if row["mode"] == "non renseigné"
            else "test" if is_test else "train"
        )
    recalls = compute_class_recalls(
        rows, "mode", lambda row: row["predicted_mode"], least=10
    )
    assert len(recalls) > 2 and mean(recalls) >= 0.6

    relabelled_df = overwrite_test_route_column(
        legs, "mode", "IF(mode = 'non renseigné', mode, 'métro')"
    )
    rows_without_label = (
        {name: value for name, value in row.items() if name != "mode"} for row in rows
    )
    assert_same_rows(
        collect_dicts(models.predict_route_mode(relabelled_df).drop("mode")),
        rows_without_label,
    )


def test_run_time_model_beats_median_baseline(legs):
    rows = collect_dicts(
        models.predict_run_times(legs).select("run_s", "split", "predicted_s")
    )
    assert len(rows) == legs.filter("metres IS NOT NULL").count()
    baseline = median(row["run_s"] for row in rows if row["split"] == "train")
    test_rows = [row for row in rows if row["split"] == "test"]
    median_abs_error = median(
        abs(row["predicted_s"] - row["run_s"]) for row in test_rows
    )
    assert median_abs_error <= 0.7 * median(
        abs(baseline - row["run_s"]) for row in test_rows
    )


def test_run_time_predictions_are_positive_and_independent_of_test_labels(
    awkward_timetable,
):
    legs_df = trip_legs(awkward_timetable)
    columns = ("dataset_id", "trip_id", "seq", "predicted_s")
    predictions = collect_sorted_tuples(models.predict_run_times(legs_df), *columns)
    assert all(0 < row[-1] < float("inf") for row in predictions)
    relabelled_df = overwrite_test_route_column(legs_df, "run_s", "7 * run_s")
    assert (
        collect_sorted_tuples(models.predict_run_times(relabelled_df), *columns)
        == predictions
    )


def test_same_station_model_meets_recall_threshold(spark, data_root):
    rows = collect_dicts(
        models.predict_same_station(load_typed_stops(spark, str(data_root / "sf0.1")))
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    recalls = compute_class_recalls(
        rows, "same_station", lambda row: row["score"] >= 0.5, least=100
    )
    assert len(recalls) == 2 and min(recalls) >= 0.85


def test_all_nearby_leaf_stop_pairs_are_scored_deterministically(spark, awkward_dir):
    stops_df = load_typed_stops(spark, awkward_dir)
    rows = sorted(
        collect_sorted_tuples(
            stops_df, "dataset_id", "stop_id", "station_id", "latitude", "longitude"
        )
    )
    parent_keys = {
        (feed_id, station_id)
        for feed_id, stop_id, station_id, *_ in rows
        if station_id != stop_id
    }
    leaf_stops = [
        row for row in rows if row[3] is not None and row[:2] not in parent_keys
    ]
    expected = [
        (*a[:2], b[1], None if a[1] == a[2] or b[1] == b[2] else a[2] == b[2])
        for a, b in combinations(leaf_stops, 2)
        if a[0] == b[0] and metres(a[3:], b[3:]) <= 400
    ]
    scored_pairs = collect_sorted_tuples(models.predict_same_station(stops_df))
    assert [row[:4] for row in scored_pairs] == sorted(expected, key=str)
    assert (
        collect_sorted_tuples(models.predict_same_station(stops_df.repartition(5)))
        == scored_pairs
    )


def test_predictions_are_null_without_training_data(
    spark, awkward_timetable, awkward_dir
):
    legs_df = trip_legs(awkward_timetable).withColumns(
        {"mode": F.lit("non renseigné"), "run_s": F.lit(0)}
    )
    parentless_stops_df = load_typed_stops(spark, awkward_dir).withColumn(
        "station_id", F.col("stop_id")
    )
    assert set(
        collect_sorted_tuples(models.predict_route_mode(legs_df), "predicted_mode")
    ) == {(None,)}
    assert set(
        collect_sorted_tuples(models.predict_run_times(legs_df), "predicted_s")
    ) == {(None,)}
    assert set(
        collect_sorted_tuples(models.predict_same_station(parentless_stops_df), "score")
    ) == {(None,)}


def test_station_clusters_are_compact_and_deterministic(timetable):
    profile_df = station_hourly_profile(timetable).checkpoint()
    shares_by_station = defaultdict(lambda: np.zeros(24))
    for row in collect_dicts(profile_df):
        shares_by_station[row["dataset_id"], row["station_id"]][row["hour"]] = row[
            "share"
        ]
    rows = collect_dicts(models.station_profile_clusters(profile_df))
    vectors = np.array(
        [shares_by_station[row["dataset_id"], row["station_id"]] for row in rows]
    )
    cluster_ids, assignments = np.unique(
        [row["cluster_no"] for row in rows], return_inverse=True
    )
    centroids = np.array(
        [
            vectors[assignments == cluster].mean(axis=0)
            for cluster in range(len(cluster_ids))
        ]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), assignments]

    assert len(rows) == len(shares_by_station) and set(cluster_ids) <= set(range(6))
    assert np.allclose([row["distance"] for row in rows], assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.95
    assert (assigned_distances**2).sum() <= 0.8 * (
        (vectors - vectors.mean(axis=0)) ** 2
    ).sum()
    repartitioned_rows = collect_sorted_tuples(
        models.station_profile_clusters(profile_df.repartition(3)).drop("distance")
    )
    assert repartitioned_rows == sorted(
        (tuple(row.values())[:3] for row in rows), key=str
    )


def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark):
    schema = "dataset_id string, station_id string, hour int, share double"
    profile_df = spark.createDataFrame(
        [("f", "a", 7, 1.0), ("f", "b", 7, 1.0), ("f", "c", 23, 1.0)], schema
    )
    (*_, cluster_a, _), (*_, cluster_b, _), (*_, cluster_c, distance) = (
        collect_sorted_tuples(models.station_profile_clusters(profile_df))
    )
    assert cluster_a == cluster_b != cluster_c and distance == 0
    assert models.station_profile_clusters(profile_df.limit(0)).isEmpty()
