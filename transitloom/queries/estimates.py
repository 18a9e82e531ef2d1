"""Queries based on probabilistic sketches and machine learning models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from transitloom.analytics import estimates, models
from transitloom.analytics.service import station_hourly_profile
from transitloom.operators.timetable import trip_legs
from transitloom.queries import DEFAULT_RUN_DATE
from transitloom.queries.inputs import (
    load_timetable,
    load_timetable_by_trip,
    load_typed_stops,
)


def approx_distinct_supply(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return approximate distinct counts of active stations and trips per mode and hour."""
    return estimates.approx_distinct_supply(load_timetable(spark, data_dir, day))


def approx_speed_quantiles(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return approximate quantiles of scheduled speed per mode and hour."""
    return estimates.approx_speed_quantiles(
        trip_legs(load_timetable_by_trip(spark, data_dir, day))
    )


def frequent_name_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent tokens in stop names, as candidate stopwords and abbreviations."""
    return estimates.frequent_name_tokens(load_typed_stops(spark, data_dir))


def approx_station_reach(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Estimate the number of stations reachable from each station in one, two and three rides."""
    return estimates.approx_station_reach(load_timetable(spark, data_dir, day))


def predict_route_mode(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Predict each route's mode from its timetable and geometry."""
    return models.predict_route_mode(
        trip_legs(load_timetable_by_trip(spark, data_dir, day))
    )


def predict_run_times(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Predict each leg's travel time from distance, mode and time of day."""
    return models.predict_run_times(
        trip_legs(load_timetable_by_trip(spark, data_dir, day))
    )


def predict_same_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that two nearby stops belong to the same station."""
    return models.predict_same_station(load_typed_stops(spark, data_dir))


def station_profile_clusters(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Cluster stations by their hourly service profile."""
    return models.station_profile_clusters(
        station_hourly_profile(load_timetable(spark, data_dir, day))
    )
