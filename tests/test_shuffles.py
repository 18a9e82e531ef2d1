"""Tests for shuffle counts and partition keys of the largest tables when no table is small enough to broadcast."""

import re

import pytest

from tests.support import MONDAY
from tests.support.compare import collect_sorted_tuples
from transitloom.operators import timetable
from transitloom.queries import find_query
from transitloom.relational import partitioned
from transitloom.scratch import store_bucketed
from transitloom.sources.tables import read_feeds


class PlanCaptured(Exception):
    """Raised to stop a query early once the target plan has been captured."""


@pytest.fixture(autouse=True)
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_query_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def parse_shuffles(plan: str) -> list[tuple[list[str], list[str]]]:
    """Return the input columns and partition keys of each shuffle in the plan."""
    exchanges = re.findall(r"\) Exchange\nInput (.*)\nArguments: (.*)", plan)
    return [
        tuple(re.findall(r"(\w+)#", text) for text in exchange)
        for exchange in exchanges
    ]


@pytest.fixture
def plans_of(spark, data_root, monkeypatch):
    """Return a function that captures a query's checkpoint, write and result plans until one matches `stop_pattern`."""
    dataframe_class = type(spark.range(1))
    original_checkpoint = dataframe_class.checkpoint
    original_write = dataframe_class.write.fget

    def run_query(query_name: str, stop_pattern: str = "(?!)") -> list[str]:
        plans = []

        def capture_plan(df):
            plans.append(plan := get_query_plan(df))
            if re.search(stop_pattern, plan):
                raise PlanCaptured
            return df

        monkeypatch.setattr(
            dataframe_class,
            "checkpoint",
            lambda df: original_checkpoint(capture_plan(df)),
        )
        monkeypatch.setattr(
            dataframe_class,
            "write",
            property(lambda df: original_write(capture_plan(df))),
        )
        try:
            capture_plan(find_query(query_name)(spark, str(data_root / "sf0.001")))
        except PlanCaptured:
            pass
        return plans

    return run_query


@pytest.mark.parametrize(
    "calls_per_share",
    [200_000, 40, 2],
    ids=["whole feeds", "large feeds", "large trips"],
)
def test_partitioning_timetable_by_trip_preserves_rows(
    spark, awkward_dir, monkeypatch, calls_per_share
):
    monkeypatch.setattr(timetable, "CALLS_PER_SHARE", calls_per_share)
    args = (read_feeds(spark, awkward_dir), MONDAY, *timetable.BOARDING_COLUMNS)
    expected = collect_sorted_tuples(timetable.day_timetable(*args))
    assert (
        expected
        and collect_sorted_tuples(timetable.day_timetable(*args, by_trip=True))
        == expected
    )


def test_bucketed_table_is_not_reshuffled_on_bucket_key(spark):
    bucketed_df = store_bucketed(spark.range(6).selectExpr("id % 3 AS key"), ["key"], 4)
    counts_df = bucketed_df.join(bucketed_df, "key").groupBy("key").count()
    assert not parse_shuffles(get_query_plan(counts_df)) and collect_sorted_tuples(
        counts_df
    ) == [(0, 4), (1, 4), (2, 4)]
    assert not spark.catalog.listTables(pattern="working_*")


def test_cached_partitioned_table_is_not_reshuffled_on_join(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    n_partitions = 2 * spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.shuffle.partitions", n_partitions)
    try:
        with partitioned(
            spark.range(1000 * n_partitions).selectExpr("id AS key", "-id AS hop"),
            ["key"],
        ) as partitioned_df:
            plan = get_query_plan(
                partitioned_df.join(
                    spark.range(9).selectExpr("id % 3 AS key").groupBy("key").count(),
                    "key",
                )
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    assert "InMemoryTableScan" in plan and not re.search(
        r"Exchange\nInput .*hop#.*\n.*ENSURE_REQUIREMENTS", plan
    )


def test_timetable_changes_shuffles_records_once_with_few_feed_versions(
    spark, plans_of
):
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert (
        sum(
            "cells" in columns
            for plan in plans_of("timetable_changes")
            for columns, _ in parse_shuffles(plan)
        )
        == 1
    )
