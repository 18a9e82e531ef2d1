"""Tests for tables partitioned by feed, whose I/O cost must not be dominated by the number of feeds."""

from collections import Counter

import pytest

from tests.support.compare import collect_sorted_tuples
from transitloom.sources import per_feed
from transitloom.sources.per_feed import read_per_feed, write_per_feed

SCHEMA = "stop_id string, extra map<string, string>, dataset_id string"
FEED_IDS = (
    "007",
    "a/b",
    "../up",
    "50%",
    "%41",
    "a=b:c",
    "a+b c ",
    "é\n",
    "_hidden",
    "",
)
ROWS = [
    (stop_id, {"zone": stop_id}, feed_id)
    for feed_id in FEED_IDS
    for stop_id in ("x", "x", "", None)
]


def test_special_feed_ids_round_trip_in_spark_compatible_layout(spark, tmp_path):
    write_per_feed(spark.createDataFrame(ROWS, SCHEMA), str(tmp_path))
    assert collect_sorted_tuples(read_per_feed(spark, str(tmp_path), SCHEMA)) == sorted(
        ROWS, key=str
    )
    native_read_df = (
        spark.read.schema(SCHEMA).parquet(str(tmp_path)).fillna({"dataset_id": ""})
    )
    assert collect_sorted_tuples(native_read_df) == sorted(ROWS, key=str)


def test_small_feed_is_written_to_one_file_and_listed_only_on_executors(
    spark, tmp_path
):
    write_per_feed(spark.createDataFrame(ROWS, SCHEMA), str(tmp_path))
    assert [len([*folder.iterdir()]) for folder in tmp_path.glob("dataset_id=*")] == [
        1
    ] * len(FEED_IDS)
    assert read_per_feed(spark, str(tmp_path), SCHEMA).inputFiles() == []


def test_multi_batch_feed_round_trips_with_missing_column_as_null(spark, tmp_path):
    input_df = spark.range(45_000).selectExpr(
        "string(id) AS stop_id", "string(id % 2) AS dataset_id"
    )
    write_per_feed(input_df, str(tmp_path))
    result_df = read_per_feed(spark, str(tmp_path), SCHEMA)
    assert collect_sorted_tuples(
        result_df.filter("extra IS NULL").drop("extra")
    ) == collect_sorted_tuples(input_df)


def test_write_overwrites_all_feed_partitions(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_per_feed(spark, str(tmp_path), SCHEMA)
    for rows in (ROWS, ROWS[:1], []):
        write_per_feed(spark.createDataFrame(rows, SCHEMA), str(tmp_path))
        assert collect_sorted_tuples(
            read_per_feed(spark, str(tmp_path), SCHEMA)
        ) == sorted(rows, key=str)


def test_many_small_feeds_are_distributed_across_tasks(spark, tmp_path):
    input_df = spark.range(4_000).selectExpr(
        "'x' AS stop_id", "string(id) AS dataset_id"
    )
    write_per_feed(input_df, str(tmp_path))
    files_per_task = Counter(path.name for path in tmp_path.glob("dataset_id=*/*"))
    assert files_per_task.total() == 4_000
    assert max(files_per_task.values()) < 2_500


def test_only_large_feeds_are_split_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(per_feed, "_ROWS_PER_TASK", 100)
    rows = [
        *ROWS,
        *((str(stop_id), {"zone": "a"}, "large") for stop_id in range(1_000)),
    ]
    write_per_feed(spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    files_per_feed = Counter(
        path.parent.name for path in tmp_path.glob("dataset_id=*/*")
    )
    assert files_per_feed.pop("dataset_id=large") > 2
    assert list(files_per_feed.values()) == [1] * len(FEED_IDS)
    assert collect_sorted_tuples(read_per_feed(spark, str(tmp_path), SCHEMA)) == sorted(
        rows, key=str
    )
