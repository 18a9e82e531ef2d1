"""Join, deduplication and partitioning helpers shared across operators."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MIN_ROWS_PER_TASK = 1_000


def first_per_group(df: DataFrame, group_by: Sequence[str], order_by: str) -> DataFrame:
    """Keep the first row of each group, with all its columns. `group_by` and `order_by` are SQL expressions.

    Spark applies the group limit within each partition before the shuffle, so a hot key costs one row per task.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(group_by)} ORDER BY {order_by}) AS _place"
    return df.selectExpr("*", row_number_expr).filter("_place = 1").drop("_place")


def salt_skewed_join(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    join_keys: Sequence[str],
    id_cols: Sequence[str],
    rows_per_salt: int,
) -> tuple[DataFrame, DataFrame]:
    """Add a `share` salt column to both sides of a join to spread hot keys across tasks.

    Rows of `skewed_df` are salted by a hash of `id_cols`, and rows of `replicated_df` are replicated for
    every salt value. Join the results on `join_keys` and `share`.
    """
    hot_keys = (
        skewed_df.groupBy(*join_keys)
        .agg(F.expr(f"ceil(count(*) / {rows_per_salt}) AS n_shares"))
        .filter("n_shares > 1")
    )
    if hot_keys.isEmpty():
        return skewed_df.withColumn("share", F.lit(0)), replicated_df.withColumn(
            "share", F.lit(0)
        )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        # Fix the partition count: AQE would coalesce partitions by input size, ignoring the join's fan-out.
        return (
            df.join(hot_keys, [*join_keys], "left")
            .fillna({"n_shares": 1})
            .selectExpr("* EXCEPT (n_shares)", f"{salt_expr} AS share")
            .repartition(
                int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                *join_keys,
                "share",
            )
        )

    return (
        add_salt(skewed_df, f"pmod(xxhash64({', '.join(id_cols)}), n_shares)"),
        add_salt(replicated_df, "explode(sequence(0, n_shares - 1))").hint("merge"),
    )


def estimate_num_partitions(df: DataFrame, rows_per_task: int = 500_000) -> int:
    """Estimate a partition count that uses the whole cluster and lets each task sort in memory."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism, df.count() // rows_per_task
    )


def left_join_by_group(
    df: DataFrame,
    lookup_df: DataFrame,
    group_cols: Sequence[str],
    key_cols: Sequence[str],
    n_partitions: int,
) -> DataFrame:
    """Left-join `lookup_df`, which must be unique on `group_cols` plus `key_cols`, shuffling by `group_cols` only.

    A regular join also shuffles by `key_cols`. Keeping each group co-located compresses much better and avoids
    a shuffle in later window functions within a group. Each group must be small enough for a single task.
    """
    join_keys = [*group_cols, *key_cols]
    window_spec = f"PARTITION BY {', '.join(join_keys)} ORDER BY _is_entry NULLS LAST ROWS UNBOUNDED PRECEDING"
    lookup_exprs = (
        f"first({name}) OVER ({window_spec}) AS {name}"
        for name in lookup_df.columns
        if name not in join_keys
    )
    return (
        union_by_name(
            [
                df,
                lookup_df.dropna(subset=join_keys).withColumn("_is_entry", F.lit(True)),
            ]
        )
        .repartition(n_partitions, *group_cols)
        .selectExpr(*df.columns, *lookup_exprs, "_is_entry")
        .filter("_is_entry IS NULL")
        .drop("_is_entry")
    )


@contextmanager
def partitioned(
    stored_df: DataFrame, key_cols: Sequence[str], rows_per_task: int = 1_000_000
) -> Iterator[DataFrame]:
    """Cache a stored table, partitioned and sorted by `key_cols`, for iterative joins. Lost partitions are re-read."""
    spark = stored_df.sparkSession
    n_rows = stored_df.count()
    # Spark reshuffles the join side with fewer partitions, so only small tables go below the shuffle partition count.
    min_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        n_rows // _MIN_ROWS_PER_TASK,
    )
    n_partitions = max(
        spark.sparkContext.defaultParallelism, min_partitions, n_rows // rows_per_task
    )
    cached_df = (
        stored_df.repartition(n_partitions, *key_cols)
        .sortWithinPartitions(*key_cols)
        .persist()
    )
    try:
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` tells the optimizer it is empty, so dependent work is pruned."""
    return spark.createDataFrame([], schema).limit(0)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
