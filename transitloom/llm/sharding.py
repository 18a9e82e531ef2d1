"""Partition documents into shards of similar byte size, clustered by metadata using a k-d tree.

Each node is split along its widest dimension at the byte-weighted median until the leaves reach the target size.
A node with an odd number of leaves is split as close to the median as that allows. All nodes at a level are split
together. The median is computed from two histograms aggregated before the shuffle: one over the coordinate, and
one over a tie-breaking hash within the median bin. Skewed values, such as a source holding a third of the corpus,
therefore need no special handling. Texts are read once and not shuffled, and no Python runs on the executors.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from transitloom.llm.corpus import (
    doc_id_sort_key,
    text_digest,
    document_struct,
    text_or_empty,
)
from transitloom.scratch import store, stored_result

DIMENSIONS = ("lang", "source", "ln(1 + n_chars)")

_BINS = 4096
# Duplicate texts are colocated unless their total size exceeds both this fraction of a shard and the largest document.
_GROUP_SHARE = 0.02
# Cap the number of leaves because tables with one row per node are broadcast.
_MAX_SHARDS = 1 << 21


@stored_result
def assign_shards(
    documents: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    *,
    target_bytes: int = 1 << 30,
    n_shards: int | None = None,
) -> DataFrame:
    """Assign each row to a shard and a slot within that shard.

    Returns `doc_id`, `digest`, `size` (UTF-8 bytes plus 1), `text_crc32`, `shard` and `slot`.

    If `n_shards` is set, the target size is the total bytes divided by `n_shards`. `dimensions` are SQL expressions.
    Numeric values keep their order, other values are hashed, and null, NaN and infinities are treated as the minimum.
    Each dimension is scaled to its corpus-wide range. Duplicate texts all use the metadata of the first copy.

    Slots are consecutive from 0, in a pseudo-random order suitable for training. Each duplicate row gets its own slot.
    """
    content = text_or_empty().cast("binary")
    metadata = store(
        documents.select(
            "doc_id",
            text_digest().alias("digest"),
            (F.length(content).cast("bigint") + 1).alias("size"),
            F.crc32(content).alias("text_crc32"),
            F.array(
                *(_dimension_value(documents, dimension) for dimension in dimensions)
            ).alias("point"),
        )
    )
    corpus_stats = metadata.agg(
        F.max("size").alias("largest"), *_bounding_box_aggs(len(dimensions))
    ).first()
    total_bytes = corpus_stats.weight or 1
    n_shards = -(-total_bytes // target_bytes) if n_shards is None else n_shards
    if not 1 <= n_shards <= _MAX_SHARDS:
        raise ValueError(
            f"There must be between 1 and {_MAX_SHARDS} shards, not {n_shards}."
        )

    points = _group_duplicates(
        metadata, max(_GROUP_SHARE * total_bytes / n_shards, corpus_stats.largest or 0)
    )
    scaled = (
        (
            F.coalesce((F.col("point")[i] - low) / (high - low), F.lit(0.0))
            if low != high
            else F.lit(0.0)
        )
        for i, (low, high) in enumerate(zip(corpus_stats.low, corpus_stats.high))
    )
    # Each tree node is identified by the ID of its first shard.
    points = points.withColumns(
        {"point": F.array(*scaled), "shard": F.lit(0), "n_leaves": F.lit(n_shards)}
    )
    for level in range((n_shards - 1).bit_length()):
        points = _split_nodes(store(points), len(dimensions), level)
    return _assign_slots(
        store(points.select("doc_id", "digest", "size", "text_crc32", "shard"))
    )


def write_shards(documents: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write `slot` and `document` to a new Parquet table, partitioned by shard and sorted by slot.

    Rows with the same ID and text are all written as copies of one representative row.
    """
    join_keys = [doc_id_sort_key().alias("id"), text_digest().alias("digest")]
    deduplicated = documents.select(*join_keys, document_struct()).dropDuplicates(
        ["id", "digest"]
    )
    sharded = deduplicated.join(
        assignments.withColumn("id", doc_id_sort_key()), ["id", "digest"]
    )
    sharded.select("shard", "slot", "document").sort("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _dimension_value(documents: DataFrame, dimension: str) -> Column:
    value = F.expr(dimension)
    if not isinstance(documents.select(value).schema[0].dataType, NumericType):
        value = F.when(value.isNotNull(), F.hash(value))
    value = value.cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def _bounding_box_aggs(n_dimensions: int) -> list[Column]:
    coordinates = [F.col("point")[i] for i in range(n_dimensions)]
    low, high = (F.array(*map(agg_fn, coordinates)) for agg_fn in (F.min, F.max))
    return [low.alias("low"), high.alias("high"), F.sum("size").alias("weight")]


def _group_duplicates(df: DataFrame, max_part_bytes: float) -> DataFrame:
    """Assign duplicate texts the same `point` and add `n_parts`, the number of parts their group may be split into."""
    groups = df.groupBy("digest").agg(
        F.min(F.struct(doc_id_sort_key(), "point"))["point"].alias("shared_point"),
        F.ceil(F.sum("size") / max_part_bytes).alias("n_parts"),
        F.count("*").alias("n_copies"),
    )
    joined = df.join(store(groups.filter("n_copies > 1")), "digest", "left").fillna(
        {"n_parts": 1}
    )
    return joined.withColumn("point", F.coalesce("shared_point", "point")).select(
        *df.columns, "n_parts"
    )


def _split_nodes(points: DataFrame, n_dimensions: int, level: int) -> DataFrame:
    """Assign each point to a child of its node. Points in a leaf take the right branch, which is the leaf itself."""
    node_bounds = (
        points.groupBy("shard", "n_leaves")
        .agg(*_bounding_box_aggs(n_dimensions))
        .selectExpr(
            "*", "zip_with(high, low, (above, below) -> above - below) AS widths"
        )
        .selectExpr(
            "*", "CAST(array_position(widths, array_max(widths)) - 1 AS INT) AS axis"
        )
        .selectExpr("*", "weight / n_leaves * (n_leaves DIV 2) AS wanted")
        .selectExpr(
            "shard", "axis", "low[axis] AS low", "widths[axis] AS width", "wanted"
        )
    )
    binned = points.join(F.broadcast(node_bounds), "shard").selectExpr(
        "*",
        f"coalesce(floor(try_divide(point[axis] - low, width) * {_BINS - 1}), 0) AS bin",
        f"pmod(hash(digest, {level}) + pmod(xxhash64(doc_id, {level}), n_parts), {_BINS}) AS tie",
    )
    median_bins = _find_median_bins(binned, "bin").selectExpr(
        "shard", "bin", "wanted - below AS wanted"
    )
    tied_points = binned.drop("wanted").join(F.broadcast(median_bins), ["shard", "bin"])
    # Assign the boundary bin to whichever side brings both children closer to their target sizes.
    split_thresholds = _find_median_bins(tied_points, "bin", "tie").selectExpr(
        "shard", f"bin * {_BINS} + tie + IF(wanted - below > weight / 2, 1, 0) AS cut"
    )
    in_left_child = f"n_leaves > 1 AND bin * {_BINS} + tie < cut"
    child_cols = {
        "shard": F.expr(f"IF({in_left_child}, shard, shard + shiftright(n_leaves, 1))"),
        "n_leaves": F.expr(
            f"IF({in_left_child}, shiftright(n_leaves, 1), n_leaves - shiftright(n_leaves, 1))"
        ),
    }
    return (
        binned.join(F.broadcast(split_thresholds), "shard", "left")
        .withColumns(child_cols)
        .select(*points.columns)
    )


def _find_median_bins(points: DataFrame, *bin_cols: str) -> DataFrame:
    """Return the bin where each node's cumulative size reaches `wanted`, with its `weight` and the bytes `below` it."""
    histogram = points.groupBy("shard", "wanted", *bin_cols).agg(
        F.sum("size").alias("weight")
    )
    running_total = F.sum("weight").over(Window.partitionBy("shard").orderBy(*bin_cols))
    return histogram.withColumn("below", running_total - F.col("weight")).filter(
        "below < wanted AND wanted <= below + weight"
    )


def _assign_slots(df: DataFrame) -> DataFrame:
    """Number each shard's rows by hash bucket so that no task has to hold an entire shard."""
    bucketed = df.withColumn("draw", F.xxhash64("doc_id", "digest")).withColumn(
        "section", F.pmod("draw", F.lit(_BINS))
    )
    offset_expr = (
        "sum(count) OVER (PARTITION BY shard ORDER BY section) - count AS earlier"
    )
    bucket_offsets = (
        bucketed.groupBy("shard", "section")
        .count()
        .selectExpr("shard", "section", offset_expr)
    )
    slot_expr = "earlier + row_number() OVER (PARTITION BY shard, section ORDER BY draw, doc_id) - 1 AS slot"
    return bucketed.join(bucket_offsets, ["shard", "section"]).selectExpr(
        *df.columns, slot_expr
    )
