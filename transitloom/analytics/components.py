"""Connected components by iterative graph contraction.

Edges are range-partitioned into partitions of bounded size, and each task finds its local components.
Local components that share a node are linked in a much smaller graph, which is contracted in the next
iteration. Range partitioning colocates a feed's edges and avoids skew by splitting even a single
high-degree node across partitions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.scratch import materialize

LINKS_PER_TASK = 1_000_000


def connected_components(
    nodes: DataFrame, edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Add a `component` label to each string `node`, shared by nodes connected through `edges` (`node`, `other_node`)."""
    contractions = []
    min_partitions = nodes.sparkSession.sparkContext.defaultParallelism
    while True:
        edges = materialize(
            edges.filter("node != other_node")
            .selectExpr(
                "least(node, other_node) AS node",
                "greatest(node, other_node) AS other_node",
            )
            .distinct()
        )
        n_partitions = max(min_partitions, -(-edges.count() // links_per_task))
        min_partitions = 1
        # Reseed the hash order used to pick roots on each iteration, so long chains also contract quickly.
        seed = len(contractions)
        partitioned_edges = (
            edges.repartitionByRange(n_partitions, "node", "other_node")
            if n_partitions > 1
            else edges.coalesce(1)
        )
        rank_exprs = (
            f"xxhash64(node, {seed}) AS rank",
            f"xxhash64(other_node, {seed}) AS other_rank",
        )
        local_roots = partitioned_edges.selectExpr("*", *rank_exprs).mapInArrow(
            _find_local_components, "node string, head string"
        )
        if n_partitions == 1:
            contractions.append(local_roots)
            break
        local_roots = materialize(local_roots)
        roots = local_roots.groupBy("node").agg(
            F.expr(f"min(struct(xxhash64(head, {seed}), head)).head AS head")
        )
        contractions.append(roots)
        edges = local_roots.join(roots.toDF("node", "other_node"), "node").selectExpr(
            "head AS node", "other_node"
        )

    labelled_nodes = nodes.withColumn("component", F.col("node"))
    for roots in contractions:
        labelled_nodes = labelled_nodes.join(
            roots.toDF("component", "head"), "component", "left"
        )
        labelled_nodes = labelled_nodes.withColumn(
            "component", F.expr("coalesce(head, component)")
        ).drop("head")
    return labelled_nodes


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition of edges to the lowest-ranked node in its local component."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    # Assign each node a zero-based index in rank order.
    endpoints = (
        pa.chunked_array(edges["node"].chunks + edges["other_node"].chunks)
        .combine_chunks()
        .dictionary_encode()
    )
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate(
        [edges["rank"].to_numpy(), edges["other_rank"].to_numpy()]
    )
    rank_order = np.argsort(ranks)
    node_names = endpoints.dictionary.take(rank_order)
    left, right = np.argsort(rank_order)[codes].reshape(2, -1)

    # Vectorized union-find: attach each edge's higher endpoint to its lower one, compress paths,
    # and repeat with the edges that still connect different trees.
    parent = np.arange(len(node_names))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    yield pa.record_batch({"node": node_names, "head": node_names.take(parent)})
