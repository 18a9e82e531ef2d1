"""Near-duplicate document detection using LSH banding over DartMinHash signatures.

Two texts are linked if the weighted Jaccard similarity of their word shingles, each weighted by its count,
meets the threshold. A duplicate class is a connected component. No step compares all pairs within a group:

1. Identical texts are deduplicated into a single node.
2. Nodes whose signatures match on a whole band share a bucket. Each is compared only with the bucket's
   leader (its most central member), which connects most of a duplicate group regardless of its size.
3. Where a bucket's non-leader members still span several classes, `find_cross_class_candidates` runs an
   exact search for the edges between them.

Every edge is verified against the full texts. With the defaults, a pair with a similarity of exactly 0.8 has a
6 in 100,000 chance of sharing no bucket. Null, empty and blank texts form one class.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.analytics.components import connected_components
from transitloom.llm.arrays import BLOCK_BYTES, iter_block_slices, map_texts, mix
from transitloom.llm.corpus import (
    doc_id_sort_key,
    text_digest,
    document_struct,
    text_or_empty,
)
from transitloom.llm.darts import compute_dart_signatures
from transitloom.llm.rare_shingles import find_cross_class_candidates
from transitloom.llm.shingles import count_shingles, shingle_occurrences
from transitloom.scratch import store, stored_result

# Even for the shortest text, the DartMinHash darts use as much memory as the shingles of this many bytes of text.
_ROW_OVERHEAD_BYTES = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, similarity threshold and LSH banding parameters for near-duplicate detection."""

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 32
    band_size: int = 6

    def sign(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's total shingle weight (`size`) and its LSH `buckets`, one per band."""
        text_idx, shingles, counts = count_shingles(texts, self.shingle_words)
        signatures = compute_dart_signatures(
            text_idx, shingles, counts, self.n_bands * self.band_size
        )
        buckets = mix(signatures).reshape(-1, self.band_size).sum(axis=1).view(np.int64)
        bucket_lists = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * self.n_bands, buckets
        )
        return pa.StructArray.from_arrays(
            [np.bincount(text_idx, counts).astype(np.int64), bucket_lists],
            ["size", "buckets"],
        )

    def holds(self, texts: pa.Array, other_texts: pa.Array) -> np.ndarray:
        """Return a boolean mask of the element-wise text pairs that meet the similarity threshold."""
        left, right = (
            shingle_occurrences(side, self.shingle_words).to_numpy(False)
            for side in (texts, other_texts)
        )
        n_shared = np.array(
            [len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(left, right)]
        )
        return (
            n_shared / ([len(a) + len(b) for a, b in zip(left, right)] - n_shared)
            >= self.threshold
        )


def find_near_duplicate_classes(
    documents_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` (the lowest id in its class) and `class_size` (the class's row count)."""
    return _assign_duplicate_classes(documents_df, config).selectExpr(
        "doc_id", "first.doc_id AS class_id", "class_size"
    )


def drop_near_duplicates(
    documents_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest id in each class, unchanged. Ties on both id and text are broken arbitrarily."""
    canonical_df = (
        _assign_duplicate_classes(documents_df, config)
        .filter("doc_id <=> first.doc_id")
        .select("first.digest", "first.id")
    )
    keyed_df = documents_df.select(
        text_digest().alias("digest"), doc_id_sort_key().alias("id"), document_struct()
    )
    return (
        keyed_df.dropDuplicates(canonical_df.columns)
        .join(canonical_df, canonical_df.columns, "left_semi")
        .select("document.*")
    )


@stored_result
def _assign_duplicate_classes(
    documents_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each row's `doc_id` with the `class_size` and canonical document (`first`) of its class."""
    signature = map_texts(
        text_or_empty(),
        config.sign,
        "struct<size: bigint, buckets: array<bigint>>",
        _ROW_OVERHEAD_BYTES,
    )
    signatures_df = store(
        documents_df.select(
            "doc_id", text_digest().alias("digest"), signature.alias("signature")
        )
    )
    distinct_df = signatures_df.groupBy("digest").agg(
        F.min(F.struct(doc_id_sort_key().alias("id"), "digest", "doc_id")).alias(
            "first"
        ),
        F.count("*").alias("n_rows"),
        F.any_value("signature").alias("signature"),
    )
    nodes_df = store(distinct_df.withColumn("node", F.monotonically_increasing_id()))

    members_df = _find_shared_buckets(nodes_df)
    candidates_df = store(
        nodes_df.join(members_df.select("node").distinct(), "node").select(
            "node", "digest", "signature.size"
        )
    )
    all_texts_df = documents_df.select(
        text_digest().alias("digest"), text_or_empty().alias("text")
    ).dropDuplicates(["digest"])
    texts_df = store(all_texts_df.join(candidates_df, "digest").drop("digest"))

    non_leaders_df = members_df.filter("node != leader")
    leader_edges_df = _verify_candidate_pairs(
        non_leaders_df.selectExpr("node", "leader AS other_node").distinct(),
        texts_df,
        config,
    )
    unresolved_df = _explode_unresolved_shingles(
        non_leaders_df,
        _compute_components(candidates_df, leader_edges_df),
        texts_df,
        config,
    )
    cross_edges_df = _verify_candidate_pairs(
        find_cross_class_candidates(unresolved_df, config.threshold), texts_df, config
    )

    labelled_df = nodes_df.drop("signature").join(
        _compute_components(candidates_df, leader_edges_df.union(cross_edges_df)),
        "node",
        "left",
    )
    labelled_df = labelled_df.withColumn("component", F.coalesce("component", "node"))
    class_stats_df = labelled_df.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("n_rows").alias("class_size")
    )
    classes_df = labelled_df.select("digest", "component").join(
        store(class_stats_df), "component"
    )
    return signatures_df.join(classes_df, "digest").select(
        "doc_id", "first", "class_size"
    )


def _find_shared_buckets(nodes_df: DataFrame) -> DataFrame:
    """Return `bucket`, `node` and `leader` for the members of buckets with more than one node."""
    bands_df = nodes_df.selectExpr("node", "explode(signature.buckets) AS bucket")
    members_df = store(
        bands_df.join(
            store(bands_df.groupBy("bucket").count().filter("count > 1")), "bucket"
        )
    )
    # A text in larger buckets is more central to its group, so it connects more members when used as the leader.
    centrality_df = store(
        members_df.groupBy("node").agg(F.sum("count").alias("centrality"))
    )
    leader_expr = F.expr("max(struct(centrality, node)).node AS leader")
    leaders_df = (
        members_df.join(centrality_df, "node").groupBy("bucket").agg(leader_expr)
    )
    return store(members_df.drop("count").join(store(leaders_df), "bucket"))


def _verify_candidate_pairs(
    pairs_df: DataFrame, texts_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the (`node`, `other_node`) pairs whose full texts meet the similarity threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = sum(
                pc.binary_length(batch[name]).to_numpy().astype(np.int64)
                for name in ("text", "other_text")
            )
            for rows in (
                batch[block] for block in iter_block_slices(sizes, BLOCK_BYTES)
            ):
                yield rows.select(["node", "other_node"]).filter(
                    config.holds(rows["text"], rows["other_text"])
                )

    texts_df = texts_df.select("node", "text")
    text_pairs_df = pairs_df.join(texts_df, "node").join(
        texts_df.toDF("other_node", "other_text"), "other_node"
    )
    return store(text_pairs_df.mapInArrow(verify_batches, "node long, other_node long"))


def _compute_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    components_df = connected_components(
        nodes_df.selectExpr("CAST(node AS STRING)"),
        edges_df.selectExpr("CAST(node AS STRING)", "CAST(other_node AS STRING)"),
    )
    return store(
        components_df.selectExpr("CAST(node AS BIGINT)", "CAST(component AS BIGINT)")
    )


def _explode_unresolved_shingles(
    non_leaders_df: DataFrame,
    components_df: DataFrame,
    texts_df: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return one row per shingle occurrence for non-leaders that share a bucket with a non-leader of another class."""
    is_mixed = F.expr("min(component) < max(component) AS mixed")
    buckets_df = (
        non_leaders_df.join(components_df, "node").groupBy("bucket").agg(is_mixed)
    )
    nodes_df = (
        non_leaders_df.join(buckets_df.filter("mixed"), "bucket", "left_semi")
        .select("node")
        .distinct()
    )
    get_occurrences = partial(shingle_occurrences, shingle_words=config.shingle_words)
    shingles = map_texts(F.col("text"), get_occurrences, "array<long>")
    shingles_df = (
        texts_df.join(components_df, "node")
        .join(nodes_df, "node")
        .select("node", "component", "size", shingles.alias("all"))
    )
    return store(shingles_df).select(
        "node", "component", "size", F.explode("all").alias("element")
    )
