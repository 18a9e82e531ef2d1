"""Pack document chunks (pieces) into training sequences with bulk-synchronous best-fit bin packing.

Each superstep range-sorts the pending pieces by length and the open sequences by remaining capacity. Both are
distributed round-robin: the k-th piece and the k-th sequence go to bucket (`lane`) k modulo the bucket count, so
each bucket gets a representative mix and no two buckets can fill the same sequence. Each bucket processes its
pieces longest first and assigns each to the fullest sequence that still fits it. Ties go to the earlier rank.

A bucket opens a new sequence only if it has enough tokens left to fill one. Unplaced pieces and the updated open
sequences carry over to the next superstep, which has fewer buckets. The last has one bucket and places everything.
"""

from bisect import bisect_left, insort
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.llm.tokens import tokenize_and_chunk
from transitloom.relational import empty_dataframe, union_by_name
from transitloom.scratch import store

PIECES_PER_BUCKET = 20_000
# Piece rows have a `number`, plus `sequence_id` and `offset` once placed. Open sequences have no `number` or `offset`.
_PACKING_RESULT_SCHEMA = "number long, size long, sequence_id long, offset long"
# `monotonically_increasing_id` stores the per-partition row index in this many low bits, and the partition id above.
_POSITION_BITS = 33


def pack_documents(
    documents_df: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Return the rows of `tokenize_and_chunk` with each piece's assigned `sequence_id` and `offset`.

    Every row is packed, including duplicates and rows with a null id or text.
    """
    return pack_pieces(
        tokenize_and_chunk(documents_df, tokenizer_path, capacity, eos_id, with_ids),
        capacity,
    )


def pack_pieces(
    pieces_df: DataFrame, capacity: int, pieces_per_lane: int = PIECES_PER_BUCKET
) -> DataFrame:
    """Add `sequence_id` and a contiguous `offset` to rows with `doc_id`, `piece` and a `length` of 1 to `capacity`.

    Pieces of equal length are ordered by id. A sequence's id is the number of its first piece.
    """
    # Rows may carry their tokens, so materialize them and shuffle them only for the final join with the placements.
    payload_df = store(
        pieces_df.selectExpr(
            "struct(*) AS row", "monotonically_increasing_id() AS row_no"
        )
    )
    sizes_df = payload_df.selectExpr(
        "row_no", "CAST(row.length AS BIGINT) AS size", "row.doc_id", "row.piece"
    )
    ranked_df, n_pending = _rank_by_size(sizes_df, "doc_id", "piece")
    pending_df = ranked_df.selectExpr("rank AS number", "size", "rank")
    open_sequences_df = empty_dataframe(
        pieces_df.sparkSession, "size long, sequence_id long, rank long"
    )
    n_buckets, placed_dfs = max(1, -(-n_pending // pieces_per_lane)), []
    while True:
        buckets = (
            union_by_name([pending_df, open_sequences_df])
            .withColumn("lane", F.col("rank") % n_buckets)
            .groupBy("lane")
        )
        result_df = store(
            buckets.applyInArrow(
                lambda bucket: _pack_bucket(bucket, capacity, is_last=n_buckets == 1),
                _PACKING_RESULT_SCHEMA,
            )
        )
        placed_dfs.append(
            result_df.filter("offset IS NOT NULL").selectExpr(
                "number AS rank", "sequence_id", "offset"
            )
        )
        if n_buckets == 1:
            placements_df = ranked_df.join(union_by_name(placed_dfs), "rank")
            return payload_df.join(placements_df, "row_no").select(
                "row.*", "sequence_id", "offset"
            )

        pending_df, n_pending = _rank_by_size(
            result_df.filter("sequence_id IS NULL").select("number", "size"), "number"
        )
        open_sequences_df, _ = _rank_by_size(
            result_df.filter("number IS NULL").select("size", "sequence_id"),
            "sequence_id",
        )
        # At most one sequence per pending piece is needed. Keep the emptiest, which fit anything the others would.
        open_sequences_df = open_sequences_df.filter(F.col("rank") < n_pending)
        n_buckets = max(1, min(n_buckets // 2, -(-n_pending // pieces_per_lane)))


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces that have `ids`, returning each `sequence_id` with its `ids` and `doc_ids` in order."""
    grouped_df = packed_df.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    )
    return grouped_df.selectExpr(
        "sequence_id", "flatten(parts.ids) AS ids", "parts.doc_id AS doc_ids"
    )


def _rank_by_size(df: DataFrame, *tiebreak_cols: str) -> tuple[DataFrame, int]:
    """Add a zero-based `rank` by descending `size`, and return the result with its row count."""
    sorted_df = store(
        df.sort(F.desc("size"), *tiebreak_cols).withColumn(
            "place", F.monotonically_increasing_id()
        )
    )
    partition_id = F.shiftright("place", _POSITION_BITS).cast("int")
    counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(counts.get(i, 0) for i in range(max(counts, default=0) + 1)),
    ]
    first_rank = F.from_json(F.lit(str(offsets)), "array<bigint>")[partition_id]
    return (
        sorted_df.withColumn(
            "rank", first_rank + F.col("place") % (1 << _POSITION_BITS)
        ).drop("place"),
        offsets[-1],
    )


def _pack_bucket(bucket: pa.Table, capacity: int, is_last: bool) -> pa.Table:
    bucket = bucket.sort_by("rank")
    rows = list(
        zip(*(bucket[name].to_pylist() for name in ("number", "size", "sequence_id")))
    )
    open_sequences = sorted(
        (free_space, sequence_id)
        for piece_id, free_space, sequence_id in rows
        if piece_id is None
    )
    pieces = [
        (piece_id, length) for piece_id, length, _ in rows if piece_id is not None
    ]
    remaining_tokens = sum(length for _, length in pieces)
    results = []
    for piece_id, length in pieces:
        best_fit_idx = bisect_left(open_sequences, (length,))
        if best_fit_idx == len(open_sequences) and (
            is_last or remaining_tokens >= capacity
        ):
            open_sequences.append((capacity, piece_id))
        remaining_tokens -= length
        if best_fit_idx == len(open_sequences):
            results.append((piece_id, length, None, None))
            continue
        free_space, sequence_id = open_sequences.pop(best_fit_idx)
        results.append((piece_id, length, sequence_id, capacity - free_space))
        if free_space > length:
            insort(open_sequences, (free_space - length, sequence_id))
    results += [
        (None, free_space, sequence_id, None)
        for free_space, sequence_id in open_sequences
    ]
    columns = [pa.array(column, pa.int64()) for column in zip(*results)]
    return pa.table(columns, ["number", "size", "sequence_id", "offset"])
