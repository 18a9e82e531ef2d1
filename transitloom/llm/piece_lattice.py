"""Lattice-based subword segmentation in pure Spark SQL.

A word's substrings, up to the maximum piece length, are exploded and joined to the piece table. The matches are
the edges of its lattice. They are grouped by word, sorted by end position and then length, and aggregated with
the Viterbi recurrence: each position keeps one best path, and an edge extends the best path at its start.

For a unigram model, the best path has the highest total score. For a BPE model, it is the path the merges would
produce, which can't be found by summing scores. The best path of a prefix still extends that of a shorter
prefix, so the two models differ only in the predicate that selects an edge.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitloom.llm.corpus import let
from transitloom.llm.piece_vocabulary import Vocabulary

# A path's ids are serialized as `settled + recent`. `aggregate` copies all of its state at each step except binary
# values, so paths share the `settled` prefix, and extending one is cheap regardless of word length.
# For BPE, `last_length` is the length of the path's final piece. `taken_by` is indexed by the lengths of the final
# pieces it superseded, and holds the score of the merge that consumed each one.
_PATH_SCHEMA = "struct<score: double, settled: binary, recent: binary, last_length: int, taken_by: array<double>>"
_RECENT_BYTES = 1024


def segment_words(
    words_df: DataFrame, vocabulary: Vocabulary, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Add token `ids` to rows with a non-empty `word`. Input partitioned by `partition_cols` avoids shuffling edges."""
    max_piece_len = max(map(len, vocabulary.pieces))
    # Scanning backwards from each position produces the edges already in aggregation order.
    pieces_df = words_df.sparkSession.createDataFrame(vocabulary.table()).withColumn(
        "piece", F.reverse("piece")
    )
    lookbacks = F.reverse(
        F.regexp_extract_all(
            F.reverse("word"), F.lit(f"(?s)(?=(.{{1,{max_piece_len}}})).")
        )
    )
    substrings_df = (
        words_df.select(*partition_cols, "word", F.struct("*").alias("row"))
        .withColumn("word_no", F.monotonically_increasing_id())
        .select("*", F.posexplode(lookbacks).alias("end", "lookback"))
        .selectExpr("*", "explode(sequence(1, length(lookback))) AS length")
        .selectExpr("*", "left(lookback, length) AS piece")
    )
    edges_df = substrings_df.join(F.broadcast(pieces_df), "piece", "left").filter(
        "id IS NOT NULL OR length = 1"
    )
    edges_df = edges_df.selectExpr(
        *partition_cols,
        "word_no",
        "IF(end = 0, row, NULL) AS row",
        "struct(end, length, id, score, right_length, IF(id IS NULL, piece, NULL) AS unknown) AS edge",
    )
    lattices_df = edges_df.groupBy("word_no", *partition_cols).agg(
        F.collect_list("row")[0].alias("row"),
        F.sort_array(F.collect_list("edge")).alias("edges"),
    )
    return lattices_df.select(
        "row.*", _viterbi(F.col("edges"), vocabulary, max_piece_len).alias("ids")
    )


def _viterbi(edges: Column, vocabulary: Vocabulary, max_piece_len: int) -> Column:
    """Run Viterbi decoding, keeping the best paths to the last `max_piece_len` positions, most recent first."""
    is_better = _is_merged if vocabulary.by_merges else _scores_higher
    unknown_score = min(score for _, score in vocabulary.pieces.values()) - 10
    no_merges = F.array().cast("array<double>")

    def extend_path(path: Column, edge: Column, merge_scores: Column) -> Column:
        def build_path(prefix: Column, tail: Column) -> Column:
            score = path["score"] + F.coalesce(edge["score"], F.lit(unknown_score))
            fields = {
                "score": score,
                "settled": prefix,
                "recent": tail,
                "last_length": edge["length"],
            }
            return F.struct(
                *(value.alias(name) for name, value in fields.items()),
                merge_scores.alias("taken_by"),
            )

        id_string = F.coalesce(
            edge["id"].cast("string"), _byte_ids(edge["unknown"], vocabulary)
        )
        id_bytes = F.concat(F.lit(" "), id_string).cast("binary")
        appended_path = build_path(path["settled"], F.concat(path["recent"], id_bytes))
        flushed_path = build_path(F.concat(path["settled"], path["recent"]), id_bytes)
        return F.when(
            F.length(path["recent"]) < _RECENT_BYTES, appended_path
        ).otherwise(flushed_path)

    def advance(prev_paths: Column, in_edges: Column) -> Column:
        def relax_edge(best_path: Column, edge: Column) -> Column:
            merge_scores = F.array_insert(
                best_path["taken_by"], best_path["last_length"], edge["score"]
            )
            candidate_path = extend_path(
                prev_paths[edge["length"] - 1], edge, merge_scores
            )
            return F.when(
                is_better(edge, best_path, prev_paths), candidate_path
            ).otherwise(best_path)

        best_path = F.aggregate(
            F.slice(in_edges, 2, max_piece_len),
            extend_path(prev_paths[0], in_edges[0], no_merges),
            relax_edge,
        )
        return F.concat(F.array(best_path), F.slice(prev_paths, 1, max_piece_len - 1))

    def parse_ids(paths: Column) -> Column:
        id_string = F.concat(paths[0]["settled"], paths[0]["recent"]).cast("string")
        return F.split(F.ltrim(id_string), " ").cast("array<int>")

    empty_path = F.struct(F.lit(0.0), F.lit(b""), F.lit(b""), F.lit(0), no_merges)
    return F.aggregate(
        let(edges, _group_edges_by_end),
        F.array(empty_path).cast(f"array<{_PATH_SCHEMA}>"),
        advance,
        parse_ids,
    )


def _group_edges_by_end(edges: Column) -> Column:
    """Group edges by end position. The first edge in each group always spans a single character."""

    def split_at(group_starts: Column) -> Column:
        def slice_group(start: Column, i: Column) -> Column:
            return F.slice(
                edges,
                start,
                F.coalesce(F.get(group_starts, i + 1), F.size(edges) + 1) - start,
            )

        return F.transform(group_starts, slice_group)

    start_markers = F.transform(
        edges, lambda edge, i: F.when(edge["length"] == 1, i + 1).otherwise(0)
    )
    return let(F.array_remove(start_markers, 0), split_at)


def _scores_higher(edge: Column, best_path: Column, prev_paths: Column) -> Column:
    return prev_paths[edge["length"] - 1]["score"] + edge["score"] > best_path["score"]


def _is_merged(edge: Column, best_path: Column, prev_paths: Column) -> Column:
    """Check that BPE forms both parts of the edge and no merge of equal or higher priority consumes the left part."""
    left_length = edge["length"] - edge["right_length"]
    left_path = prev_paths[edge["right_length"] - 1]
    is_left_available = (left_path["last_length"] == left_length) | (
        F.get(left_path["taken_by"], left_length - 1) < edge["score"]
    )
    return (best_path["last_length"] == edge["right_length"]) & is_left_available


def _byte_ids(character: Column, vocabulary: Vocabulary) -> Column:
    hex_bytes = F.regexp_extract_all(F.hex(character), F.lit("(..)"))
    ids = F.transform(
        hex_bytes,
        lambda byte: F.conv(byte, 16, 10).cast("int") + vocabulary.first_byte_id,
    )
    return F.array_join(ids, " ")
