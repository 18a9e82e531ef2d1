import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import make_edge_case_rows, create_documents_df, table
from tests.support.compare import collect_sorted_tuples
from transitloom.llm.packing import assemble_sequences, pack_documents, pack_pieces
from transitloom.llm.queries import (
    PACKING_TOKENIZER,
    packed_pieces,
    resolve_tokenizer_path,
)
from transitloom.llm.tokens import tokenize_and_chunk

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


def reference_pieces(rows, capacity, tokenizer_name=PACKING_TOKENIZER):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    pieces = []
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_token_ids = token_ids[start : start + capacity]
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_token_ids),
                    zlib.crc32(piece_token_ids),
                )
            )
    return sorted(pieces, key=str)


def count_valid_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total_length = accumulate((row.length for row in pieces), initial=0)
        assert [row.offset for row in pieces] == offsets and total_length <= capacity
    return len(sequences)


def best_fit_decreasing(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if best_fit < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    return len(remaining_capacities)


def test_sample_sequence_count_matches_best_fit_decreasing(
    spark, sample_dir, sample_texts
):
    packed_df = packed_pieces(spark, sample_dir)
    rows = packed_df.collect()
    assert collect_sorted_tuples(packed_df, *PIECE_COLUMNS) == reference_pieces(
        sample_texts.items(), 2048
    )
    assert count_valid_sequences(rows, 2048) == best_fit_decreasing(
        [row.length for row in rows], 2048
    )


@pytest.mark.parametrize(
    "choices", [range(1, 101), range(20, 51), [1], [51], [100]], ids=str
)
def test_partitioned_packing_is_close_to_best_fit_decreasing(spark, choices):
    lengths = random.Random(6).choices(choices, k=4000)
    pieces = spark.createDataFrame(
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
        "doc_id long, piece int, length long",
    )
    rows = pack_pieces(pieces, 100, pieces_per_lane=270).collect()
    assert sorted((row.doc_id, row.length) for row in rows) == list(enumerate(lengths))
    assert count_valid_sequences(rows, 100) <= 1.005 * best_fit_decreasing(lengths, 100)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_tokenization(spark, name):
    rng = random.Random(7)
    fragments = [*" \n\t\x0b\x1c\x85\xa0 aΣİ1'.🙂́", "'s", "the", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1000)]
    pieces = tokenize_and_chunk(
        create_documents_df(spark, texts), resolve_tokenizer_path(name), max_length=8
    )
    assert collect_sorted_tuples(pieces, *PIECE_COLUMNS) == reference_pieces(
        enumerate(texts), 8, name
    )


def test_handles_edge_cases_and_empty_input(spark):
    packed_df = pack_documents(
        table(spark, make_edge_case_rows()), resolve_tokenizer_path(PACKING_TOKENIZER)
    )
    rows = packed_df.collect()
    assert collect_sorted_tuples(packed_df, *PIECE_COLUMNS) == reference_pieces(
        make_edge_case_rows(), 2048
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_valid_sequences(rows, 2048)
    assert all(
        sequences[row.sequence_id][row.offset : row.offset + row.length] == row.ids
        for row in rows
    )
    assert (
        pack_documents(
            table(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER)
        ).collect()
        == []
    )
