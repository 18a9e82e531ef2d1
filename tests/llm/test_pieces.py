import random
from functools import cache

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import make_edge_case_rows, create_documents_df, table
from tests.support.compare import collect_sorted_tuples
from transitloom.llm.piece_encoding import decode_pieces, encode_pieces
from transitloom.llm.piece_lattice import segment_words
from transitloom.llm.piece_vocabulary import Vocabulary
from transitloom.llm.queries import (
    SENTENCEPIECE_MODEL,
    piece_encodings,
    resolve_tokenizer_path,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(resolve_tokenizer_path(SENTENCEPIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    )


def test_sample_matches_sentencepiece_and_round_trips(
    spark, sample_dir, sample_texts, library
):
    result = piece_encodings(spark, sample_dir).collect()
    assert {row.doc_id: row.ids for row in result} == {
        doc_id: library.encode(text) for doc_id, text in sample_texts.items()
    }
    assert all(row.round_trip for row in result)


@pytest.mark.parametrize("n_common_words", [0, 300])
def test_random_texts_match_sentencepiece(spark, vocabulary, library, n_common_words):
    rng = random.Random(n_common_words)
    pieces = list(vocabulary.pieces)
    fragment_pools = [
        pieces,
        pieces[:600],
        [*"ab ", "  ", " " * 9],
        [*"-=*._/\\", "\n", "\r\n", "\t"],
        [*"é中𝔘🙂\0▁a ", "<s>", "<0x41>"],
    ]
    texts = [
        "".join(rng.choices(pool, k=rng.randrange(40)))
        for pool in fragment_pools
        for _ in range(500)
    ]
    texts += [
        character * n + suffix
        for character in " a=."
        for n in range(1, 50)
        for suffix in ("", "x")
    ]
    encoded_df = encode_pieces(
        create_documents_df(spark, texts), vocabulary, n_common_words
    )
    result = (
        encoded_df.withColumn("decoded", decode_pieces(F.col("ids"), vocabulary))
        .orderBy("doc_id")
        .collect()
    )
    assert [
        text
        for text, row in zip(texts, result, strict=True)
        if row.ids != library.encode(text)
    ] == []
    assert [row.decoded for row in result] == [text.replace("▁", " ") for text in texts]


def test_unigram_model_selects_most_likely_segmentation(spark):
    rng = random.Random(4)
    piece_texts = sorted(
        {"".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(60)}
        | set("abc")
    )
    scores = {piece: -rng.uniform(1, 9) for piece in piece_texts}
    pieces = {
        piece: (piece_id, scores[piece]) for piece_id, piece in enumerate(piece_texts)
    }
    vocabulary = Vocabulary(
        [piece.encode() for piece in piece_texts], pieces, len(pieces), by_merges=False
    )

    @cache
    def compute_best_score(word):
        return (
            max(
                score + compute_best_score(word[len(piece) :])
                for piece, score in scores.items()
                if word.startswith(piece)
            )
            if word
            else 0
        )

    words = [("".join(rng.choices("abc", k=rng.randint(1, 15))),) for _ in range(300)]
    for word, piece_ids in segment_words(
        spark.createDataFrame(words, "word string"), vocabulary
    ).collect():
        assert "".join(piece_texts[piece_id] for piece_id in piece_ids) == word
        assert sum(
            scores[piece_texts[piece_id]] for piece_id in piece_ids
        ) == pytest.approx(compute_best_score(word))


def test_handles_edge_cases_and_empty_input(spark, vocabulary, library):
    rows = [*make_edge_case_rows(), (9, "na" * 60_000)]
    result = collect_sorted_tuples(
        encode_pieces(table(spark, rows), vocabulary, n_common_words=50),
        "doc_id",
        "ids",
    )
    assert result == sorted(
        ((row[0], library.encode(row[1] or "")) for row in rows), key=str
    )
    assert encode_pieces(table(spark, []), vocabulary).collect() == []


def test_decoding_handles_null_special_and_invalid_ids(spark, vocabulary, library):
    id_lists = [
        None,
        [],
        [1, *library.encode("Hi"), None, -5, 99_999, 2],
        [vocabulary.first_byte_id + 0xFF],
    ]
    ids_df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    assert [
        text
        for (text,) in ids_df.select(decode_pieces(F.col("ids"), vocabulary)).collect()
    ] == [None, "", "Hi", "�"]
